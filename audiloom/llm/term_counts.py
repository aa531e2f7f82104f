"""Exact term counts per language and source, computed in two passes over the texts.

The first pass finds the terms that meet the minimum document frequency and partitions them into shards, each with a
minimal perfect hash. The second pass broadcasts the hashes and accumulates dense counters, one slot per term, so it
shuffles slot indices instead of strings. If the vocabulary is too large to broadcast, its rarest terms are left out
of the broadcast and joined instead.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    floor,
    inline,
    instr,
    lit,
    log2,
    octet_length,
    posexplode,
    spark_partition_id,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from audiloom.llm.arrays import split_by_size
from audiloom.llm.columns import BLOCK_BYTES, sanitize_text
from audiloom.llm.perfect_hash import PerfectHash, build_shard, shard_id
from audiloom.llm.sharing import share
from audiloom.llm.words import LETTERS, Words
from audiloom.operators.frames import BROADCAST_BYTES, repartition_by_keys
from audiloom.sources.scratch import materialize

# Keys are `<term><SEPARATOR><lang>`. The separator sorts before every letter, so keys sort in term order.
SEPARATOR = " "

_PAGE_KEY = ["lang", "source", "shard"]
_PAGES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "shard": pa.int32(),
        "slots": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)
_PARTIAL_COUNTS_SCHEMA = _PAGES_SCHEMA.append(
    pa.field("strangers", pa.list_(pa.string()))
)
_SHARDS_SCHEMA = (
    "shard int, levels array<binary>, keys array<string>, totals array<bigint>"
)
# Per-key overhead of the perfect hash in bytes: an offset plus the key's share of the bit vectors.
_KEY_OVERHEAD = 5


@dataclass(frozen=True)
class TermCountConfig:
    """Term counting settings. A term is kept if it occurs in at least `min_documents` documents of a language.

    The other settings affect the execution plan, never the counts: a shard has about `shard_keys` terms, at most
    `broadcast_bytes` of shards are broadcast, and each merge combines the counters of at most `fan_in` tasks.
    """

    min_documents: int = 3
    shard_keys: int = 32_768
    broadcast_bytes: int = BROADCAST_BYTES
    fan_in: int = 1024

    def __post_init__(self):
        if self.shard_keys < 1 or self.fan_in < 2:
            raise ValueError(
                "a shard needs room for a key, and a merge at least two inputs"
            )


@dataclass(frozen=True)
class TermCounts:
    """The three materialized tables produced by `count_terms`.

    `shards` has the `keys` of each shard in slot order, with their language-wide `totals`. `pages` has the non-zero
    `slots` and their `counts` per (lang, source, shard). `groups` has every (lang, source) in the input, with the
    language's `vocabulary` size and the total occurrences of its terms: `group_total` and `lang_total`.
    """

    shards: DataFrame
    pages: DataFrame
    groups: DataFrame


def count_terms(
    docs: DataFrame, config: TermCountConfig = TermCountConfig()
) -> TermCounts:
    """Count terms, defined as runs of ASCII letters and non-ASCII characters, with A to Z lowercased.

    Null `text`, `lang` and `source` are treated as empty strings. Every row counts as a document, including
    duplicates, and no other column is read. Empty input produces empty tables.
    """
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    partial_freqs = texts.drop("source").mapInArrow(
        _partial_term_frequencies, "key string, documents bigint, total bigint"
    )
    term_freqs = partial_freqs.groupBy("key").agg(
        F.sum("documents").alias("documents"), F.sum("total").alias("total")
    )
    vocabulary = materialize(
        term_freqs.where(col("documents") >= config.min_documents).drop("documents"),
        "vocabulary",
    )

    sharded, num_common_shards, has_rare = _assign_shards(vocabulary, config)
    shards = materialize(
        repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard_index, _SHARDS_SCHEMA),
        "perfect-hashes",
    )
    is_common = col("shard") < num_common_shards
    broadcast_hashes = share(
        docs.sparkSession, _joined(shards.where(is_common), num_common_shards)
    )
    task_counts = texts.mapInArrow(
        partial(_count_shared_terms, broadcast_hashes, has_rare),
        from_arrow_schema(_PARTIAL_COUNTS_SCHEMA),
    )
    partial_counts = materialize(
        task_counts.withColumn("task", spark_partition_id()), "term-tallies"
    )
    broadcast_hashes.destroy()

    pages = _merged(partial_counts.where(is_common).drop("strangers"), config.fan_in)
    if has_rare:
        pages = pages.unionByName(
            _build_rare_term_pages(partial_counts, shards.where(~is_common))
        )
    pages = materialize(pages, "term-counts")
    return TermCounts(
        shards.drop("levels"),
        pages,
        materialize(_compute_group_stats(texts, vocabulary, pages), "source-totals"),
    )


def _assign_shards(
    vocabulary: DataFrame, config: TermCountConfig
) -> tuple[DataFrame, int, bool]:
    """Return the terms with their `shard`, the number of leading shards to broadcast, and whether rare shards exist."""
    freq_tier = floor(4 * log2("total"))
    tier_sizes = (
        vocabulary.groupBy(freq_tier)
        .agg(count("*"), F.sum(octet_length("key") + _KEY_OVERHEAD))
        .collect()
    )
    min_common_tier, num_common, num_rare, remaining_bytes = (
        math.inf,
        0,
        0,
        config.broadcast_bytes,
    )
    for tier, num_keys, num_bytes in sorted(tier_sizes, reverse=True):
        remaining_bytes -= num_bytes
        if remaining_bytes >= 0:
            min_common_tier, num_common = tier, num_common + num_keys
        else:
            num_rare += num_keys
    num_common, num_rare = (
        math.ceil(num_keys / config.shard_keys) for num_keys in (num_common, num_rare)
    )
    shard = when(freq_tier >= min_common_tier, shard_id("key", num_common)).otherwise(
        num_common + shard_id("key", num_rare)
    )
    return vocabulary.withColumn("shard", shard), num_common, num_rare > 0


def _joined(shards: DataFrame, num_shards: int) -> PerfectHash:
    table = shards.select("shard", "levels", "keys").toArrow().sort_by("shard")
    levels = dict(
        zip(table["shard"].to_pylist(), table["levels"].to_pylist(), strict=True)
    )
    return PerfectHash(
        [levels.get(shard, []) for shard in range(num_shards)],
        table["keys"].combine_chunks().flatten(),
    )


def _merged(pages: DataFrame, fan_in: int) -> DataFrame:
    """Merge counts into one page per group and shard, using tree aggregation for sources that span many tasks."""
    max_task_id = pages.agg(F.max("task")).first()[0] or 0
    while True:
        bucketed = pages.withColumn("task", floor(col("task") / fan_in).cast("int"))
        pages = bucketed.groupBy(*_PAGE_KEY, "task").applyInArrow(
            _sum_pages, pages.schema
        )
        max_task_id //= fan_in
        if not max_task_id:
            return pages.drop("task")


def _build_rare_term_pages(partial_counts: DataFrame, shards: DataFrame) -> DataFrame:
    """Build pages for the non-broadcast shards. Aggregating before the join leaves one row per term and source."""
    exploded = partial_counts.select(
        "lang",
        "source",
        inline(arrays_zip("strangers", "counts")).alias("key", "count"),
    )
    term_counts = exploded.groupBy("lang", "source", "key").agg(
        F.sum("count").alias("count")
    )
    slot_counts = term_counts.join(
        shards.select("shard", posexplode("keys").alias("slot", "key")), "key"
    )
    pages = slot_counts.groupBy(*_PAGE_KEY).agg(
        collect_list(struct("slot", "count")).alias("cells")
    )
    return pages.select(
        *_PAGE_KEY, col("cells.slot").alias("slots"), col("cells.count").alias("counts")
    )


def _compute_group_stats(
    texts: DataFrame, vocabulary: DataFrame, pages: DataFrame
) -> DataFrame:
    lang = substr("key", instr("key", SEPARATOR) + 1).alias("lang")
    lang_stats = vocabulary.groupBy(lang).agg(
        count("*").alias("vocabulary"), F.sum("total").alias("lang_total")
    )
    page_totals = pages.select(
        "lang",
        "source",
        aggregate("counts", lit(0).cast("long"), lambda acc, x: acc + x).alias("n"),
    )
    padded_totals = page_totals.union(texts.select("lang", "source", lit(0)))
    groups = padded_totals.groupBy("lang", "source").agg(
        F.sum("n").alias("group_total")
    )
    return groups.join(lang_stats, "lang", "left").fillna(0)


def _iter_group_terms(
    batch: pa.RecordBatch, *group_cols: str
) -> Iterator[tuple[dict[str, str], Iterator[Words]]]:
    """Group a batch by `group_cols` and yield each group key with its tokenized texts, in blocks of bounded size."""
    indexed = pa.table(batch.select(group_cols)).append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(group_cols, use_threads=False).aggregate(
        [("row", "list")]
    )
    sizes = pc.binary_length(batch["text"]).to_numpy()

    def tokenize_blocks(rows: np.ndarray) -> Iterator[Words]:
        return (
            Words.of(batch["text"].take(rows[chunk]), LETTERS)
            for chunk in split_by_size(sizes[rows], BLOCK_BYTES)
        )

    for group, rows in zip(
        groups.select(group_cols).to_pylist(), groups["row_list"], strict=True
    ):
        yield group, tokenize_blocks(rows.values.to_numpy())


def _keys(words: Words, lang: str) -> pa.Array:
    return pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), lang, SEPARATOR
    )


def _partial_term_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group, blocks in _iter_group_terms(batch, "lang"):
            for words in blocks:
                counts = [np.bincount(words.distinct_uses()[1]), np.bincount(words.ids)]
                yield pa.record_batch(
                    [_keys(words, group["lang"]), *counts],
                    ["key", "documents", "total"],
                )


def _build_shard_index(terms: pa.Table) -> pa.Table:
    order, levels = build_shard(terms["key"].combine_chunks())
    keys, totals = (
        terms[name].take(order).combine_chunks() for name in ("key", "total")
    )
    list_columns = (
        pa.ListArray.from_arrays([0, len(order)], values) for values in (keys, totals)
    )
    return pa.table(
        [terms["shard"][:1], [levels], *list_columns],
        ["shard", "levels", "keys", "totals"],
    )


def _count_shared_terms(
    shared: Broadcast, has_rare: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per group, reusing one counter array so memory does not grow with the number of groups."""
    hashes: PerfectHash = shared.value
    counters = np.zeros(len(hashes), np.int64)
    for batch in batches:
        for group, blocks in _iter_group_terms(batch, "lang", "source"):
            used_slots = []
            for words in blocks:
                keys = _keys(words, group["lang"])
                counts = np.bincount(words.ids)
                slots = hashes.slots(keys)
                is_known = slots >= 0
                slots = slots[is_known]
                used_slots.append(slots[counters[slots] == 0])
                counters[slots] += counts[is_known]
                if has_rare and not is_known.all():
                    yield _to_shard_batch(
                        group,
                        [None],
                        [0],
                        strangers=keys.filter(~is_known),
                        counts=counts[~is_known],
                    )
            slots = np.sort(np.concatenate(used_slots))
            shard_ids = np.searchsorted(hashes.first_slots, slots, side="right") - 1
            shards, starts = np.unique(shard_ids, return_index=True)
            yield _to_shard_batch(
                group,
                shards,
                starts,
                slots=slots - hashes.first_slots[shard_ids],
                counts=counters[slots],
            )
            counters[slots] = 0


def _to_shard_batch(
    group: dict[str, str], shards, starts, **list_columns
) -> pa.RecordBatch:
    """Build a group's batch with one row per shard, splitting each of `list_columns` at the `starts` offsets."""
    offsets = np.append(starts, len(list_columns["counts"])).astype(np.int32)
    columns = dict.fromkeys(_PARTIAL_COUNTS_SCHEMA.names, [None] * len(shards)) | {
        "shard": shards
    }
    columns |= {name: [value] * len(shards) for name, value in group.items()}
    columns |= {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(columns).cast(_PARTIAL_COUNTS_SCHEMA)


def _sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(0, np.int64)
    for batch in batches:
        slots, counts = (
            batch[name].flatten().to_numpy() for name in ("slots", "counts")
        )
        counters = np.append(
            counters, np.zeros(max(slots.max() + 1 - len(counters), 0), np.int64)
        )
        np.add.at(counters, slots, counts)
        page = {name: batch[name][:1] for name in batch.column_names}
    slots = np.flatnonzero(counters).astype(np.int32)
    page["slots"], page["counts"] = (
        pa.ListArray.from_arrays([0, len(slots)], values)
        for values in (slots, counters[slots])
    )
    yield pa.record_batch(page)
