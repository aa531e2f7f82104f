"""Benchmark decontamination: detect and remove benchmark passages in training documents.

Each task splits its documents into shards and builds one word-level FM-index per shard. Every benchmark part is
matched against that index by backward search, and the occurrences are located and merged into spans.
Words are compared exactly rather than by hash, and the search does not shuffle documents.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from audiloom.llm.arrays import group_into_lists, to_utf8_buffer
from audiloom.llm.benchmark_windows import FIRST_WORD_ID, BenchmarkPart
from audiloom.llm.columns import blockwise_udf, unique_column_name, sanitize_text
from audiloom.llm.fm_index import FMIndex
from audiloom.llm.joins import document_key, with_facts
from audiloom.llm.sharing import share
from audiloom.llm.spans import replace_spans
from audiloom.llm.words import Words
from audiloom.operators.frames import union_all
from audiloom.sources.scratch import materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_SCHEMA}, item_ids array<string>"
)
_END_OF_TEXT_ID = FIRST_WORD_ID - 1


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and memory limits.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A document is contaminated
    if windows cover at least `min_percent` of its words. The other settings affect the plan, never the result.

    The benchmark is broadcast in parts of about `part_bytes`. Each scan of the documents covers up to `benchmark_bytes`
    of it, which a task holds in memory; larger benchmarks need extra scans. The shard size is a quarter of the
    benchmark size, clamped between `shard_bytes` and eight times that, since a larger index covers more text per query.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 * 1024 * 1024
    part_bytes: int = 8 * 1024 * 1024
    benchmark_bytes: int = 256 * 1024 * 1024


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by a window), the merged `spans`, `item_ids` and `contaminated`.

    `benchmark` must have `item_id` and `text`. ASCII case and punctuation are ignored. Item ids are deduplicated and
    sorted as strings; an item with a null id still matches but is not listed. Items and documents without words
    match nothing. Each row is evaluated on its own text, so null and duplicate document ids have no effect.
    Empty input gives empty output. Other columns pass through unless they share a name with an output column.
    """
    scanned, overlap_col = _scan_for_overlap(docs, benchmark, config)
    columns = {
        name: col(overlap_col)[name]
        for name in ("n_words", "n_hit", "spans", "item_ids")
    }
    return scanned.withColumns(
        columns | {"contaminated": _is_contaminated(col(overlap_col), config)}
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_overlap` flags as contaminated, leaving the rest unchanged."""
    scanned, overlap_col = _scan_for_overlap(docs, benchmark, config)
    return scanned.filter(~_is_contaminated(col(overlap_col), config)).drop(overlap_col)


def remove_overlap(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove every span reported by `find_overlap` from the text, keeping all rows."""
    scanned, overlap_col = _scan_for_overlap(docs, benchmark, config)
    return replace_spans(scanned, col(overlap_col)["spans"]).drop(overlap_col)


def _is_contaminated(overlap: Column, config: OverlapConfig) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= config.min_percent * overlap["n_words"]
    )


def _scan_for_overlap(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, str]:
    """Return the documents with an added overlap struct column, and the name of that column.

    Extra scans for a large benchmark materialize only their hits, which the final scan merges with its own.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_scans = math.ceil(total_bytes / config.benchmark_bytes)
    num_parts = num_scans * math.ceil(total_bytes / num_scans / config.part_bytes)
    shard_bytes = min(
        max(total_bytes // num_scans // 4, config.shard_bytes), 8 * config.shard_bytes
    )

    def broadcast_part(part: int) -> Broadcast:
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_parts)) == part
        )
        return share(
            docs.sparkSession, BenchmarkPart.of(part_items.toArrow(), config.window)
        )

    def search(scan: int, earlier_spans: Column) -> Column:
        search_func = partial(
            _search_shard,
            [broadcast_part(part) for part in range(scan, num_parts, num_scans)],
        )
        return blockwise_udf(search_func, _OVERLAP_SCHEMA, shard_bytes)(
            sanitize_text(), earlier_spans
        )

    def materialize_hits(scan: int) -> DataFrame:
        scanned = docs.select(
            document_key().alias("document"),
            search(scan, array().cast(_SPANS_SCHEMA)).alias("found"),
        )
        return materialize(scanned.filter(col("found.n_hit") > 0), "overlap")

    annotated, hits_col = _with_hits(
        docs, [materialize_hits(scan) for scan in range(1, num_scans)]
    )
    spans, item_ids = (
        coalesce(col(hits_col)[name], array()) for name in ("spans", "item_ids")
    )
    overlap_col = unique_column_name(docs, "found")
    all_ids = sort_array(
        array_compact(array_union(col(overlap_col)["item_ids"], item_ids))
    )
    scanned = annotated.withColumn(overlap_col, search(0, spans))
    return (
        scanned.withColumn(
            overlap_col, col(overlap_col).withField("item_ids", all_ids)
        ).drop(hits_col),
        overlap_col,
    )


def _with_hits(docs: DataFrame, hits: list[DataFrame]) -> tuple[DataFrame, str]:
    """Add a column with each document's spans and item ids from all `hits` (null if none). Also return its name."""
    if not hits:
        hits_col = unique_column_name(docs, "fact")
        return (
            docs.withColumn(
                hits_col,
                lit(None).cast(
                    f"struct<spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
                ),
            ),
            hits_col,
        )
    aggregates = (
        flatten(collect_set(f"found.{name}")).alias(name)
        for name in ("spans", "item_ids")
    )
    return with_facts(
        docs, union_all(hits).groupBy("document").agg(struct(*aggregates))
    )


def _search_shard(
    parts: list[Broadcast], texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    words = Words.of(texts)
    word_to_text = words.owners()
    text_ends = np.cumsum(words.counts)
    index = FMIndex(np.insert(words.ids + FIRST_WORD_ID, text_ends, _END_OF_TEXT_ID))
    matches = [part.value.search(index, words.vocabulary) for part in parts]
    item_ids = pa.concat_arrays(
        [match.item_ids for match in matches]
    ).dictionary_encode(null_encoding="encode")

    # Deduplicate identical windows into phrases so that each is located only once.
    phrases, phrase_ids = np.unique(
        np.hstack([match[:3] for match in matches]), axis=1, return_inverse=True
    )
    rows, counts, lengths = phrases
    positions = index.locate(rows, counts)
    starts = positions - np.searchsorted(text_ends + np.arange(len(texts)), positions)

    text_starts = text_ends - words.counts
    flat_spans = earlier_spans.flatten()
    earlier_starts = (
        text_starts[pc.list_parent_indices(earlier_spans)]
        + flat_spans.field("first_word").to_numpy()
    )
    all_lengths = np.append(
        np.repeat(lengths, counts), flat_spans.field("n_words").to_numpy()
    )
    first_words, last_words = _merge(
        np.append(starts, earlier_starts), all_lengths, word_to_text
    )
    span_to_text = word_to_text[first_words]
    span_lengths = last_words - first_words + 1
    bounds = _to_code_point_offsets(
        texts,
        span_to_text,
        np.stack([words.starts[first_words], words.ends[last_words]]),
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, first_words - text_starts[span_to_text], span_lengths],
        flat_spans.type.names,
    )

    phrase_texts = pa.table(
        {
            "phrase": np.repeat(np.arange(len(rows)), counts),
            "text": word_to_text[starts],
        }
    )
    phrase_items = pa.table({"phrase": phrase_ids.ravel(), "item": item_ids.indices})
    text_items = _drop_duplicates(
        _drop_duplicates(phrase_texts)
        .join(_drop_duplicates(phrase_items), "phrase", use_threads=False)
        .drop("phrase")
    )
    text_items = text_items.sort_by("text")
    fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(span_to_text, span_lengths, len(texts)).astype(np.int64),
        "spans": group_into_lists(spans, span_to_text, len(texts)),
        "item_ids": group_into_lists(
            item_ids.dictionary.take(text_items["item"].to_numpy()),
            text_items["text"],
            len(texts),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _merge(
    starts: np.ndarray, lengths: np.ndarray, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text and return their first and last word indices."""
    size = len(word_to_text) + 1
    covered = (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + lengths, minlength=size)
        )[:-1]
        > 0
    )
    same_span = covered[1:] & covered[:-1] & (word_to_text[1:] == word_to_text[:-1])
    return np.flatnonzero(covered & ~np.append(False, same_span)), np.flatnonzero(
        covered & ~np.append(same_span, False)
    )


def _to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to code point offsets from the start of each containing text."""
    data, bounds = to_utf8_buffer(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    num_continuations = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, bounds[text_indices]
    )
    return byte_offsets - bounds[text_indices] - num_continuations


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
