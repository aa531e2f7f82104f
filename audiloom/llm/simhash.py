"""Grouping near-duplicate documents by SimHash fingerprints.

Texts are read once and never shuffled. Equal fingerprints are reduced to one, the distinct ones meet under their
Golay keys, and each meeting is verified by counting the differing bits. No link is missed, yet tasks pass on only
enough links to keep the groups connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from audiloom.llm.arrays import split_by_size, ranges
from audiloom.llm.columns import blockwise_udf, unique_column_name, sanitize_text
from audiloom.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from audiloom.llm.golay import MAX_DISTANCE, fuzzy_keys
from audiloom.llm.joins import document_key, lookup, salted_join, with_facts
from audiloom.operators.frames import repartition_by_keys
from audiloom.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 60_000
_FINGERPRINT_BATCH_SIZE = 2_000
_COMPARISON_BATCH_SIZE = 250_000


@dataclass(frozen=True)
class SimHash:
    """Shingles of `shingle_words` words are hashed by XXH64 with `seed`. Fingerprints link within `max_distance` bits.

    A key with more than `slice_size` fingerprints is cut into slices, which are compared in different tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    slice_size: int = 1_000

    def __post_init__(self):
        if not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"the keys find all links only up to a distance of {MAX_DISTANCE}"
            )
        if self.shingle_words < 1 or self.slice_size < 1:
            raise ValueError("shingles and slices cannot be empty")

    def fingerprint(self, text: bytes) -> int:
        """The bits that are set in over half of the shingle hashes, as a signed integer.

        Words lie between ASCII white space, with A to Z in lower case. Too few words are one shingle; none give zero.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            ),
        )
        votes, total = np.zeros(64, np.int64), 0
        for some in batched(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)),
            _SHINGLE_BATCH_SIZE,
        ):
            bits = np.unpackbits(
                np.array(some, "<u8").view(np.uint8), bitorder="little"
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
            total += len(some)
        return int.from_bytes(
            np.packbits(2 * votes > total, bitorder="little").tobytes(),
            "little",
            signed=True,
        )


def build_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """(node, parent) links that connect exactly those distinct values of `fingerprint` that near pairs connect."""
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _generate_blocking_keys, "key bigint, fingerprint bigint"
    )
    tiles = build_comparison_tiles(keyed, simhash.slice_size)
    return tiles.mapInArrow(
        lambda batches: contract_to_stars(
            _find_near_pairs(batches, simhash.max_distance)
        ),
        EDGE_SCHEMA,
    )


def build_comparison_tiles(keyed: DataFrame, slice_size: int) -> DataFrame:
    """(members, others): lists of about `slice_size` at most, across which any two fingerprints of a `key` meet.

    Keys are counted first, task by task, so that a crowded one is cut into slices before its rows are shuffled.
    Each slice then goes to one tile with itself and one with every other slice. No task ever holds the whole key.
    """
    crowded = (
        keyed.groupBy("key")
        .agg(ceil(count("*") / slice_size).alias("slices"))
        .filter(col("slices") > 1)
    )
    sized = lookup(keyed, crowded, ["key"], "fingerprint", "left").fillna({"slices": 1})
    sliced = repartition_by_keys(
        sized.withColumn("slice", pmod(xxhash64("fingerprint"), col("slices"))),
        "key",
        "slice",
    )
    in_company = (count("*").over(Window.partitionBy("key", "slice")) > 1) | (
        col("slices") > 1
    )
    meeting = sliced.withColumn("in_company", in_company).filter("in_company")
    slices = meeting.groupBy("key", "slice", "slices").agg(
        collect_list("fingerprint").alias("members")
    )

    dealt = slices.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    placed = dealt.select(
        "key", sort_array(array("slice", "other")).alias("tile"), "members"
    )
    tiles = (
        repartition_by_keys(placed, "key", "tile")
        .groupBy("key", "tile")
        .agg(collect_list("members").alias("sides"))
    )
    return tiles.select(
        element_at("sides", 1).alias("members"), element_at("sides", -1).alias("others")
    )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; the last is the smallest id that links lead to.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows are all returned. A row with
    a null id is grouped by its text, and `component_id` is null only if its whole group has no id.
    Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    kept_id = col("keeper.doc_id").alias("component_id")
    return _assign_canonical_documents(docs, simhash).select(
        "document.doc_id", "fingerprint", kept_id
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Exactly one row of each group, unchanged: the one with the smallest id, or with a null id if there is no other.

    Texts without words form one group. Of rows that repeat both id and text, one stays.
    """
    is_keeper = (col("document") == col("keeper")).alias("is_keeper")
    documents = (
        _assign_canonical_documents(docs, simhash)
        .groupBy("document", is_keeper)
        .count()
    )
    contested = materialize(
        documents.filter(~col("is_keeper") | (col("count") > 1)).drop("count"),
        "contested",
    )
    marked, stays_once = with_facts(docs, contested)
    alone = marked.filter(col(stays_once).isNull()).drop(stays_once)
    if contested.filter("is_keeper").isEmpty():
        return alone
    repeated = marked.filter(col(stays_once)).drop(stays_once)
    row = unique_column_name(docs, "row")
    packed = repeated.select(document_key().alias("document"), struct("*").alias(row))
    return alone.union(
        packed.groupBy("document")
        .agg(min_by(row, to_json(row)).alias(row))
        .select(f"{row}.*")
    )


def _assign_canonical_documents(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """(document, fingerprint, keeper) for every row, where `keeper` is the first document of its group."""
    fingerprint = blockwise_udf(partial(_compute_fingerprints, simhash), "bigint")(
        sanitize_text()
    )
    prints = materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint")),
        "simhashes",
    )
    first = F.min(struct(col("document.doc_id").isNull(), "document"))["document"]
    distinct = prints.groupBy("fingerprint").agg(
        first.alias("document"), count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-simhashes")

    roots = connected_components(
        build_fingerprint_edges(repartition_by_keys(distinct, "fingerprint"), simhash)
    )
    members = roots.union(
        roots.select(col("parent").alias("node"), "parent").distinct()
    ).toDF("fingerprint", "root")
    grouped = distinct.join(members, "fingerprint", "left").filter(
        col("root").isNotNull() | (col("copies") > 1)
    )
    grouped = materialize(
        grouped.withColumn("root", coalesce("root", "fingerprint")), "grouped-simhashes"
    )
    by_root = grouped.groupBy("root").agg(first.alias("keeper"))
    # Every root has a keeper. As a left join, this cannot be re-planned to run by root, which would undo the salt.
    keepers = salted_join(grouped, by_root, ["root"], "fingerprint", "left")
    found = salted_join(
        prints,
        keepers.select("fingerprint", "keeper"),
        ["fingerprint"],
        "document",
        "left",
    )
    return found.withColumn("keeper", coalesce("keeper", "document"))


def _compute_fingerprints(simhash: SimHash, texts: pa.Array) -> list[int]:
    return [
        simhash.fingerprint(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
            )
            keys, owners = fuzzy_keys(fingerprints)
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints[owners]})


def _find_near_pairs(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare the members of each tile with its others, a bounded number at a time, and give the near ones."""
    for batch in tiles:
        members = batch["members"].flatten().to_numpy()
        others = batch["others"].flatten().to_numpy()
        tile_of = pc.list_parent_indices(batch["members"]).to_numpy()
        sizes = batch["others"].value_lengths().to_numpy().astype(np.int64)
        starts = (np.cumsum(sizes) - sizes)[tile_of]
        counts = sizes[tile_of]
        for run in split_by_size(counts, _COMPARISON_BATCH_SIZE):
            left = np.repeat(members[run], counts[run])
            right = others[ranges(starts[run], counts[run])]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            near = (distances > 0) & (distances <= max_distance)
            yield np.stack([left[near], right[near]])
