"""Shared DataFrame helpers for unions, joins, partitioning and caching."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from audiloom.session import get_shuffle_partitions
from audiloom.sources.scratch import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the JSON-serialized size of `rows` is within the broadcast limit. Evaluates `rows` once."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `lookup` is within the broadcast limit.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a lookup table of any size, avoiding a shuffle for keys with more than `HOT_KEY_ROWS` rows.

    The whole lookup is broadcast if it fits. Otherwise only its hot-key entries are broadcast and the remaining
    rows are shuffled, which costs two extra scans of `rows`. If those entries are also too large, AQE handles the skew.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys)
    is_hot_key = (count("*") > HOT_KEY_ROWS).alias("is_popular")
    hot_keys = materialize(
        rows.groupBy(*keys).agg(is_hot_key).filter("is_popular").select(*keys),
        "popular-keys",
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, keys)
    hot_lookup = broadcast_if_small(
        materialize(lookup.join(hot_keys, keys, "left_semi"), "popular-entries")
    )
    remaining_rows = rows.join(broadcast_if_small(hot_keys), keys, "left_anti")
    return rows.join(hot_lookup, keys).unionByName(remaining_rows.join(lookup, keys))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `rows` across all shuffle partitions, for stages that are expensive relative to input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def persist_by_device(rows: DataFrame) -> DataFrame:
    """Cache `rows` partitioned and sorted by `scode`, so joins on that key shuffle only the other side."""
    return repartition_by_keys(rows, "scode").sortWithinPartitions("scode").persist()


@contextmanager
def cached_by_device(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` with `persist_by_device` for reuse across iterations, and unpersist on exit."""
    cached = persist_by_device(rows)
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


class SaltedSide:
    """One side of a salted join, with hot keys split into salt buckets of about `slice_rows` rows each.

    AQE detects skew from the size of a join's input. It misses many-to-many keys, whose input is small but
    whose output is large.
    """

    def __init__(
        self, rows: DataFrame, key: str, spread_by: str, slice_rows: int = 500
    ):
        hot_key_counts = rows.groupBy(key).count().filter(col("count") > slice_rows)
        hot_keys = hot_key_counts.select(
            key, ceil(col("count") / slice_rows).alias("slices")
        )
        self._key = key
        self._crowded = broadcast_if_small(materialize(hot_keys, "crowded-keys"))
        salted = self._with_slices(rows).withColumn(
            "slice", pmod(xxhash64(spread_by), col("slices"))
        )
        self._rows = salted.drop("slices")

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with `other` on the join key, replicating its rows across each key's salt buckets."""
        replicated = self._with_slices(other).withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        keys = [self._key, "slice"]
        return (
            repartition_by_keys(self._rows, *keys)
            .join(repartition_by_keys(replicated.drop("slices"), *keys), keys)
            .drop("slice")
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._crowded, self._key, "left").fillna({"slices": 1})
