"""Frequent itemset mining: segment combinations shared by enough devices to serve as all-of audiences."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_set,
    explode,
    lit,
    reverse,
    size,
    sort_array,
    when,
)

from audiloom.functions.codes import collect_codes, string_array
from audiloom.operators.cooccurrence import pair_counts
from audiloom.operators.frames import broadcast_if_small, union_all
from audiloom.sources.scratch import materialize


def frequent_segment_sets(
    profiles: DataFrame, min_devices: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return (segment_list, devices) for every itemset of two or more codes that meets both thresholds.

    Itemsets grow by one code per iteration, in ascending order of frequency, so each is generated once. A candidate
    row holds a frequent `prefix` and its devices' possible extensions in `options`; devices with the same values
    share a row. All counts are plain sums, so the devices with a common code are never shuffled to a single task.
    """
    min_count = max(min_devices, math.ceil(profiles.count() * min_support), 1)
    pairs = materialize(pair_counts(profiles, min_count), "frequent-pairs")
    pair_lookup = broadcast_if_small(_more_frequent_partners(pairs))
    itemsets = [
        pairs.select(
            array("segment_a", "segment_b").alias("segment_list"),
            col("shared").alias("devices"),
        )
    ]

    support = F.sum("devices").alias("devices")
    itemset = sort_array(array_append("prefix", col("code"))).alias("segment_list")
    seeds = profiles.select(string_array([]), "segment_list", lit(1)).toDF(
        "prefix", "options", "devices"
    )
    candidates = _extend_prefixes(seeds, pair_lookup)
    while True:
        candidates = materialize(
            _extend_prefixes(candidates, pair_lookup)
            .groupBy("prefix", "options")
            .agg(support),
            "set-prefixes",
        )
        counts = (
            candidates.withColumn("code", explode("options"))
            .groupBy("prefix", "code")
            .agg(support)
        )
        frequent = materialize(
            counts.filter(col("devices") >= min_count), "frequent-sets"
        )
        if frequent.isEmpty():
            return union_all(itemsets)
        itemsets.append(frequent.select(itemset, "devices"))
        extensions = frequent.groupBy("prefix").agg(
            collect_set("code").alias("allowed")
        )
        candidates = _prune_candidates(
            candidates.join(broadcast_if_small(extensions), "prefix")
        )


def _more_frequent_partners(pairs: DataFrame) -> DataFrame:
    """Return (code, allowed), mapping each code to the more common codes it forms a frequent pair with."""
    pair = array("segment_a", "segment_b")
    ordered_pair = when(col("devices_a") <= col("devices_b"), pair).otherwise(
        reverse(pair)
    )
    return pairs.groupBy(ordered_pair[0].alias("code")).agg(
        collect_codes(ordered_pair[1]).alias("allowed")
    )


def _extend_prefixes(candidates: DataFrame, pair_lookup: DataFrame) -> DataFrame:
    """Extend each prefix by each code in `options`, keeping only options that form a frequent pair with that code."""
    exploded = candidates.withColumn("code", explode("options")).join(
        pair_lookup, "code"
    )
    return _prune_candidates(
        exploded.withColumn("prefix", array_append("prefix", col("code")))
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    pruned = candidates.select(
        "prefix", array_intersect("allowed", "options").alias("options"), "devices"
    )
    return pruned.filter(size("options") > 0)
