"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of the number of devices."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    size,
    theta_intersection,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from audiloom.functions.commerce import parse_price
from audiloom.operators.frames import broadcast_if_small, repartition_by_keys
from audiloom.operators.purchases import valid_purchases
from audiloom.operators.ranking import with_rows_before
from audiloom.operators.rules import rule_definitions
from audiloom.operators.signals import activity_codes, exposed_signals
from audiloom.sources.scratch import materialize

# Log2 of the sketch sizes. 2^14 entries give a standard error of 0.8%, and 2^13 give 1.1%.
REACH_PRECISION = 14
OVERLAP_PRECISION = 13

# Approximate quantiles have a relative rank error of at most 1/accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def activity_sketches(activity: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return (day, segment, sketch) with a HyperLogLog sketch of the devices that browsed each segment per day."""
    signals = exposed_signals(activity_codes(activity), dictionary)
    return signals.groupBy("day", "segment").agg(
        hll_sketch_agg("scode", REACH_PRECISION).alias("sketch")
    )


def period_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily activity sketches to estimate each segment's distinct device count over the period."""
    return sketches.groupBy("segment").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_estimate")
    )


def profile_sketches(device_segments: DataFrame) -> DataFrame:
    """Return (segment, sketch) with theta sketches of devices. Unlike HyperLogLog, these support intersection."""
    return device_segments.groupBy("segment").agg(
        theta_sketch_agg("scode", REACH_PRECISION).alias("sketch")
    )


def rule_reach(rules: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate each audience's size using only profile sketches.

    An audience is a union of terms: each code of an any-of row, and the intersection of an all-of row's codes.
    """
    terms = when(col("needs_all"), array("codes")).otherwise(
        transform("codes", lambda code: array(code))
    )
    term_sketches = (
        rule_definitions(rules)
        .select("custom_segment", explode(terms).alias("term"))
        .distinct()
        .withColumn("segment", explode("term"))
        .join(sketches, "segment")
        .groupBy("custom_segment", "term")
        .agg(
            theta_intersection_agg("sketch").alias("sketch"),
            count("*").alias("held_codes"),
        )
        .filter(col("held_codes") == size("term"))
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", REACH_PRECISION)).alias(
        "members_estimate"
    )
    estimates = term_sketches.groupBy("custom_segment").agg(estimate)
    return (
        rules.select("custom_segment")
        .distinct()
        .join(estimates, "custom_segment", "left")
        .fillna(0)
    )


def audience_similarity(members: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of every pair of non-empty audiences, including disjoint pairs.

    Members are scanned once to build a sketch per audience. The pairwise join uses only those sketches and
    generates exactly one row per output pair.
    """
    # Hash IDs first because sketches ignore empty strings, which count as valid IDs here.
    sketch = theta_sketch_agg(xxhash64("scode"), OVERLAP_PRECISION).alias("sketch")
    sketches = materialize(
        members.groupBy("custom_segment").agg(sketch), "audience-sketches"
    )
    indexed = with_rows_before(sketches, col("custom_segment"))
    preceding_index = explode(sequence(lit(0), col("rows_before") - 1))
    exploded = repartition_by_keys(
        indexed.filter(col("rows_before") > 0), "custom_segment"
    ).withColumn("rows_before", preceding_index)
    pairs = exploded.toDF("audience_b", "sketch_b", "number").join(
        broadcast_if_small(indexed.toDF("audience_a", "sketch_a", "number")), "number"
    )
    union_sketch = theta_union("sketch_a", "sketch_b", OVERLAP_PRECISION)
    # Restrict the intersection to the union's sample so the errors of the two estimates cancel.
    intersection_sketch = theta_intersection(
        union_sketch, theta_intersection("sketch_a", "sketch_b")
    )
    similarity = theta_sketch_estimate(intersection_sketch) / theta_sketch_estimate(
        union_sketch
    )
    return pairs.select(
        "audience_a", "audience_b", similarity.alias("jaccard_estimate")
    )


def price_quantiles(events: DataFrame) -> DataFrame:
    """Return the exact daily count and approximate price quantiles of purchases with a positive price."""
    prices = valid_purchases(events).select(
        "day", parse_price(col("price")).alias("price")
    )
    estimates = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        prices.filter(col("price") > 0)
        .groupBy("day")
        .agg(
            count("*").alias("purchases"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_ids(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return (deviceid, rows_estimate) for IDs that account for at least `min_share` of rows with a non-null ID.

    The first pass counts the IDs that reach half of `min_share` within each batch. This undercounts any ID by less
    than half the threshold, so no heavy hitter is missed. The second pass counts only the candidates, which avoids
    shuffling all distinct IDs and makes the reported counts exact.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield counts for each batch's frequent IDs, plus the remaining row count under a null ID."""
        for batch in batches:
            id_counts = pa.RecordBatch.from_struct_array(batch.column(0).value_counts())
            frequent = id_counts.filter(
                id_counts["counts"].to_numpy() >= min_share / 2 * len(batch)
            )
            remainder = pa.record_batch(
                [[None], [len(batch) - frequent["counts"].to_numpy().sum()]],
                id_counts.schema,
            )
            yield from (
                part.rename_columns(["candidate", "noted"])
                for part in (frequent, remainder)
            )

    ids = events.select("deviceid").filter(col("deviceid").isNotNull())
    summaries = ids.mapInArrow(summarize_batches, "candidate string, noted bigint")
    partial_counts = materialize(
        summaries.groupBy("candidate").agg(F.sum("noted").alias("noted")), "noted-ids"
    )
    frequent_ids = partial_counts.filter(
        col("noted") >= min_share / 2 * partial_counts.agg(F.sum("noted")).scalar()
    )
    # Safe to broadcast: at most 2 / min_share IDs can pass the filter.
    candidates = broadcast(frequent_ids.select("candidate"))
    tagged = ids.join(candidates, col("deviceid") == col("candidate"), "left")
    counts = materialize(tagged.groupBy("candidate").count(), "candidate-counts")
    total = counts.agg(F.sum("count")).scalar()
    heavy_hitters = counts.filter(
        col("candidate").isNotNull() & (col("count") / total >= min_share)
    )
    return heavy_hitters.toDF("deviceid", "rows_estimate")
