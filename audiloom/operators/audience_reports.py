"""Reports on audience size, composition and purchase behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
)

from audiloom.functions.identity import ADID, IDFA
from audiloom.operators.cooccurrence import jaccard, pair_counts
from audiloom.operators.profiles import code_holders, held_codes
from audiloom.operators.purchases import buyer_totals
from audiloom.sources.scratch import materialize


def audience_sizes(members: DataFrame, audiences: DataFrame) -> DataFrame:
    """Count members by ID type for each `custom_segment` in `audiences`, with zeros for empty audiences."""
    id_type = col("scode_type")
    sizes = members.groupBy("custom_segment").agg(
        count("*").alias("members"),
        count_if(id_type == IDFA).alias(IDFA),
        count_if(id_type == ADID).alias(ADID),
        count_if(id_type.isNull()).alias("untyped"),
    )
    return (
        audiences.select("custom_segment")
        .distinct()
        .join(sizes, "custom_segment", "left")
        .fillna(0)
    )


def audience_churn(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count retained, added and removed devices per audience between two daily membership snapshots.

    `retention` is the fraction of old members retained, or null if the audience was previously empty.
    """
    combined = old.withColumn("side", lit(-1)).unionByName(
        new.withColumn("side", lit(1))
    )
    net_change = col("balance")
    counts = (
        combined.groupBy("custom_segment", "scode")
        .agg(F.sum("side").alias("balance"))
        .groupBy("custom_segment")
        .agg(
            count_if(net_change == 0).alias("stayed"),
            count_if(net_change > 0).alias("joined"),
            count_if(net_change < 0).alias("departed"),
        )
    )
    return counts.withColumn(
        "retention", try_divide("stayed", col("stayed") + col("departed"))
    )


def audience_preview(members: DataFrame, size: int = 5) -> DataFrame:
    """Return the `size` smallest IDs per audience as a deterministic sample for spot-checking rules."""
    sample = top_n_per_audience(members, size, col("scode"))
    return sample.select("custom_segment", "position", "scode", "scode_type")


def audience_overlap(members: DataFrame) -> DataFrame:
    """Return the shared device count and Jaccard similarity for each pair of overlapping audiences."""
    per_device = members.groupBy("scode").agg(
        collect_set("custom_segment").alias("segment_list")
    )
    return pair_counts(materialize(per_device, "device-audiences")).select(
        col("segment_a").alias("audience_a"),
        col("segment_b").alias("audience_b"),
        "shared",
        col("devices_a").alias("members_a"),
        col("devices_b").alias("members_b"),
        jaccard().alias("jaccard"),
    )


def segment_affinity(
    members: DataFrame, profiles: DataFrame, size: int = 10, min_shared: int = 5
) -> DataFrame:
    """Return each audience's most over-represented codes.

    `affinity` is a code's prevalence among members with a profile, divided by its prevalence among all profiles.
    """
    profiled = members.select("scode", "custom_segment").join(
        profiles.select("scode", "segment_list"), "scode"
    )
    # Append a null sentinel code to every profile so the same aggregation also counts the profiled members.
    with_sentinel = profiled.withColumn(
        "segment_list", array_append("segment_list", lit(None).cast("string"))
    )
    counts = (
        held_codes(with_sentinel)
        .groupBy("custom_segment", "segment")
        .agg(count("*").alias("shared"))
    )
    code_counts = materialize(counts, "audience-codes")
    sizes = code_counts.filter(col("segment").isNull()).select(
        "custom_segment", col("shared").alias("profiled")
    )
    candidates = code_counts.filter(col("shared") >= min_shared).join(
        code_holders(profiles), "segment"
    )
    # The quotient has 25 decimal places, enough to distinguish any two ratios of 12-digit counts, unlike a double.
    ratio = col("shared").cast("decimal(25,12)") / col("holders").cast("decimal(12,0)")
    top_codes = top_n_per_audience(
        candidates, size, ratio.desc(), desc("shared"), col("segment")
    )
    affinity = (col("shared") / col("profiled")) / (col("holders") / profiles.count())
    return top_codes.join(sizes, "custom_segment").select(
        "custom_segment",
        "position",
        "segment",
        "shared",
        "holders",
        affinity.alias("affinity"),
    )


def purchase_performance(members: DataFrame, events: DataFrame) -> DataFrame:
    """Compute purchase metrics per audience from `events`. Purchases are aggregated per device before the join."""
    totals = (
        members.join(buyer_totals(events), "scode", "left")
        .groupBy("custom_segment")
        .agg(
            count("*").alias("members"),
            count("purchases").alias("buyers"),
            F.sum("purchases").alias("purchases"),
            F.sum("spend").alias("spend"),
        )
    )
    return totals.fillna(0).withColumn("conversion", col("buyers") / col("members"))


def top_n_per_audience(df: DataFrame, size: int, *order_by: Column) -> DataFrame:
    """Return the top `size` rows per audience, ranked in `position`. Spark applies the limit before the shuffle."""
    position = row_number().over(
        Window.partitionBy("custom_segment").orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(col("position") <= size)
