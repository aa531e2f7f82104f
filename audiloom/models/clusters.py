"""K-means clustering of device profiles to find candidate audiences."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, zip_with

from audiloom.models.groups import (
    sum_by_group,
    group_sizes,
    item_totals,
    fit_groups,
    lookup_group_size,
    with_group_scores,
)
from audiloom.operators.frames import cached_by_device


def cluster_devices(
    profiles: DataFrame, clusters: int = 12, tolerance: float = 0.001
) -> DataFrame:
    """Run k-means on L2-normalized profiles and return (scode, code_count, cluster_id, distance).

    `distance` is the squared distance to the device's final cluster centroid, so typical members have low values.
    Iteration stops when the relative decrease in total squared distance is at most `tolerance`.
    """
    with cached_by_device(
        profiles.select("scode", col("segment_list").alias("items"))
    ) as devices:
        assignments = fit_groups(
            devices, clusters, partial(_score_clusters, devices, clusters), tolerance
        )
    _, scored = _score_clusters(assignments, clusters, item_totals(assignments))
    return scored.select(
        "scode",
        F.size("items").cast("bigint").alias("code_count"),
        col("group").alias("cluster_id"),
        greatest(1 - col("fits")[col("group")], lit(0.0)).alias("distance"),
    )


def _score_clusters(
    devices: DataFrame, clusters: int, totals: DataFrame
) -> tuple[float, DataFrame]:
    """Return the within-cluster sum of squares and the devices with `fits` (1 - squared distance to each centroid).

    For a unit vector x and centroid m, the score is 2 x.m - m.m, where x.m depends only on the device's own codes.
    """
    sizes = group_sizes(totals)
    mean = col("entries") / lookup_group_size(sizes)
    scale = 1 / sqrt(F.size("items"))
    sq_norms = totals.agg(sum_by_group(mean * mean, clusters)).first()[0]
    scored = with_group_scores(
        devices,
        totals.groupBy("item").agg(sum_by_group(mean, clusters).alias("weights")),
        clusters,
    )
    scores = zip_with(
        "fits",
        lit(sq_norms).cast("array<double>"),
        lambda dot, sq_norm: 2 * scale * dot - sq_norm,
    )
    return sum(
        size * (1 - sq_norms[group]) for group, size in sizes.items()
    ), scored.withColumn("fits", scores)
