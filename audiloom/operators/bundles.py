"""Segment bundles: connected components of the co-occurrence graph, used as candidates for any-of audiences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    stack,
)

from audiloom.operators.cooccurrence import either_devices, pair_counts
from audiloom.operators.profiles import held_codes
from audiloom.sources.scratch import materialize


def segment_bundles(
    profiles: DataFrame, min_shared: int = 3, min_jaccard_pct: int = 10
) -> DataFrame:
    """Return (segment, bundle, bundle_size) for each code in `profiles`. A bundle's ID is its smallest code.

    Two codes are linked if they share at least `min_shared` devices and their Jaccard % is at least `min_jaccard_pct`.
    """
    edges = pair_counts(profiles, min_shared).filter(
        100 * col("shared") >= min_jaccard_pct * either_devices()
    )
    roots = connected_components(
        edges.select(col("segment_b").alias("node"), col("segment_a").alias("root"))
    )
    sizes = roots.groupBy(col("root").alias("bundle")).agg(
        (count("*") + 1).alias("bundle_size")
    )
    return (
        held_codes(profiles)
        .select("segment")
        .distinct()
        .join(roots.withColumnRenamed("node", "segment"), "segment", "left")
        .select("segment", coalesce("root", "segment").alias("bundle"))
        .join(sizes, "bundle", "left")
        .select(
            "segment", "bundle", coalesce("bundle_size", lit(1)).alias("bundle_size")
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given (node, root) edges with `root < node`.

    Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond"),
    so the number of iterations for a long chain is logarithmic in its length.
    """
    while True:
        edges = materialize(edges, "bundle-links")
        neighbours = edges.select(
            stack(lit(2), "node", "root", "root", "node").alias("node", "root")
        )
        if _is_star_forest(neighbours):
            return edges
        edges = _small_star(_large_star(neighbours))


def _is_star_forest(neighbours: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    not_converged = (F.min("root") < col("node")) & (count("*") > 1)
    return (
        neighbours.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(neighbours: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = _with_min_neighbour(neighbours).filter(
        col("root") > col("node")
    )
    return larger_neighbours.select("root", "lowest").toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relinked = (
        _with_min_neighbour(edges)
        .select(explode(array("node", "root")), "lowest")
        .toDF("node", "root")
    )
    return relinked.filter(col("node") != col("root")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.withColumn(
        "lowest", least("node", F.min("root").over(Window.partitionBy("node")))
    )
