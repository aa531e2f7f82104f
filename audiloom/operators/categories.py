"""The four-level product taxonomy. The source table stores one snapshot (edition) per `day`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, inline, lit, struct

from audiloom.operators.entries import (
    CATEGORY_NAMESPACE,
    to_dictionary_entries,
    build_hierarchy_path,
)
from audiloom.operators.snapshots import latest_snapshot

# The taxonomy snapshot used to build the dictionary, and the prefix for global category codes.
PINNED_EDITION = "20230701"
CODE_PREFIX = "30"

LEVELS = (1, 2, 3, 4)
LEAF_LEVEL = LEVELS[-1]


def filter_edition(
    categories: DataFrame, snapshot_day: str = PINNED_EDITION
) -> DataFrame:
    """Filter the taxonomy to a single snapshot."""
    return categories.filter(col("day") == snapshot_day)


def global_code(level: int) -> Column:
    """Build the global code for a row's node at `level`. It includes the level, as levels reuse source codes."""
    return concat(lit(f"{CODE_PREFIX}{level}"), col(f"lv{level}_code"))


def category_entries(taxonomy: DataFrame) -> DataFrame:
    """Build one exposed dictionary entry per leaf row, using its full path as the description."""
    return to_dictionary_entries(
        taxonomy,
        CATEGORY_NAMESPACE,
        old_code=col("lv4_code"),
        new_code=global_code(LEAF_LEVEL),
        label=col("lv4_name"),
        description=category_path(),
    )


def category_path() -> Column:
    """Build the path of category names from the top level to the leaf."""
    return build_hierarchy_path(*(col(f"lv{level}_name") for level in LEVELS))


def leaf_ancestry(taxonomy: DataFrame) -> DataFrame:
    """Explode each leaf into (leaf, code, level, name) rows for itself and its ancestors, using global codes."""
    nodes = (
        struct(
            global_code(level).alias("code"),
            lit(level).alias("level"),
            col(f"lv{level}_name").alias("name"),
        )
        for level in LEVELS
    )
    exploded = taxonomy.select(
        global_code(LEAF_LEVEL).alias("leaf"), inline(array(*nodes))
    )
    return exploded.filter(col("code").isNotNull())


def category_nodes(taxonomy: DataFrame) -> DataFrame:
    """Return the distinct nodes at every level, keeping the smallest name if a node has several."""
    return (
        leaf_ancestry(taxonomy)
        .groupBy("code", "level")
        .agg(F.min("name").alias("name"))
    )


def get_latest_labels(categories: DataFrame) -> DataFrame:
    """Return the latest snapshot's leaf labels as (lv4_code, label), for use as overrides."""
    return latest_snapshot(categories).select(
        "lv4_code", col("lv4_name").alias("label")
    )


def override_labels(taxonomy: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply (lv4_code, label) overrides to leaf names and flag changed rows as `corrected`.

    Overrides are deduplicated to the smallest non-empty label per code, so the join preserves the row count.
    """
    labels = (
        overrides.filter(col("label") != "")
        .groupBy("lv4_code")
        .agg(F.min("label").alias("label"))
    )
    updates = {
        "lv4_name": coalesce("label", "lv4_name"),
        "corrected": col("label").isNotNull()
        & ~col("label").eqNullSafe(col("lv4_name")),
    }
    return taxonomy.join(labels, "lv4_code", "left").withColumns(updates).drop("label")
