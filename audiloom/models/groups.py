"""Shared helpers for clustering devices into a fixed number of groups based on their items.

Devices are (scode, items) rows. A model is a DataFrame with one row per item and an array of per-group weights.
It is joined rather than loaded into memory, so it scales to any number of items.
"""

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sqrt,
    when,
)

from audiloom.operators.frames import join_lookup
from audiloom.sources.scratch import materialize


def fit_groups(
    devices: DataFrame,
    num_groups: int,
    score_fn: Callable[[DataFrame], tuple[float, DataFrame]],
    tolerance: float,
) -> DataFrame:
    """Assign each device to its best `group`, iterating until the relative cost decrease is at most `tolerance`.

    `score_fn` takes the output of `item_totals` and returns the cost and the devices with per-group scores in `fits`.
    """
    assignments = initialize_groups(devices, num_groups)
    prev_cost = math.inf
    for iteration in count():
        totals = item_totals(assignments)
        while reassignments := _reseed_empty_groups(totals, num_groups):
            assignments = assignments.withColumn(
                "group", coalesce(*reassignments, "group")
            )
            totals = item_totals(assignments)
        cost, scored = score_fn(totals)
        assignments = scored.select(
            "scode", "items", best_group(col("fits")).alias("group")
        )
        if prev_cost - cost <= tolerance * abs(cost):
            return materialize(assignments, "device-groups")
        # The first iteration's cost excludes unassigned devices, so it is not a valid convergence baseline.
        prev_cost = cost if iteration else math.inf


def initialize_groups(devices: DataFrame, num_groups: int) -> DataFrame:
    """Add an initial `group`, seeding each group with one of the items that split the devices most evenly.

    Random initialization performs poorly on sparse data, where most devices have little in common. A device is
    assigned by its last matching seed item. If none match, its group is null until the first reassignment.
    """
    totals = item_totals(devices.withColumn("group", lit(0)))
    seeds = _find_split_items(totals, {0: devices.count()}, num_groups)
    matching_groups = (
        when(array_contains("items", item), group)
        for group, (_, item) in enumerate(seeds)
    )
    return devices.withColumn(
        "group", array_max(array(*matching_groups).cast("array<int>"))
    )


def item_totals(assignments: DataFrame) -> DataFrame:
    """Aggregate device statistics by (group, item).

    `holders` is the device count, `entries` sums the item's L2-normalized vector components, and `devices` weights
    each device by 1 / its item count. `signature` is a checksum that matches for items with the same set of devices.
    """
    size = F.size("items")
    stats = {
        "holders": lit(1),
        "entries": 1 / sqrt(size),
        "devices": 1 / size,
        "signature": F.hash("scode"),
    }
    exploded = explode_items(assignments.withColumns(stats))
    return materialize(
        exploded.groupBy("group", "item").agg(
            *(F.sum(name).alias(name) for name in stats)
        ),
        "item-totals",
    )


def group_sizes(totals: DataFrame) -> dict[int, int]:
    """Return the device count for each non-empty group."""
    sizes = (
        totals.filter(col("group").isNotNull())
        .groupBy("group")
        .agg(F.round(F.sum("devices")).cast("bigint"))
    )
    return dict(sizes.collect())


def lookup_group_size(sizes: dict[int, int]) -> Column:
    """Return an expression that looks up the row's `group` in `sizes`."""
    return coalesce(
        *(when(col("group") == group, size) for group, size in sizes.items()), lit(None)
    )


def sum_by_group(value: Column, num_groups: int) -> Column:
    """Aggregate `value` into an array of per-group sums, with 0 for groups that have no rows."""
    return array(
        *(
            F.sum(when(col("group") == group, value).otherwise(0))
            for group in range(num_groups)
        )
    )


def with_group_scores(
    devices: DataFrame, weights: DataFrame, num_groups: int
) -> DataFrame:
    """Add `fits`, an array of per-group scores, by summing the (item, weights) rows for each device's items."""
    sums = (F.sum(col("weights")[group]) for group in range(num_groups))
    weighted = join_lookup(explode_items(devices), weights, ["item"])
    # When devices are cached by ID, both sides are co-partitioned and the sort-merge join needs no shuffle.
    return devices.hint("merge").join(
        weighted.groupBy("scode").agg(array(*sums).alias("fits")), "scode"
    )


def best_group(scores: Column) -> Column:
    """Return the index of the highest-scoring group, breaking ties by lowest index."""
    # Single precision masks rounding differences from summation order, which could split identical devices on a tie.
    rounded = scores.cast("array<float>")
    return (array_position(rounded, array_max(rounded)) - 1).cast("int")


def explode_items(devices: DataFrame) -> DataFrame:
    """Explode to one row per device and item, replacing `items` with `item`."""
    return devices.withColumn("item", explode("items")).drop("items")


def _reseed_empty_groups(totals: DataFrame, num_groups: int) -> list[Column]:
    """Return expressions that reseed each empty group by splitting another group on an item, where possible."""
    sizes = group_sizes(totals)
    empty_groups = [group for group in range(num_groups) if group not in sizes]
    splits = (
        _find_split_items(totals, sizes, len(empty_groups))
        if empty_groups and sizes
        else []
    )
    return [
        when(
            (col("group") == source_group) & array_contains("items", item), target_group
        )
        for target_group, (source_group, item) in zip(empty_groups, splits)
    ]


def _find_split_items(
    totals: DataFrame, sizes: dict[int, int], limit: int
) -> list[tuple]:
    """Return the top (group, item) splits, ranked by the size of the smaller side and deduplicated by device set."""
    split_size = least("holders", lookup_group_size(sizes) - col("holders")).alias(
        "set_apart"
    )
    by_signature = totals.filter(col("group").isNotNull()).groupBy(
        "group", "signature", split_size
    )
    splits = by_signature.agg(F.min("item").alias("item")).filter(col("set_apart") > 0)
    return [
        (row.group, row.item)
        for row in splits.orderBy(desc("set_apart"), "item", "group").take(limit)
    ]
