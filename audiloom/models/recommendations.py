"""Recommend product categories that a device is likely to browse next.

Devices are clustered by browsing history, and each category is scored by its probability in the device's group.
Devices in a group share one ranking, so each only needs enough top entries to fill its list with unseen categories.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    map_keys,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    zip_with,
)

from audiloom.functions.identity import is_eligible
from audiloom.models.groups import (
    sum_by_group,
    explode_items,
    item_totals,
    fit_groups,
    with_group_scores,
)
from audiloom.operators.frames import broadcast_if_small, cached_by_device
from audiloom.operators.ranking import with_rows_before


def recommend_categories(
    history: DataFrame, size: int = 10, tastes: int = 24, tolerance: float = 0.001
) -> DataFrame:
    """Return each eligible device's top `size` unseen categories as (scode, position, category_key, score).

    `history` contains activity rows and `tastes` is the number of groups. Each iteration assigns every device to
    its maximum-likelihood group, until the relative log-likelihood improvement is at most `tolerance`.
    """
    browsed = history.filter(is_eligible(col("deviceid"))).select(
        col("deviceid").alias("scode"), explode(map_keys("category_map")).alias("item")
    )
    with cached_by_device(
        browsed.groupBy("scode").agg(sort_array(collect_set("item")).alias("items"))
    ) as devices:
        assignments = fit_groups(
            devices, tastes, partial(_score_groups, devices, tastes), tolerance
        )
    return _top_unseen_categories(
        assignments, _category_probabilities(item_totals(assignments), tastes), size
    )


def _score_groups(
    devices: DataFrame, tastes: int, totals: DataFrame
) -> tuple[float, DataFrame]:
    """Return the total negative log-likelihood and the devices with per-group log-likelihoods in `fits`."""
    model = _category_probabilities(totals, tastes).withColumn(
        "weights", transform("chances", lambda prob: log(prob))
    )
    terms = model.select(
        explode(
            zip_with("holders", "weights", lambda n, log_prob: -n * log_prob)
        ).alias("cost")
    )
    return terms.agg(F.sum("cost")).first()[0] or 0.0, with_group_scores(
        devices, model.select("item", "weights"), tastes
    )


def _category_probabilities(totals: DataFrame, tastes: int) -> DataFrame:
    """Return (item, holders, chances) with each category's device count and smoothed probability per group.

    Pseudocounts follow the global category distribution, so categories unseen in a group have nonzero probability.
    They sum to the larger of the group's total count and the category count, so sparse groups rely more on the prior.
    """
    device_count = col("holders")
    global_sum = F.sum(device_count)
    group_sums = sum_by_group(device_count, tastes)
    global_total, group_totals, num_categories = totals.agg(
        global_sum, group_sums, count_distinct("item")
    ).first()
    counts = totals.groupBy("item").agg(
        (global_sum / global_total).alias("share"), group_sums.alias("holders")
    )

    def smooth_probability(item_count: Column, group_total: Column) -> Column:
        prior_weight = greatest(group_total, lit(num_categories))
        return (item_count + prior_weight * col("share")) / (group_total + prior_weight)

    probabilities = zip_with(
        "holders", lit(group_totals).cast("array<bigint>"), smooth_probability
    )
    return counts.select("item", "holders", probabilities.alias("chances"))


def _top_unseen_categories(
    assignments: DataFrame, probabilities: DataFrame, size: int
) -> DataFrame:
    """Return the top `size` unseen categories per device. Only its group's top (`size` + seen count) can qualify."""
    num_categories = probabilities.count()
    scores = probabilities.select("item", posexplode("chances").alias("group", "score"))
    ranking = with_rows_before(scores, col("group"), desc("score"), col("item")).drop(
        "group"
    )
    group_offset = col("group").cast("bigint") * num_categories
    indices = sequence(
        group_offset,
        group_offset + least(F.size("items") + size, lit(num_categories)) - 1,
    )
    candidate_ranks = assignments.select("scode", explode(indices).alias("rows_before"))
    candidates = candidate_ranks.join(broadcast_if_small(ranking), "rows_before")
    unseen = candidates.join(
        explode_items(assignments).hint("merge"), ["scode", "item"], "left_anti"
    )
    position = (
        row_number()
        .over(Window.partitionBy("scode").orderBy("rows_before"))
        .alias("position")
    )
    ranked = unseen.select(
        "scode", position, col("item").alias("category_key"), "score"
    )
    return ranked.filter(col("position") <= size)
