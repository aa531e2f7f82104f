"""Resolve audiences whose rules reference other audiences in a single run, instead of one level every two days."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    collect_set,
    explode,
    lit,
    size,
)

from audiloom.operators.frames import broadcast_if_small, union_all
from audiloom.operators.profiles import audience_signals
from audiloom.operators.rules import RuleMatcher, rule_codes
from audiloom.sources.scratch import materialize


def nested_members(
    holdings: DataFrame, rules: DataFrame, query_members: DataFrame
) -> DataFrame:
    """Apply the code-list rules until memberships converge, and return (scode, custom_segment, first_round).

    Eligible `query_members` are added in iteration 0. Each later iteration matches on a device's codes and
    existing audiences, and `first_round` records the iteration that added the membership. Devices with no new
    memberships are dropped from the working set. Memberships are never removed, so cyclic rules still terminate.
    """
    matcher = RuleMatcher(rules)
    seeds = audience_signals(query_members)
    referenced_codes = broadcast_if_small(rule_codes(rules).select("segment"))
    referenced_holdings = holdings.join(
        referenced_codes, "segment", "left_semi"
    ).select("scode", "segment")
    initial_state = (
        seeds.withColumn("audience", col("segment"))
        .unionByName(referenced_holdings, allowMissingColumns=True)
        .groupBy("scode")
        .agg(
            collect_set("segment").alias("segment_list"),
            collect_set("audience").alias("audiences"),
        )
    )
    devices = materialize(initial_state, "nested-devices")

    memberships = [
        seeds.select(
            "scode", col("segment").alias("custom_segment"), lit(0).alias("first_round")
        )
    ]
    for iteration in count(1):
        matches = matcher.matches(devices.select("scode", "segment_list"))
        matched = devices.join(
            matches.groupBy("scode").agg(
                collect_set("custom_segment").alias("matched")
            ),
            "scode",
        )
        deltas = matched.withColumn(
            "joined", array_except("matched", "audiences")
        ).drop("matched")
        changed = materialize(deltas.filter(size("joined") > 0), "nested-members")
        if changed.isEmpty():
            return union_all(memberships)
        memberships.append(
            changed.select(
                "scode",
                explode("joined").alias("custom_segment"),
                lit(iteration).alias("first_round"),
            )
        )
        devices = changed.withColumns(
            {
                name: array_union(name, "joined")
                for name in ("segment_list", "audiences")
            }
        )
