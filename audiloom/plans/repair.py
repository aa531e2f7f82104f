"""Backfill published partitions affected by late-arriving data.

Late data invalidates the partitions that read it, and the change cascades: profile partition D-2 feeds membership
partition D-1, which feeds profile partition D. Only the affected partitions are republished, oldest first.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrays_overlap,
    col,
    collect_list,
    flatten,
    lit,
    lower,
    split,
    stack,
    when,
)

from audiloom.functions.days import parse_day, shift_day
from audiloom.operators.audiences import evaluation_day, membership_day
from audiloom.operators.frames import union_all
from audiloom.operators.profiles import held_codes
from audiloom.operators.rules import active_rules
from audiloom.operators.signals import SourceDays, resolve_source_days
from audiloom.operators.stored_queries import run_query_rules
from audiloom.plans.authoring import with_registered_rules
from audiloom.plans.daily import DailyJob
from audiloom.sources.inputs import Inputs
from audiloom.sources.literals import create_local_df
from audiloom.sources.schemas import DEVICE_ID_COLUMNS, MEMBERS, PROFILES, Table
from audiloom.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

LateDays = Mapping[str, Collection[str]]
_BALANCE_SCHEMA = "output string, day string, scode string, segment string, balance int"


def backfill_late_input(job: DailyJob, late_days: LateDays) -> DataFrame:
    """Republish the partitions that depend on each table's `late_days`, which must already be in the job's inputs.

    Returns the corrections as (output, day, scode, segment, action), where the action is 'add' or 'remove'.
    The result is materialized, so superseded releases may be deleted once this returns.
    The backfill is idempotent, so an interrupted call is safe to retry.
    """
    if unsupported_tables := late_days.keys() - DEVICE_ID_COLUMNS.keys():
        raise ValueError(
            f"{', '.join(sorted(unsupported_tables))} cannot be repaired by day; run a backfill"
        )
    for day in (day for days in late_days.values() for day in days):
        parse_day(day)
    member_days, profile_days = (
        set(job.warehouse.published_days(table)) for table in (MEMBERS, PROFILES)
    )
    sources = job.signal_policy.sources
    days_read = (
        resolve_source_days(
            job.inputs, late_days.keys() & sources, sorted(profile_days)
        )
        if profile_days
        else {}
    )
    stale_profile_days = _find_affected_runs(late_days, days_read)
    queries = _find_queries_on_late_tables(job, late_days)
    deltas = [create_local_df(job.inputs.spark, [], _BALANCE_SCHEMA)]
    for run_date in sorted(profile_days | {shift_day(day, 1) for day in member_days}):
        day, has_stale_input = (
            membership_day(run_date),
            evaluation_day(run_date) in stale_profile_days,
        )
        if day in member_days and (
            has_stale_input or _query_results_differ(job, late_days, queries, run_date)
        ):
            deltas.append(
                _republish(job, MEMBERS, day, job.publish_memberships, run_date)
            )
            stale_profile_days |= {run_date} & profile_days
        if run_date in stale_profile_days:
            # Resolve the other sources once, at the first stale partition, for that date and all later ones.
            remaining_dates = sorted(date for date in profile_days if date >= run_date)
            days_read |= resolve_source_days(
                job.inputs, sources - days_read.keys(), remaining_dates
            )
            publish = partial(job.publish_profiles, days_read=days_read)
            deltas.append(_republish(job, PROFILES, run_date, publish, run_date))
    net_df = (
        union_all(deltas)
        .groupBy("output", "day", "scode", "segment")
        .agg(F.sum("balance").alias("balance"))
    )
    action = when(col("balance") > 0, "add").otherwise("remove")
    return materialize(
        net_df.filter(col("balance") != 0).withColumn("action", action).drop("balance"),
        "corrections",
    )


def exclude_late_days(inputs: Inputs, late_days: LateDays) -> Inputs:
    """Return the inputs with the late-arriving partitions filtered out."""
    return inputs.replacing(
        **{
            name: inputs[name].filter(~col("day").isin(*days))
            for name, days in late_days.items()
        }
    )


def _find_affected_runs(late_days: LateDays, days_read: SourceDays) -> set[str]:
    """Return the run dates whose profiles depend on a late activity partition or a late snapshot."""
    return {
        run_date
        for name, days in days_read.items()
        for run_date, day in days.items()
        if day in late_days[name]
    }


def _find_queries_on_late_tables(
    job: DailyJob, late_days: LateDays
) -> DataFrame | None:
    """Return the active query rules of any date that reference a table with late data, or None if there are none."""
    uses_late_table = arrays_overlap(
        split(lower("query"), r"\W+"), lit(list(late_days)).cast("array<string>")
    )
    rules = active_rules(
        with_registered_rules(job.inputs, job.warehouse)["query_rules"]
    ).filter(uses_late_table)
    return None if rules.isEmpty() else rules


def _query_results_differ(
    job: DailyJob, late_days: LateDays, queries: DataFrame | None, run_date: str
) -> bool:
    """Check if late data changes query results. SQL can read any partition, so `queries` run with and without it."""
    if queries is None:
        return False
    inputs = with_registered_rules(job.inputs, job.warehouse)
    rules = active_rules(queries, run_date)
    with scratch_scope():
        before, after = (
            run_query_rules(rules, query_inputs, evaluation_day(run_date)).members()
            for query_inputs in (exclude_late_days(inputs, late_days), inputs)
        )
        return (
            not before.union(after)
            .groupBy("scode", "custom_segment")
            .count()
            .filter(col("count") == 1)
            .isEmpty()
        )


def _republish(
    job: DailyJob,
    table: Table,
    day: str,
    publish: Callable[[str], object],
    run_date: str,
) -> DataFrame:
    """Rerun a publish step and return the partition's device-segment pairs with balance -1 (old) or 1 (new).

    Publishing leaves the superseded files intact, so both releases are read in place.
    """
    previous_df = job.warehouse.read_day(table, day).withColumn("balance", lit(-1))
    publish(run_date)
    log.info("published day %s of %s again", day, table.name)
    combined_df = previous_df.unionByName(
        job.warehouse.read_day(table, day).withColumn("balance", lit(1))
    )
    if table == PROFILES:
        return _changed_holdings(combined_df).withColumn("output", lit("profiles"))
    device_segments = combined_df.select(
        "day", "scode", col("custom_segment").alias("segment"), "balance"
    )
    return device_segments.withColumn("output", lit("members"))


def _changed_holdings(profiles: DataFrame) -> DataFrame:
    """Diff two profile releases into (day, scode, segment, balance), omitting each device's unchanged codes.

    Arrays are compared before exploding, so unchanged codes produce no rows. If a device has duplicate codes in
    either release, all its codes are emitted, since the net change can only be found by summing their balances.
    """

    def collect_segments(balance: int) -> Column:
        return flatten(
            collect_list(when(col("balance") == balance, col("segment_list")))
        )

    df = profiles.groupBy("scode", "day").agg(
        collect_segments(-1).alias("before"), collect_segments(1).alias("after")
    )
    before, after = col("before"), col("after")
    no_duplicates = (array_distinct(before) == before) & (
        array_distinct(after) == after
    )
    removed = when(no_duplicates, array_except(before, after)).otherwise(before)
    added = when(no_duplicates, array_except(after, before)).otherwise(after)
    deltas = stack(lit(2), lit(-1), removed, lit(1), added).alias(
        "balance", "segment_list"
    )
    return held_codes(df.filter(before != after).select("day", "scode", deltas))
