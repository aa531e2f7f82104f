"""As-of lookups for tables that store a full snapshot per day.

The snapshot is selected per table, not per device: devices missing from it do not fall back to older snapshots.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from audiloom.functions.days import shift_day
from audiloom.operators.frames import union_all

RECENT_DAYS = 35


def latest_snapshot(table: DataFrame, as_of: str | None = None) -> DataFrame:
    """Return the rows of the latest snapshot, or of the latest on or before `as_of` if given."""
    history = table if as_of is None else table.filter(col("day") <= as_of)
    return history.filter(col("day") == history.agg(F.max("day")).scalar())


def snapshot_days(
    tables: Mapping[str, DataFrame], run_dates: Sequence[str]
) -> dict[str, dict[str, str]]:
    """For each table, map each run date to the latest snapshot day on or before it, if any.

    Resolving the days up front lets later scans prune partitions with literal filters. Recent partitions are
    searched first; older history is scanned only if no recent snapshot covers the earliest run date.
    """
    is_available = col("day") <= max(run_dates)
    is_recent = col("day") >= shift_day(min(run_dates), -RECENT_DAYS)
    days = _distinct_days(tables, is_available & is_recent)
    stale_tables = {
        name: table
        for name, table in tables.items()
        if all(day > min(run_dates) for day in days[name])
    }
    days |= _distinct_days(stale_tables, is_available)
    return {
        name: {
            run_date: day
            for day in sorted(table_days)
            for run_date in run_dates
            if day <= run_date
        }
        for name, table_days in days.items()
    }


def _distinct_days(
    tables: Mapping[str, DataFrame], day_filter: Column
) -> dict[str, list[str]]:
    """Collect each table's days matching `day_filter` in one job. The driver gets at most one row per table and day."""
    if not tables:
        return {}
    all_days = union_all(
        table.select(lit(name).alias("source"), "day") for name, table in tables.items()
    )
    rows = all_days.filter(day_filter).distinct().collect()
    return {name: [row.day for row in rows if row.source == name] for name in tables}
