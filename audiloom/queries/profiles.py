"""Queries on device signals, profiles and profile history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from audiloom.functions.codes import joined
from audiloom.functions.days import day_range, shift_day
from audiloom.operators import coverage, history
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.profiles import (
    activity_lookback,
    build_profile_days,
    with_lost_segments,
    merge_signals,
    restrict_to_exposed,
)
from audiloom.operators.signals import read_source_codes, translated_signals
from audiloom.plans.delivery import upsert_current_profiles
from audiloom.queries import common_sql as sql
from audiloom.queries.common import (
    RUN_DATE,
    holdings_for_runs,
    profiles_for_run,
    create_temp_warehouse,
    with_joined_segments,
)
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import CURRENT_PROFILES, SNAPSHOT_TABLES
from audiloom.sources.scratch import materialize


def base_profiles(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return each eligible device's exposed codes from the five signal tables, excluding audiences."""
    return with_joined_segments(profiles_for_run(Inputs(spark, data_dir), run_date))


BASE_PROFILES_SQL = sql.select_profiles(sql.holdings(), RUN_DATE)


def device_signals(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return each device ID's codes by source, from the previous day's activity and the four current snapshots."""
    return (
        _build_all_signals(Inputs(spark, data_dir), run_date)
        .select("source", "scode", "segment")
        .dropna()
        .distinct()
    )


DEVICE_SIGNALS_SQL = sql.signals()


def merged_signals(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return each device's merged signals, before hidden codes and untyped IDs are filtered out."""
    inputs = Inputs(spark, data_dir)
    merged = merge_signals(_build_all_signals(inputs, run_date), run_date)
    code_count = size("segment_list").cast("bigint").alias("code_count")
    return with_joined_segments(
        merged.select("scode", "segment_list", code_count, "scode_type")
    )


MERGED_SIGNALS_SQL = f"""
WITH ids AS (
    SELECT deviceid AS scode FROM activity WHERE day = '20230731'
    UNION {" UNION ".join(f"SELECT scode FROM ({sql.select_latest_snapshot(table)})" for table in SNAPSHOT_TABLES)})
SELECT scode, coalesce(string_agg(DISTINCT segment, ',' ORDER BY segment), '') AS segments,
    count(DISTINCT segment) AS code_count, {sql.id_type("scode")} AS scode_type
FROM ids LEFT JOIN ({sql.signals()}) USING (scode)
WHERE NOT starts_with(scode, 'CID') GROUP BY scode
"""


def profiles_under_edition(
    spark: SparkSession,
    data_dir: str,
    run_date: str = RUN_DATE,
    edition: str = "20230801",
) -> DataFrame:
    """Return the codes each profile would keep and lose if the product taxonomy were pinned to `edition`."""
    inputs = Inputs(spark, data_dir)
    profiles = restrict_to_exposed(
        merge_signals(_build_all_signals(inputs, run_date), run_date),
        build_dictionary(inputs),
    )
    comparison = with_lost_segments(
        profiles, build_dictionary(inputs, category_edition=edition)
    )
    lost_segments = joined(col("lost_list")).alias("lost_segments")
    return with_joined_segments(
        comparison.select("scode", "segment_list", lost_segments, "day", "scode_type")
    )


_NEWER_VERSION_EXPOSED_CODES = sql.EXPOSED_CODES.replace(
    "day = '20230701'", "day = '20230801'"
)
PROFILES_UNDER_EDITION_SQL = f"""
SELECT scode, coalesce(string_agg(segment, ',' ORDER BY segment) FILTER (stays), '') AS segments,
    coalesce(string_agg(segment, ',' ORDER BY segment) FILTER (stays IS NOT TRUE), '') AS lost_segments,
    '{RUN_DATE}' AS day, {sql.id_type("scode")} AS scode_type
FROM (SELECT *, segment IN ({_NEWER_VERSION_EXPOSED_CODES}) AS stays FROM ({sql.holdings()})) GROUP BY scode
"""


def source_segment_counts(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count each device's profile codes by source."""
    return coverage.source_segment_counts(
        holdings_for_runs(Inputs(spark, data_dir), run_date)
    )


SOURCE_SEGMENT_COUNTS_SQL = f"""
SELECT scode,
    count(*) FILTER (source = 'activity') AS activity_codes,
    count(*) FILTER (source = 'persona') AS persona_codes,
    count(*) FILTER (source = 'locations') AS location_codes,
    count(*) FILTER (source = 'predictions') AS prediction_codes,
    count(*) FILTER (source = 'carriers') AS carrier_codes,
    count(DISTINCT segment) AS total_codes
FROM ({sql.select_eligible_signals()}) GROUP BY scode
"""


def source_coverage(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count profiles by their combination of contributing sources."""
    return coverage.source_coverage(
        holdings_for_runs(Inputs(spark, data_dir), run_date)
    )


SOURCE_COVERAGE_SQL = f"""
SELECT sources, {sql.id_type("scode")} AS scode_type, count(*) AS devices, avg(codes) AS mean_codes
FROM (
    SELECT scode, string_agg(DISTINCT source, ',' ORDER BY source) AS sources, count(DISTINCT segment) AS codes
    FROM ({sql.select_eligible_signals()}) GROUP BY scode)
GROUP BY ALL
"""


def activity_lookback_segments(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, days: int = 7
) -> DataFrame:
    """Return category and brand segments with frequency and recency, looking back `days` days instead of one."""
    inputs = Inputs(spark, data_dir)
    return activity_lookback(
        inputs["activity"], build_dictionary(inputs), shift_day(run_date, -1), days
    )


ACTIVITY_LOOKBACK_SEGMENTS_SQL = f"""
SELECT scode, segment, count(*) AS active_days, max(day) AS last_day FROM ({sql.ACTIVITY_SEGMENTS})
WHERE day BETWEEN '20230725' AND '20230731' AND {sql.eligible("scode")} GROUP BY ALL
"""


def profile_changes(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return each profile's changes since the previous day, for incremental delivery."""
    changes = history.diff_profiles(
        holdings_for_runs(Inputs(spark, data_dir), shift_day(run_date, -1), run_date)
    )
    return changes.withColumns(
        {name: joined(col(name)) for name in ("added", "removed")}
    )


PROFILE_CHANGES_SQL = f"""
SELECT scode,
    CASE WHEN count(was_held) = 0 THEN 'new' WHEN count(is_held) = 0 THEN 'gone' ELSE 'changed' END AS change,
    coalesce(string_agg(segment, ',' ORDER BY segment) FILTER (was_held IS NULL), '') AS added,
    coalesce(string_agg(segment, ',' ORDER BY segment) FILTER (is_held IS NULL), '') AS removed
FROM (SELECT *, true AS was_held FROM ({sql.holdings("20230731")}))
FULL JOIN (SELECT *, true AS is_held FROM ({sql.holdings()})) USING (scode, segment)
GROUP BY scode HAVING added <> '' OR removed <> ''
"""


def segment_history(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, days: int = 7
) -> DataFrame:
    """Collapse daily profiles (a week by default) into validity intervals per device and segment."""
    first_date = shift_day(run_date, 1 - days)
    device_segments = holdings_for_runs(
        Inputs(spark, data_dir), *day_range(first_date, run_date)
    )
    return history.segment_periods(device_segments, first_date, run_date)


_WEEK_OF_DEVICE_SEGMENTS = " UNION ALL ".join(
    f"SELECT *, '{day}' AS day FROM ({sql.holdings(day)})"
    for day in day_range("20230726", RUN_DATE)
)
SEGMENT_HISTORY_SQL = f"""
SELECT scode, segment, min(day) AS valid_from, max(day) AS valid_to, max(day) = '{RUN_DATE}' AS is_current
FROM (
    SELECT *, strptime(day, '%Y%m%d')::DATE - row_number() OVER (PARTITION BY scode, segment ORDER BY day)::INT AS spell
    FROM ({_WEEK_OF_DEVICE_SEGMENTS}))
GROUP BY scode, segment, spell
"""


def current_profiles_upsert(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str] = (
        "20230729",
        "20230731",
        "20230801",
        "20230730",
        "20230731",
    ),
) -> DataFrame:
    """Upsert profiles for `run_dates` in the given order and return the latest profile per device."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    profiles = materialize(
        build_profile_days(inputs, build_dictionary(inputs), sorted(set(run_dates))),
        "profiles",
    )
    for run_date in run_dates:
        upsert_current_profiles(warehouse, profiles.filter(col("day") == run_date))
    return with_joined_segments(warehouse.read(CURRENT_PROFILES))


CURRENT_PROFILES_UPSERT_SQL = f"""
SELECT scode, arg_max(segments, day) AS segments, scode_type, min(day) AS first_day, max(day) AS last_day
FROM ({" UNION ALL ".join(sql.select_profiles(sql.holdings(day), day) for day in day_range("20230729", RUN_DATE))})
GROUP BY scode, scode_type
"""


def _build_all_signals(inputs: Inputs, run_date: str) -> DataFrame:
    return translated_signals(
        read_source_codes(inputs, run_date), build_dictionary(inputs)
    )
