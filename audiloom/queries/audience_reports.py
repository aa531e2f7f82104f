"""Reporting queries on the audiences of a run."""

from pyspark.sql import DataFrame, SparkSession

from audiloom.functions.days import in_lookback_window, shift_day
from audiloom.operators import audience_reports as reports
from audiloom.operators.audiences import evaluation_day
from audiloom.queries import common_sql as sql
from audiloom.queries.common import (
    RUN_DATE,
    active_audiences,
    members_for_run,
    materialized_profiles_for_run,
)
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import materialize


def audience_sizes(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the size of each active audience by ID type, including empty audiences."""
    inputs = Inputs(spark, data_dir)
    return reports.audience_sizes(
        members_for_run(inputs, run_date), active_audiences(inputs, run_date)
    )


AUDIENCE_SIZES_SQL = f"""
SELECT custom_segment, count(scode) AS members, count(*) FILTER (scode_type = 'idfa') AS idfa,
    count(*) FILTER (scode_type = 'adid') AS adid, count(scode) - count(scode_type) AS untyped
FROM ({sql.ACTIVE_AUDIENCES}) LEFT JOIN ({sql.members()}) USING (custom_segment) GROUP BY custom_segment
"""


def audience_churn(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Compute each audience's churn since the previous run, to detect a broken source before delivery."""
    inputs = Inputs(spark, data_dir)
    return reports.audience_churn(
        members_for_run(inputs, shift_day(run_date, -1)),
        members_for_run(inputs, run_date),
    )


AUDIENCE_CHURN_SQL = f"""
SELECT custom_segment, count(was_in AND is_in) AS stayed, count(is_in) - stayed AS joined,
    count(was_in) - stayed AS departed, stayed / nullif(count(was_in), 0) AS retention
FROM (SELECT *, true AS was_in FROM ({sql.members("20230731")}))
FULL JOIN (SELECT *, true AS is_in FROM ({sql.members()})) USING (custom_segment, scode)
GROUP BY custom_segment
"""


def audience_preview(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, size: int = 5
) -> DataFrame:
    """Return up to `size` members of each audience for spot-checking rules."""
    return reports.audience_preview(
        members_for_run(Inputs(spark, data_dir), run_date), size
    )


AUDIENCE_PREVIEW_SQL = f"""
SELECT custom_segment, row_number() OVER (PARTITION BY custom_segment ORDER BY scode)::INT AS position,
    scode, scode_type
FROM ({sql.members()}) QUALIFY position <= 5
"""


def audience_overlap(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Compute pairwise audience overlap to find duplicates and competing campaigns."""
    return reports.audience_overlap(members_for_run(Inputs(spark, data_dir), run_date))


AUDIENCE_OVERLAP_SQL = f"""
SELECT segment_a AS audience_a, segment_b AS audience_b, shared, devices_a AS members_a, devices_b AS members_b,
    shared / (devices_a + devices_b - shared) AS jaccard
FROM ({sql.pairs(f"SELECT scode, custom_segment AS segment FROM ({sql.members()})")})
"""


def audience_segment_affinity(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, size: int = 10
) -> DataFrame:
    """Return the most over-represented segments among each audience's members."""
    inputs = Inputs(spark, data_dir)
    members = materialize(members_for_run(inputs, run_date), "members")
    return reports.segment_affinity(
        members, materialized_profiles_for_run(inputs, run_date), size
    )


AUDIENCE_SEGMENT_AFFINITY_SQL = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY segment) AS holders FROM ({sql.holdings()})),
    member_codes AS (
        SELECT *, count(DISTINCT scode) OVER (PARTITION BY custom_segment) AS profiled
        FROM ({sql.members()}) JOIN held USING (scode))
SELECT custom_segment,
    row_number() OVER (PARTITION BY custom_segment ORDER BY shared / holders DESC, shared DESC, segment)::INT
        AS position,
    segment, shared, holders, (shared / profiled) / (holders / (SELECT count(DISTINCT scode) FROM held)) AS affinity
FROM (SELECT custom_segment, segment, holders, profiled, count(*) AS shared FROM member_codes GROUP BY ALL)
WHERE shared >= 5 QUALIFY position <= 10
"""


def audience_purchase_performance(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, days: int = 3
) -> DataFrame:
    """Compute purchase metrics for each audience over the `days` days after the evaluation day."""
    inputs = Inputs(spark, data_dir)
    in_window = in_lookback_window(shift_day(evaluation_day(run_date), days), days)
    return reports.purchase_performance(
        members_for_run(inputs, run_date), inputs["commerce_events"].filter(in_window)
    )


AUDIENCE_PURCHASE_PERFORMANCE_SQL = f"""
SELECT custom_segment, count(DISTINCT scode) AS members, count(DISTINCT deviceid) AS buyers,
    count(deviceid) AS purchases, coalesce(sum(spent), 0)::BIGINT AS spend, buyers / members AS conversion
FROM ({sql.members()})
LEFT JOIN (FROM ({sql.PURCHASES}) WHERE day BETWEEN '20230731' AND '20230802') USING (scode)
GROUP BY custom_segment
"""
