"""Queries that run a publishing job against an empty temporary warehouse and return its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from audiloom.functions.days import day_range, shift_day
from audiloom.operators.audiences import evaluation_day, membership_day
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.rules import active_rules, code_rule_members
from audiloom.operators.stored_queries import run_query_rules
from audiloom.plans import authoring, delivery, retention
from audiloom.plans.daily import DailyJob, published_counts
from audiloom.queries import common_sql as sql
from audiloom.queries.common import (
    EXAMPLE_WORDS,
    RUN_DATE,
    matches_for_run,
    members_for_run,
    profiles_for_rules,
    profiles_for_run,
    create_temp_warehouse,
    with_joined_segments,
)
from audiloom.queries.dictionary import with_brands_from_csv
from audiloom.sources import schemas
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import materialize


def dictionary_job(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run daily step 1: publish and return the dictionary, reading brand entries from their CSV file."""
    job = DailyJob(
        with_brands_from_csv(Inputs(spark, data_dir)), create_temp_warehouse(spark)
    )
    job.publish_dictionary(run_date)
    return job.warehouse.read_day(schemas.DICTIONARY, run_date)


PUBLISHED_DICTIONARY_SQL = f"SELECT *, '{RUN_DATE}' AS day FROM ({sql.DICTIONARY})"


def prepare_daily_job(inputs: Inputs, run_date: str) -> DailyJob:
    """Create a job on a temporary warehouse seeded with the profile partition for the run's evaluation day."""
    job = DailyJob(inputs, create_temp_warehouse(inputs.spark))
    day = evaluation_day(run_date)
    job.warehouse.replace_day(schemas.PROFILES, day, profiles_for_run(inputs, day))
    return job


def audiences_job(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run daily step 2: publish and return the memberships of all active rules."""
    job = prepare_daily_job(Inputs(spark, data_dir), run_date)
    job.publish_memberships(run_date)
    members = job.warehouse.read_day(schemas.MEMBERS, membership_day(run_date))
    return members.select("scode", "custom_segment", "day", "scode_type")


PUBLISHED_MEMBERS_SQL = f"SELECT scode, custom_segment, '20230731' AS day, scode_type FROM ({sql.members()})"


def profiles_job(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run the daily job through step 3 and return the published profiles, built from all six sources."""
    job = prepare_daily_job(Inputs(spark, data_dir), run_date)
    job.run(run_date)
    return with_joined_segments(job.warehouse.read_day(schemas.PROFILES, run_date))


PUBLISHED_PROFILES_SQL = sql.select_profiles(
    f"{sql.holdings()} UNION SELECT scode, custom_segment FROM ({sql.members()}) WHERE {sql.eligible('scode')}",
    RUN_DATE,
)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, days: int = 3
) -> DataFrame:
    """Return row and code counts by output and day after `days` runs. Profiles feed the rules from the third run on."""
    job = DailyJob(
        with_brands_from_csv(Inputs(spark, data_dir)), create_temp_warehouse(spark)
    )
    for date in day_range(shift_day(run_date, 1 - days), run_date):
        job.run(date)
    return published_counts(job.warehouse)


PUBLISHED_COUNTS_SQL = sql.build_daily_run_ctes(
    "20230730", RUN_DATE
) + " UNION ALL ".join(
    f"""
    SELECT 'dictionary' AS output, '{date}' AS day, count(*) AS row_count, count(DISTINCT new_code) AS code_count
    FROM ({sql.DICTIONARY})
    UNION ALL
    SELECT 'members', '{membership_day(date)}', count(*), count(DISTINCT custom_segment)
    FROM members_{date} HAVING count(*) > 0
    UNION ALL
    SELECT 'profiles', '{date}', count(DISTINCT scode), count(DISTINCT segment) FROM held_{date} HAVING count(*) > 0
    """ for date in day_range("20230730", RUN_DATE)
)


def backfill_week(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Backfill a week of profiles from scratch. Audiences feed into profiles, which in turn feed later audiences."""
    job = DailyJob(
        with_brands_from_csv(Inputs(spark, data_dir)), create_temp_warehouse(spark)
    )
    job.backfill(shift_day(run_date, -6), run_date, reset=True)
    return with_joined_segments(job.warehouse.read(schemas.PROFILES))


WEEK_OF_PROFILES_SQL = sql.build_daily_run_ctes(
    "20230726", RUN_DATE
) + " UNION ALL ".join(
    sql.select_profiles(f"FROM held_{date}", date)
    for date in day_range("20230726", RUN_DATE)
)


def keyword_audience_job(
    spark: SparkSession,
    data_dir: str,
    run_date: str = RUN_DATE,
    audience: str = "c9001",
    words: Sequence[str] = EXAMPLE_WORDS,
) -> DataFrame:
    """Register a keyword audience alongside the existing rules and return the devices matching the stored rule."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    day = membership_day(run_date)
    warehouse.append(schemas.SEGMENT_RULES, inputs["segment_rules"])
    authoring.register_keyword_audience(
        warehouse, build_dictionary(inputs), audience, words, day
    )
    rule = _get_active_rule(warehouse.read(schemas.SEGMENT_RULES), audience, day)
    return _with_day(
        code_rule_members(profiles_for_rules(inputs, rule, run_date), rule), day
    )


KEYWORD_AUDIENCE_SQL = f"""
SELECT DISTINCT scode, 'c9001' AS custom_segment, '20230731' AS day, {sql.id_type("scode")} AS scode_type
FROM ({sql.holdings("20230730")})
WHERE segment IN (SELECT new_code FROM ({sql.DICTIONARY}) WHERE {sql.entry_contains(EXAMPLE_WORDS, "OR")})
"""


def query_audience_job(
    spark: SparkSession,
    data_dir: str,
    run_date: str = RUN_DATE,
    audience: str = "c9002",
    query: str = authoring.BIG_SPENDERS_RULE,
) -> DataFrame:
    """Register a SQL audience alongside the existing rules and return the devices selected by the stored query."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    day = evaluation_day(run_date)
    warehouse.append(schemas.QUERY_RULES, inputs["query_rules"])
    authoring.register_query_audience(warehouse, inputs, audience, query, day)
    rule = _get_active_rule(warehouse.read(schemas.QUERY_RULES), audience, day)
    return _with_day(
        run_query_rules(rule, inputs, day).members(), membership_day(run_date)
    )


BIG_SPENDER_AUDIENCE_SQL = f"""
SELECT DISTINCT scode, 'c9002' AS custom_segment, '20230731' AS day, {sql.id_type("scode")} AS scode_type
FROM ({sql.PURCHASES}) WHERE day = '20230730' AND amount > 10000000 AND amount < 90000000
"""


def audience_lists_job(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Publish and return the audience list of each device with a known ID type."""
    warehouse = create_temp_warehouse(spark)
    day = membership_day(run_date)
    delivery.publish_audience_lists(
        warehouse, matches_for_run(Inputs(spark, data_dir), run_date), day
    )
    return with_joined_segments(warehouse.read_day(schemas.AUDIENCE_LISTS, day))


AUDIENCE_LISTS_SQL = f"""
SELECT scode, string_agg(custom_segment, ',' ORDER BY custom_segment) AS segments, scode_type, '20230731' AS day
FROM ({sql.members()}) WHERE scode_type IS NOT NULL GROUP BY scode, scode_type
"""


def audience_delta_export(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Export and return the devices added to or removed from each audience since the previous run."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    day = membership_day(run_date)
    previous_members = members_for_run(inputs, shift_day(run_date, -1))
    members = members_for_run(inputs, run_date)
    delivery.export_audience_changes(warehouse, previous_members, members, day)
    return warehouse.read_day(schemas.AUDIENCE_CHANGES, day).select(
        "custom_segment", "scode", "scode_type", "action"
    )


AUDIENCE_CHANGES_SQL = f"""
WITH earlier AS ({sql.members("20230731")}), later AS ({sql.members()})
SELECT custom_segment, scode, scode_type, action FROM (
    SELECT *, 'add' AS action FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM later))
WHERE {sql.eligible("scode")}
"""


def _get_active_rule(rules: DataFrame, audience: str, day: str) -> DataFrame:
    return active_rules(rules).filter(
        (col("custom_segment") == audience) & (col("day") == day)
    )


def _with_day(members: DataFrame, day: str) -> DataFrame:
    return members.select(
        "scode", "custom_segment", lit(day).alias("day"), "scode_type"
    )


def input_retention_job(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count rows per input partition before and after expiring the partitions not needed to rerun the last week."""
    warehouse = create_temp_warehouse(spark)
    retention.store_inputs(warehouse, Inputs(spark, data_dir))
    counts_before = materialize(
        retention.stored_row_counts(warehouse).withColumnRenamed(
            "row_count", "rows_before"
        ),
        "counts",
    )
    retention.expire_inputs(warehouse, evaluation_day(shift_day(run_date, -6)))
    for table in schemas.INPUT_TABLES.values():
        warehouse.remove_own_superseded(table)
    joined_counts = counts_before.join(
        retention.stored_row_counts(warehouse), ["source", "day"], "left"
    )
    expired = col("row_count").isNull()
    rows_after = coalesce("row_count", lit(0))
    return joined_counts.select(
        "source",
        "day",
        expired.alias("expired"),
        "rows_before",
        rows_after.alias("rows_after"),
    )


RETAINED_INPUT_DAYS_SQL = f"""
WITH days AS ({" UNION ALL ".join(f"SELECT '{name}' AS source, day FROM {name}" for name in schemas.INPUT_TABLES)}),
counted AS (
    SELECT source, day, count(*) AS rows_before, if(source IN ('activity', 'commerce_events'), '20230724',
        max(day) FILTER (day <= '20230724') OVER (PARTITION BY source)) AS first_kept
    FROM days GROUP BY source, day
)
SELECT source, day, coalesce(day < first_kept, false) AS expired, rows_before, if(expired, 0, rows_before) AS rows_after
FROM counted
"""
