"""Queries that help authors validate and improve their rules."""

from pyspark.sql import DataFrame, SparkSession

from audiloom.operators import rule_reports as reports
from audiloom.operators.audiences import evaluation_day, run_active_queries
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.rules import active_rules
from audiloom.queries import common_sql as sql
from audiloom.queries.common import RUN_DATE, active_audiences, holdings_for_runs
from audiloom.sources.inputs import Inputs

_ANY_OF_RULES = f"FROM ({sql.select_active_rules('segment_rules')}) WHERE segment_sign IS DISTINCT FROM 'and'"


def code_rule_check(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Validate active code-list rules against the dictionary and flag those that can never match."""
    inputs = Inputs(spark, data_dir)
    rules = active_rules(inputs["segment_rules"], run_date)
    return reports.validate_code_rules(
        rules, build_dictionary(inputs), active_audiences(inputs, run_date)
    )


CODE_RULE_CHECK_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS rule_no FROM ({sql.select_active_rules("segment_rules")})),
    classed AS (
        SELECT rule_no, CASE
            WHEN code IN ({sql.EXPOSED_CODES}) THEN 'exposed'
            WHEN code IN ({sql.ACTIVE_AUDIENCES}) THEN 'audience'
            WHEN code IN (SELECT new_code FROM ({sql.DICTIONARY})) THEN 'hidden'
            ELSE 'unknown' END AS kind
        FROM (SELECT rule_no, unnest(list_distinct(segment_list)) AS code FROM numbered))
SELECT custom_segment, day, if(segment_sign = 'and', 'all', 'any') AS mode,
    count(*) FILTER (kind = 'exposed') AS exposed_codes, count(*) FILTER (kind = 'audience') AS audience_codes,
    count(*) FILTER (kind = 'hidden') AS hidden_codes, count(*) FILTER (kind = 'unknown') AS unknown_codes,
    exposed_codes + audience_codes >= if(segment_sign = 'and', count(*), 1) AS can_match
FROM numbered LEFT JOIN classed USING (rule_no) GROUP BY rule_no, custom_segment, day, segment_sign
"""


def query_rule_check(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Dry-run the active query rules and report each rule's rejection reason or result counts."""
    return run_active_queries(Inputs(spark, data_dir), run_date).report()


# Omits the `problem` column because its error messages come from Spark.
QUERY_RULE_CHECK_SQL = f"""
SELECT custom_segment, day, row_count IS NOT NULL AS accepted, row_count, devices, eligible_devices
FROM ({sql.select_active_rules("query_rules")}) LEFT JOIN (
    SELECT query, count(yielded.bound_day) AS row_count, count(DISTINCT scode) AS devices,
        count(DISTINCT scode) FILTER {sql.eligible("scode")} AS eligible_devices
    FROM accepted_queries LEFT JOIN stored_query_rows AS yielded USING (query, bound_day)
    WHERE accepted_queries.bound_day = '20230730' GROUP BY query) USING (query)
"""


def rule_code_contribution(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count the devices each code contributes to an any-of audience, and those matched by that code alone."""
    inputs = Inputs(spark, data_dir)
    rules = active_rules(inputs["segment_rules"], run_date)
    return reports.code_contribution(
        rules, holdings_for_runs(inputs, evaluation_day(run_date))
    )


RULE_CODE_CONTRIBUTION_SQL = f"""
SELECT custom_segment, segment, count(scode) AS devices, count(scode) FILTER (matched = 1) AS sole_devices
FROM (
    SELECT *, count(*) OVER (PARTITION BY custom_segment, scode) AS matched
    FROM (SELECT DISTINCT custom_segment, unnest(list_distinct(segment_list)) AS segment {_ANY_OF_RULES})
    LEFT JOIN ({sql.holdings("20230730")}) USING (segment))
GROUP BY ALL
"""


def rule_keyword_refresh(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Report how each keyword audience would change if its stored code list were rebuilt from its keywords."""
    inputs = Inputs(spark, data_dir)
    rules = active_rules(inputs["segment_rules"], run_date)
    return reports.keyword_refresh_impact(
        rules,
        build_dictionary(inputs),
        holdings_for_runs(inputs, evaluation_day(run_date)),
    )


RULE_KEYWORD_REFRESH_SQL = f"""
WITH worded AS (FROM (SELECT *, unnest(word_list) AS word {_ANY_OF_RULES}) WHERE word <> ''),
    codes AS (
        SELECT custom_segment, unnest(list_distinct(segment_list)) AS segment, true AS is_stored FROM worded
        UNION SELECT custom_segment, new_code, false
        FROM worded JOIN ({sql.DICTIONARY}) ON contains(segment, word) OR contains(description, word)),
    reached AS (
        SELECT custom_segment, scode, bool_or(is_stored) AS by_stored, bool_or(NOT is_stored) AS by_fresh
        FROM codes JOIN ({sql.holdings("20230730")}) USING (segment) GROUP BY ALL)
SELECT custom_segment, stored_codes, fresh_codes, count(*) FILTER (by_stored AND by_fresh) AS kept,
    count(*) FILTER (NOT by_stored) AS gained, count(*) FILTER (NOT by_fresh) AS lost
FROM (
    SELECT custom_segment, count(segment) FILTER (is_stored) AS stored_codes,
        count(segment) FILTER (NOT is_stored) AS fresh_codes
    FROM (SELECT DISTINCT custom_segment FROM worded) LEFT JOIN codes USING (custom_segment) GROUP BY ALL)
LEFT JOIN reached USING (custom_segment) GROUP BY ALL
"""
