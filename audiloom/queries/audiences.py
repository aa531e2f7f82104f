"""Queries that select devices by segment codes and by stored rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiloom.functions.days import in_lookback_window, shift_day
from audiloom.operators import rules
from audiloom.operators.audiences import evaluation_day, run_active_queries
from audiloom.operators.nested_audiences import nested_members
from audiloom.operators.purchases import valid_purchases
from audiloom.queries import common_sql as sql
from audiloom.queries.common import (
    RUN_DATE,
    holdings_for_runs,
    profiles_for_rules,
    profiles_for_run,
)
from audiloom.sources.inputs import Inputs


def audience_match_any(
    spark: SparkSession,
    data_dir: str,
    run_date: str = RUN_DATE,
    codes: Sequence[str] = ("h61007005", "w61007005", "h62005005", "w62005005"),
) -> DataFrame:
    """Return devices with any of the given codes, e.g. a home or work location in either of two towns."""
    profiles = profiles_for_run(
        Inputs(spark, data_dir), evaluation_day(run_date), codes
    )
    return rules.match_any(profiles, codes).select("scode", "scode_type", "matched")


AUDIENCE_MATCH_ANY_SQL = f"""
SELECT scode, {sql.id_type("scode")} AS scode_type, count(*) AS matched FROM ({sql.holdings("20230730")})
WHERE segment IN ('h61007005', 'w61007005', 'h62005005', 'w62005005') GROUP BY scode
"""


def audience_match_all(
    spark: SparkSession,
    data_dir: str,
    run_date: str = RUN_DATE,
    codes: Sequence[str] = ("1122330", "3001"),
) -> DataFrame:
    """Return devices with all of the given codes, e.g. both a carrier and a gender."""
    profiles = profiles_for_run(
        Inputs(spark, data_dir), evaluation_day(run_date), codes
    )
    return rules.match_all(profiles, codes).select("scode", "scode_type")


AUDIENCE_MATCH_ALL_SQL = f"""
SELECT scode, {sql.id_type("scode")} AS scode_type FROM ({sql.holdings("20230730")})
WHERE segment IN ('1122330', '3001') GROUP BY scode HAVING count(*) = 2
"""


def campaign_target_list(
    spark: SparkSession,
    data_dir: str,
    run_date: str = RUN_DATE,
    required: Sequence[str] = ("3001",),
    alternatives: Sequence[str] = ("1015", "1037", "1137"),
    excluded: Sequence[str] = ("3101",),
) -> DataFrame:
    """Build a target list from required, alternative and excluded codes, suppressing the past week's buyers."""
    inputs = Inputs(spark, data_dir)
    buyers = valid_purchases(
        inputs["commerce_events"].filter(in_lookback_window(shift_day(run_date, -1), 7))
    )
    # Skip the code filter when only exclusions are given: devices with none of the listed codes must still match.
    filter_codes = (
        [*required, *alternatives, *excluded] if required or alternatives else None
    )
    profiles = profiles_for_run(inputs, run_date, filter_codes)
    targets = rules.campaign_targets(
        profiles, required, alternatives, excluded, suppressed=buyers
    )
    return targets.select("scode", "scode_type")


CAMPAIGN_TARGET_LIST_SQL = f"""
SELECT scode, {sql.id_type("scode")} AS scode_type FROM ({sql.holdings()})
WHERE scode NOT IN (SELECT scode FROM ({sql.PURCHASES}) WHERE day BETWEEN '20230725' AND '20230731')
GROUP BY scode
HAVING bool_or(segment = '3001') AND bool_or(segment IN ('1015', '1037', '1137')) AND NOT bool_or(segment = '3101')
"""


def code_rule_members(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the members of each active code-list rule."""
    inputs = Inputs(spark, data_dir)
    active_rules = rules.active_rules(inputs["segment_rules"], run_date)
    return rules.code_rule_members(
        profiles_for_rules(inputs, active_rules, run_date), active_rules
    )


CODE_RULE_MEMBERS_SQL = f"""
SELECT *, {sql.id_type("scode")} AS scode_type FROM ({sql.select_code_rule_members(sql.holdings("20230730"))})
"""


def query_rule_members(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the members of each active query rule. Rejected rules are logged and skipped."""
    return run_active_queries(Inputs(spark, data_dir), run_date).members()


QUERY_RULE_MEMBERS_SQL = f"SELECT *, {sql.id_type('scode')} AS scode_type FROM ({sql.select_query_rule_members()})"


def nested_audience_members(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Resolve nested audiences in a single run and return each membership with the iteration that produced it."""
    inputs = Inputs(spark, data_dir)
    return nested_members(
        holdings_for_runs(inputs, evaluation_day(run_date)),
        rules.active_rules(inputs["segment_rules"], run_date),
        run_active_queries(inputs, run_date).members(),
    )
