"""Approximate queries based on sketches. The `EXACT_*_SQL` statements compute the corresponding exact values."""

from pyspark.sql import DataFrame, SparkSession

from audiloom.functions.days import in_lookback_window, shift_day
from audiloom.operators import sketches
from audiloom.operators.audiences import evaluation_day
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.rules import active_rules
from audiloom.operators.similar_devices import find_similar_devices
from audiloom.plans import estimates
from audiloom.queries import common_sql as sql
from audiloom.queries.common import (
    RUN_DATE,
    holdings_for_runs,
    members_for_run,
    create_temp_warehouse,
    materialized_profiles_for_run,
)
from audiloom.sources.inputs import Inputs


def approx_weekly_segment_reach(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Estimate each activity segment's reach in the week before the run date from stored daily sketches."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    last_day = shift_day(run_date, -1)
    weekly_activity = inputs["activity"].filter(in_lookback_window(last_day, 7))
    estimates.publish_activity_sketches(
        warehouse, weekly_activity, build_dictionary(inputs)
    )
    return estimates.estimate_segment_reach(warehouse, last_day, 7)


EXACT_WEEKLY_SEGMENT_REACH_SQL = f"""
SELECT segment, count(DISTINCT scode) AS devices FROM ({sql.ACTIVITY_SEGMENTS})
WHERE day BETWEEN '20230725' AND '20230731' AND {sql.eligible("scode")} GROUP BY segment
"""


def approx_rule_reach(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Estimate the size of each active code-list audience from one stored sketch per segment."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    day = evaluation_day(run_date)
    estimates.publish_profile_sketches(warehouse, holdings_for_runs(inputs, day), day)
    return estimates.estimate_rule_reach(
        warehouse, active_rules(inputs["segment_rules"], run_date), day
    )


EXACT_RULE_REACH_SQL = f"""
SELECT custom_segment, count(DISTINCT scode) AS members
FROM ({sql.select_active_rules("segment_rules")}) LEFT JOIN ({sql.select_code_rule_members(sql.holdings("20230730"))}) USING (custom_segment)
GROUP BY custom_segment
"""


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Estimate pairwise audience similarity from one sketch per audience."""
    return sketches.audience_similarity(
        members_for_run(Inputs(spark, data_dir), run_date)
    )


EXACT_AUDIENCE_SIMILARITY_SQL = f"""
WITH listed AS (SELECT custom_segment, list(scode) AS ids FROM ({sql.members()}) GROUP BY custom_segment)
SELECT a.custom_segment AS audience_a, b.custom_segment AS audience_b,
    len(list_intersect(a.ids, b.ids)) / list_unique(a.ids || b.ids) AS jaccard
FROM listed a JOIN listed b ON a.custom_segment < b.custom_segment
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily purchase price quantiles for choosing price band boundaries."""
    return sketches.price_quantiles(Inputs(spark, data_dir)["commerce_events"])


EXACT_DAILY_PRICES_SQL = f"""
SELECT day, list(amount ORDER BY amount) AS prices FROM ({sql.PURCHASES}) WHERE amount > 0 GROUP BY day
"""


def approx_heavy_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: placeholder and shared IDs with a disproportionate share of commerce events."""
    return sketches.find_heavy_hitter_ids(Inputs(spark, data_dir)["commerce_events"])


HEAVY_DEVICE_IDS_SQL = """
SELECT deviceid, count(*) AS rows_estimate FROM commerce_events WHERE deviceid IS NOT NULL
GROUP BY deviceid HAVING 500 * count(*) >= (SELECT count(deviceid) FROM commerce_events)
"""


def approx_similar_devices(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Find device pairs with near-duplicate profiles. Signature-based candidate generation has no false negatives."""
    return find_similar_devices(
        materialized_profiles_for_run(Inputs(spark, data_dir), run_date)
    )


SIMILAR_DEVICES_SQL = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY scode) AS codes FROM ({sql.holdings()}) QUALIFY codes >= 10)
SELECT a.scode AS scode_a, b.scode AS scode_b, count(*) / (a.codes + b.codes - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.segment = b.segment AND a.scode < b.scode
GROUP BY a.scode, b.scode, a.codes, b.codes HAVING jaccard >= 0.75
"""
