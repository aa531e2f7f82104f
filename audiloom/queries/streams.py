"""Queries that replay an input table through a streaming job, restarting the job partway through."""

from pyspark.sql import DataFrame, SparkSession

from audiloom.operators.audiences import membership_day
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.profiles import build_profiles
from audiloom.operators.rules import active_rules
from audiloom.operators.signals import SNAPSHOTS_ONLY
from audiloom.queries import common_sql as sql
from audiloom.queries.common import (
    RUN_DATE,
    dictionary_for_rules,
    members_for_run,
    with_joined_segments,
)
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import materialize, new_scratch_path
from audiloom.streaming.job import StreamJob
from audiloom.streaming.purchases import (
    AudienceConversions,
    PriceBandMembers,
    PurchaseBursts,
    RepeatBuyers,
)
from audiloom.streaming.replay import replay
from audiloom.streaming.signals import ActivityProfiles, LatestLocations, RuleMembers


def stream_price_band_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's buyers in the high price band, added as their purchases arrive."""
    return _run_replay(PriceBandMembers, Inputs(spark, data_dir))


PRICE_BAND_MEMBERS_SQL = f"""
SELECT DISTINCT day, scode, {sql.id_type("scode")} AS scode_type
FROM ({sql.PURCHASES}) WHERE amount > 10000000 AND amount < 90000000
"""


def stream_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's repeat buyers, updated as purchases arrive."""
    return _run_replay(RepeatBuyers, Inputs(spark, data_dir))


DAILY_REPEAT_BUYERS_SQL = f"""
SELECT day, scode, count(*) AS repeat_count FROM ({sql.PURCHASES}) GROUP BY ALL HAVING repeat_count >= 3
"""


def stream_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-device sessions of at least three purchases, with gaps of at most 30 minutes."""
    return _run_replay(PurchaseBursts, Inputs(spark, data_dir))


PURCHASE_BURSTS_SQL = f"""
SELECT scode, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS purchases
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY scode ORDER BY event_time) AS burst
    FROM (
        SELECT scode, event_time, event_time - lag(event_time) OVER (PARTITION BY scode ORDER BY event_time) AS gap
        FROM ({sql.PURCHASES}) WHERE event_time IS NOT NULL))
GROUP BY scode, burst HAVING purchases >= 3
"""


def stream_audience_conversions(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count purchases and buyers per audience and hour, deduplicating redelivered events."""
    inputs = Inputs(spark, data_dir)
    members = materialize(members_for_run(inputs, run_date), "members")
    return _run_replay(AudienceConversions, inputs, members, membership_day(run_date))


AUDIENCE_CONVERSIONS_SQL = f"""
SELECT custom_segment, date_trunc('hour', event_time) AS hour_start, count(*) AS purchases,
    count(DISTINCT scode) AS buyers
FROM (SELECT DISTINCT * FROM ({sql.PURCHASES}) WHERE day >= '20230731' AND event_time IS NOT NULL)
JOIN ({sql.members()}) USING (scode) GROUP BY ALL
"""


def stream_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity segments per device and day, including late-arriving rows."""
    inputs = Inputs(spark, data_dir)
    dictionary = materialize(build_dictionary(inputs), "dictionary")
    return with_joined_segments(_run_replay(ActivityProfiles, inputs, dictionary))


ACTIVITY_PROFILES_SQL = f"""
SELECT day, scode, string_agg(segment, ',' ORDER BY segment) AS segments, {sql.id_type("scode")} AS scode_type
FROM ({sql.ACTIVITY_SEGMENTS}) WHERE {sql.eligible("scode")} GROUP BY day, scode
"""


def stream_rule_members(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Evaluate audience membership as activity arrives, without the daily batch run's two-day lag."""
    inputs = Inputs(spark, data_dir)
    rules = active_rules(inputs["segment_rules"], run_date)
    dictionary = materialize(dictionary_for_rules(inputs, rules), "dictionary")
    snapshot_profiles = materialize(
        build_profiles(inputs, dictionary, run_date, policy=SNAPSHOTS_ONLY),
        "snapshot-profiles",
    )
    return _run_replay(RuleMembers, inputs, dictionary, snapshot_profiles, rules)


_DAILY_DEVICE_SEGMENTS = f"""
FROM ({sql.ACTIVITY_SEGMENTS}) WHERE {sql.eligible("scode")}
UNION SELECT day, scode, segment FROM activity JOIN ({sql.select_eligible_signals()}) ON scode = deviceid AND source <> 'activity'
"""
DAILY_RULE_MEMBERS_SQL = sql.select_code_rule_members(
    _DAILY_DEVICE_SEGMENTS, device="day, scode"
)


def stream_latest_locations(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the latest snapshot's home and work segments, handling rows that arrive out of order."""
    return _run_replay(LatestLocations, Inputs(spark, data_dir), run_date)


LATEST_LOCATIONS_SQL = f"""
SELECT scode, 'h' || home_address AS segment, day FROM ({sql.select_latest_snapshot("locations")})
WHERE scode IS NOT NULL AND home_address <> '0'
UNION
SELECT scode, 'w' || work_address, day FROM ({sql.select_latest_snapshot("locations")})
WHERE scode IS NOT NULL AND work_address <> '0'
"""


def _run_replay(job_class: type[StreamJob], inputs: Inputs, *job_args) -> DataFrame:
    job = job_class(inputs.spark, new_scratch_path(inputs.spark, "stream"), *job_args)
    return replay(job, inputs[job.source])
