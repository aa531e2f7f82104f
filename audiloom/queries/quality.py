"""Data quality queries on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from audiloom.operators import quality
from audiloom.operators.categories import filter_edition
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.signals import (
    PARTIAL_PERSONA,
    SignalPolicy,
    exposed_signals,
    read_source_codes,
)
from audiloom.plans.intake import quarantine_device_ids
from audiloom.queries import common_sql as sql
from audiloom.queries.common import RUN_DATE, create_temp_warehouse
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import DEVICE_ID_COLUMNS, SNAPSHOT_TABLES

_DEVICE_ID_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, day, {column} AS scode FROM {table}"
    for table, column in DEVICE_ID_COLUMNS.items()
)


def device_id_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device ID with all three ID type rules to show where they disagree."""
    return quality.classify_device_ids(quality.device_id_rows(Inputs(spark, data_dir)))


DEVICE_ID_TYPES_SQL = f"""
SELECT scode, {sql.id_type("scode")} AS canonical_type,
    CASE WHEN upper(scode) <> lower(scode) THEN canonical_type END AS cased_type,
    CASE WHEN regexp_full_match(scode, '[-0-9A-Z]{{32}}') THEN 'idfa'
        WHEN regexp_full_match(scode, '[-0-9a-z]{{36}}') THEN 'adid' ELSE '' END AS charset_type,
    count(*) AS row_count
FROM ({_DEVICE_ID_ROWS}) WHERE scode IS NOT NULL GROUP BY scode
"""


def device_id_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows whose device ID is ineligible for a profile, and count all rows by validation result."""
    return quarantine_device_ids(create_temp_warehouse(spark), Inputs(spark, data_dir))


DEVICE_ID_QUARANTINE_SQL = f"""
SELECT source, day,
    CASE WHEN coalesce(scode, '') = '' THEN 'missing' WHEN scode IN ('-', 'null') THEN 'placeholder'
        WHEN starts_with(scode, 'CID') THEN 'cid' ELSE coalesce({sql.id_type("scode")}, 'untyped') END AS verdict,
    count(*) AS row_count
FROM ({_DEVICE_ID_ROWS}) GROUP BY ALL
"""


def platform_id_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ID type implied by each event's platform with the type inferred from its ID format."""
    return quality.platform_id_agreement(Inputs(spark, data_dir)["commerce_events"])


PLATFORM_ID_AGREEMENT_SQL = f"""
SELECT day, coalesce({sql.PLATFORM_TYPE}, 'none') AS platform_type,
    coalesce({sql.id_type("deviceid")}, 'none') AS id_type, count(*) AS row_count, count(DISTINCT deviceid) AS devices
FROM commerce_events GROUP BY ALL
"""


def snapshot_readiness(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Report which snapshot of each source a run will use and whether it looks stale or incomplete."""
    inputs = Inputs(spark, data_dir)
    return quality.snapshot_readiness(
        {name: inputs[name] for name in SNAPSHOT_TABLES}, run_date
    )


SNAPSHOT_READINESS_SQL = f"""
SELECT *, (DATE '2023-08-01' - strptime(day, '%Y%m%d')::DATE)::INT AS age_days,
    day <= '{RUN_DATE}' AND coalesce(lead(day) OVER by_day > '{RUN_DATE}', true) AS chosen,
    coalesce(devices < lag(devices) OVER by_day / 2, false) AS thin
FROM (
    SELECT source, day, count(*) AS row_count, count(DISTINCT scode) AS devices,
        count(DISTINCT scode) FILTER (copies > 1) AS repeated_devices
    FROM (SELECT *, count(*) OVER (PARTITION BY source, day, scode) AS copies FROM ({_DEVICE_ID_ROWS}))
    WHERE source IN {SNAPSHOT_TABLES} GROUP BY ALL)
WINDOW by_day AS (PARTITION BY source ORDER BY day)
"""


def unmapped_codes(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return source codes dropped because they have no exposed dictionary entry, with device counts."""
    inputs = Inputs(spark, data_dir)
    return quality.unmapped_codes(
        read_source_codes(inputs, run_date), build_dictionary(inputs)
    )


UNMAPPED_CODES_SQL = f"""
WITH carried AS (
        SELECT origin AS source, 'category' AS namespace, map_key::VARCHAR AS code, scode
        FROM ({sql.ACTIVITY_KEYS}) WHERE day = '20230731'
        UNION SELECT 'carriers', 'carrier', pred_carrier::VARCHAR, scode FROM ({sql.select_latest_snapshot("carriers")})),
    looked_up AS (
        SELECT source, code, scode, exposure, entry
        FROM carried LEFT JOIN (SELECT *, 1 AS entry FROM ({sql.DICTIONARY}))
            ON old_code = code AND table_name = namespace
        UNION ALL
        SELECT source, signal.segment, scode, exposure, entry
        FROM ({sql.signals()}) AS signal LEFT JOIN (SELECT *, 1 AS entry FROM ({sql.DICTIONARY}))
            ON new_code = signal.segment
        WHERE source IN ('persona', 'locations', 'predictions'))
SELECT source, code, if(count(entry) > 0, 'hidden', 'unknown') AS reason, count(DISTINCT scode) AS devices
FROM looked_up WHERE code IS NOT NULL AND {sql.eligible("scode")}
GROUP BY source, code HAVING count(*) FILTER (exposure = 'yes') = 0
"""


def null_list_losses(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count the devices each segment would gain if null persona lists were treated as empty."""
    inputs = Inputs(spark, data_dir)
    codes = read_source_codes(
        inputs, run_date, policy=SignalPolicy(null_list_as_empty=True)
    )
    return quality.exclusive_contribution(
        exposed_signals(codes, build_dictionary(inputs)), PARTIAL_PERSONA
    )


NULL_LIST_LOSSES_SQL = f"""
SELECT segment, count(is_held) AS devices, count(*) - devices AS gained
FROM (SELECT *, true AS is_held FROM ({sql.holdings()}))
FULL JOIN (
    SELECT DISTINCT scode, unnest(list_concat(ic_segment_list, apc_segment_list))::VARCHAR AS segment
    FROM ({sql.select_latest_snapshot("persona")}) WHERE {sql.eligible("scode")}) USING (scode, segment)
WHERE segment IN ({sql.EXPOSED_CODES}) GROUP BY segment HAVING gained > 0
"""


def brand_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions between brand keys and product category keys, which share a namespace."""
    inputs = Inputs(spark, data_dir)
    return quality.brand_key_collisions(
        inputs["activity"], filter_edition(inputs["categories"])
    )


BRAND_KEY_COLLISIONS_SQL = f"""
WITH browsed AS (SELECT DISTINCT * FROM ({sql.ACTIVITY_KEYS}) WHERE {sql.eligible("scode")})
SELECT map_key AS brand_key, '304' || map_key AS category_code, count(*) AS device_days,
    count(*) - count(as_category.origin) AS brand_only
FROM (FROM browsed WHERE origin = 'brand_map')
LEFT JOIN (FROM browsed WHERE origin = 'category_map') AS as_category USING (day, scode, map_key)
WHERE map_key::VARCHAR IN (SELECT lv4_code FROM categories WHERE day = '20230701')
GROUP BY map_key
"""
