"""Queries on segment reach and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from audiloom.operators import bundles, itemsets, reach
from audiloom.operators.categories import filter_edition
from audiloom.operators.cooccurrence import pair_lift
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.entries import CATEGORY_NAMESPACE, is_exposed
from audiloom.operators.profiles import build_profiles
from audiloom.queries import common_sql as sql
from audiloom.queries.common import (
    RUN_DATE,
    holdings_for_runs,
    materialized_profiles_for_run,
    with_joined_segments,
)
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import materialize


def segment_reach(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count the devices in each exposed segment by ID type, for the segment catalogue."""
    inputs = Inputs(spark, data_dir)
    dictionary = build_dictionary(inputs)
    return reach.segment_reach(
        materialize(build_profiles(inputs, dictionary, run_date), "profiles"),
        dictionary,
    )


SEGMENT_REACH_SQL = f"""
WITH held AS (SELECT *, {sql.id_type("scode")} AS scode_type FROM ({sql.holdings()}))
SELECT new_code, count(scode) AS devices, count(*) FILTER (scode_type = 'idfa') AS idfa,
    count(*) FILTER (scode_type = 'adid') AS adid,
    count(scode) / (SELECT greatest(count(DISTINCT scode), 1) FROM held) AS share
FROM ({sql.EXPOSED_CODES}) LEFT JOIN held ON segment = new_code GROUP BY new_code
"""


def category_reach_rollup(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count distinct devices under each node of the product taxonomy."""
    inputs = Inputs(spark, data_dir)
    return reach.category_reach(
        holdings_for_runs(inputs, run_date), filter_edition(inputs["categories"])
    )


CATEGORY_REACH_ROLLUP_SQL = f"""
SELECT code, level, count(DISTINCT scode) AS devices
FROM ({sql.holdings()}) JOIN ({sql.CATEGORY_ANCESTRY}) ON leaf = segment GROUP BY ALL
"""


def region_reach_rollup(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Count devices with a home or work location in each province and city."""
    inputs = Inputs(spark, data_dir)
    return reach.region_reach(holdings_for_runs(inputs, run_date), inputs["regions"])


REGION_REACH_ROLLUP_SQL = f"""
SELECT level, area, count(DISTINCT scode) FILTER (segment[1] = 'h') AS home_devices,
    count(DISTINCT scode) FILTER (segment[1] = 'w') AS work_devices, count(DISTINCT scode) AS either_devices
FROM ({sql.holdings()}) JOIN (
    SELECT admin_code, 1 AS level, r1 AS area FROM regions WHERE r1 NOT IN ('', '-')
    UNION SELECT admin_code, 2, r1 || '>' || r2 FROM regions WHERE r1 NOT IN ('', '-') AND r2 NOT IN ('', '-')
) ON segment[1] IN ('h', 'w') AND segment[2:] = admin_code
GROUP BY ALL
"""


def greedy_reach_plan(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, steps: int = 10
) -> DataFrame:
    """Greedily select the product and brand segments with the highest incremental reach."""
    inputs = Inputs(spark, data_dir)
    products = build_dictionary(inputs).filter(
        is_exposed() & (col("table_name") == CATEGORY_NAMESPACE)
    )
    candidates = products.select(col("new_code").alias("segment"))
    return reach.greedy_reach_plan(
        holdings_for_runs(inputs, run_date), candidates, steps
    )


GREEDY_REACH_PLAN_SQL = f"""
WITH RECURSIVE lists AS MATERIALIZED (
        SELECT list(segment) AS codes FROM ({sql.holdings()})
        WHERE segment IN (SELECT new_code FROM ({sql.DICTIONARY}) WHERE exposure = 'yes' AND table_name = 'category')
        GROUP BY scode),
    choices AS (
        SELECT 0 AS step, '' AS segment, 0::BIGINT AS added_devices, []::VARCHAR[] AS chosen
        UNION ALL (
            SELECT step + 1, code, count(*) AS gain, list_append(chosen, code)
            FROM (SELECT step, chosen, unnest(codes) AS code FROM choices JOIN lists ON NOT list_has_any(codes, chosen))
            WHERE step < 10 GROUP BY step, chosen, code ORDER BY gain DESC, code LIMIT 1))
SELECT step, segment, added_devices, sum(added_devices) OVER (ORDER BY step)::BIGINT AS covered_devices
FROM choices WHERE step > 0
"""


def segment_pair_lift(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Compute lift for pairs of segments that co-occur on devices."""
    return pair_lift(materialized_profiles_for_run(Inputs(spark, data_dir), run_date))


SEGMENT_PAIR_LIFT_SQL = f"""
SELECT *, shared * (SELECT count(DISTINCT scode) FROM ({sql.holdings()})) / (devices_a * devices_b) AS lift
FROM ({sql.pairs(sql.holdings())}) WHERE shared >= 5
"""


def segment_bundles(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Cluster segments by device overlap to find candidates for any-of audiences."""
    return bundles.segment_bundles(
        materialized_profiles_for_run(Inputs(spark, data_dir), run_date)
    )


SEGMENT_BUNDLES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([segment_a, segment_b]) AS segment, unnest([segment_b, segment_a]) AS neighbour
        FROM ({sql.pairs(sql.holdings())}) WHERE shared >= 3 AND 10 * shared >= devices_a + devices_b - shared),
    reachable AS (
        SELECT segment, segment AS origin FROM ({sql.holdings()})
        UNION SELECT neighbour, origin FROM reachable JOIN links USING (segment) WHERE origin < neighbour)
SELECT segment, min(origin) AS bundle, count(*) OVER (PARTITION BY min(origin)) AS bundle_size
FROM reachable GROUP BY segment
"""


def frequent_segment_sets(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return all segment itemsets with enough support to serve as all-of audiences."""
    frequent_sets = itemsets.frequent_segment_sets(
        materialized_profiles_for_run(Inputs(spark, data_dir), run_date)
    )
    return with_joined_segments(
        frequent_sets.select(
            "segment_list", size("segment_list").alias("code_count"), "devices"
        )
    )


FREQUENT_SEGMENT_SETS_SQL = f"""
WITH RECURSIVE held AS MATERIALIZED ({sql.holdings()}),
    holders AS (
        SELECT scode, [segment] AS codes FROM held
        UNION ALL
        SELECT scode, list_append(codes, segment) FROM holders JOIN held USING (scode) WHERE segment > codes[-1]
        QUALIFY count(*) OVER (PARTITION BY codes, segment)
            >= (SELECT greatest(5, count(DISTINCT scode) / 200) FROM held))
SELECT array_to_string(codes, ',') AS segments, len(codes)::INT AS code_count, count(*) AS devices
FROM holders WHERE len(codes) > 1 GROUP BY codes
"""
