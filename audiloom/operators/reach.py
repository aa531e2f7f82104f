"""Reach metrics: distinct device counts for segments in a single day of profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    sort_array,
)

from audiloom.functions.codes import string_array
from audiloom.functions.identity import ADID, IDFA
from audiloom.operators.categories import leaf_ancestry
from audiloom.operators.dictionary import code_exposure
from audiloom.operators.entries import build_hierarchy_path
from audiloom.operators.frames import broadcast_if_small
from audiloom.operators.profiles import held_codes
from audiloom.operators.regions import (
    HOME_PREFIX,
    WORK_PREFIX,
    level_name,
    with_role_codes,
)
from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize


def segment_reach(profiles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return device counts by ID type and share of all profiles for every exposed code, even with zero reach."""
    id_type = col("scode_type")
    device_counts = (
        held_codes(profiles)
        .groupBy(col("segment").alias("new_code"))
        .agg(
            count("*").alias("devices"),
            count_if(id_type == IDFA).alias(IDFA),
            count_if(id_type == ADID).alias(ADID),
        )
    )
    exposed_codes = code_exposure(dictionary).filter("exposed").select("new_code")
    reach = exposed_codes.join(device_counts, "new_code", "left").fillna(0)
    return reach.withColumn("share", col("devices") / max(profiles.count(), 1))


def category_reach(device_segments: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count distinct devices under each product taxonomy node, omitting nodes with no devices."""
    nodes = (
        leaf_ancestry(taxonomy)
        .select(col("leaf").alias("segment"), "code", "level")
        .distinct()
    )
    device_nodes = device_segments.join(broadcast_if_small(nodes), "segment")
    return device_nodes.groupBy("code", "level").agg(
        count_distinct("scode").alias("devices")
    )


def region_reach(device_segments: DataFrame, regions: DataFrame) -> DataFrame:
    """Count distinct devices with a home, a workplace, or either in each province (level 1) and city (level 2)."""
    province = level_name("r1")
    city = level_name("r2")
    area_by_level = create_map(
        lit(1), province, lit(2), build_hierarchy_path(province, city)
    )
    areas = with_role_codes(regions).select(
        "segment", "role", explode(area_by_level).alias("level", "area")
    )
    role = col("role")
    per_device = (
        device_segments.join(broadcast_if_small(areas.dropna().distinct()), "segment")
        .groupBy("scode", "level", "area")
        .agg(
            bool_or(role == HOME_PREFIX).alias("lives"),
            bool_or(role == WORK_PREFIX).alias("works"),
        )
    )
    return per_device.groupBy("level", "area").agg(
        count_if("lives").alias("home_devices"),
        count_if("works").alias("work_devices"),
        count("*").alias("either_devices"),
    )


def greedy_reach_plan(
    device_segments: DataFrame, candidates: DataFrame, steps: int = 10
) -> DataFrame:
    """Greedily select up to `steps` candidate `segment` codes, maximizing incremental reach at each step.

    Devices are pre-aggregated into a count per distinct set of candidate codes. Each step scans that
    materialized table and collects only the top row to the driver.
    """
    matched = device_segments.join(
        broadcast_if_small(candidates.select("segment")), "segment", "left_semi"
    )
    per_device = matched.groupBy("scode").agg(
        sort_array(collect_set("segment")).alias("segment_list")
    )
    device_groups = materialize(
        per_device.groupBy("segment_list").count(), "reach-candidates"
    )

    plan, selected_codes, covered_devices = [], [], 0
    for step in range(1, steps + 1):
        uncovered = device_groups.filter(
            ~arrays_overlap("segment_list", string_array(selected_codes))
        )
        incremental_reach = (
            held_codes(uncovered).groupBy("segment").agg(F.sum("count").alias("added"))
        )
        best = incremental_reach.orderBy(desc("added"), "segment").first()
        if best is None:
            break
        selected_codes.append(best.segment)
        covered_devices += best.added
        plan.append((step, best.segment, best.added, covered_devices))
    schema = "step int, segment string, added_devices bigint, covered_devices bigint"
    return create_local_df(device_segments.sparkSession, plan, schema)
