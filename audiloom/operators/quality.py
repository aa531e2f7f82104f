"""Data quality checks that report which input data a run will read and which it will drop."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    map_keys,
    struct,
    when,
)

from audiloom.functions.days import days_until
from audiloom.functions.identity import (
    ADID,
    IDFA,
    cased_id_type,
    charset_id_type,
    device_id_type,
    classify_device_id,
    is_eligible,
    platform_id_type,
)
from audiloom.operators.categories import LEAF_LEVEL, global_code
from audiloom.operators.dictionary import lookup_keys
from audiloom.operators.frames import broadcast_if_small, union_all
from audiloom.operators.signals import activity_codes
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import DEVICE_ID_COLUMNS
from audiloom.sources.scratch import materialize


def device_id_rows(inputs: Inputs) -> DataFrame:
    """Return (source, day, scode) for every row of every table with a device ID column."""
    return union_all(
        inputs[source].select(
            lit(source).alias("source"), "day", col(column).alias("scode")
        )
        for source, column in DEVICE_ID_COLUMNS.items()
    )


def classify_device_ids(ids: DataFrame) -> DataFrame:
    """Return each distinct ID with its row count and its type under each of the three classification rules."""
    scode = col("scode")
    id_counts = (
        ids.filter(scode.isNotNull())
        .groupBy("scode")
        .agg(count("*").alias("row_count"))
    )
    return id_counts.select(
        "scode",
        device_id_type(scode).alias("canonical_type"),
        cased_id_type(scode).alias("cased_type"),
        charset_id_type(scode).alias("charset_type"),
        "row_count",
    )


def count_by_id_status(ids: DataFrame) -> DataFrame:
    """Count rows by source, day and ID status. The counts for a source sum to its total row count."""
    id_status = classify_device_id(col("scode")).alias("verdict")
    return ids.groupBy("source", "day", id_status).agg(count("*").alias("row_count"))


def quarantined_rows(inputs: Inputs) -> DataFrame:
    """Return rows whose ID is ineligible for a profile, preserving each in a struct named after its source."""

    def quarantine_source(source: str) -> DataFrame:
        source_structs = (
            (
                struct("*") if name == source else lit(None).cast(inputs[name].schema)
            ).alias(name)
            for name in DEVICE_ID_COLUMNS
        )
        id_status = classify_device_id(col(DEVICE_ID_COLUMNS[source]))
        rejected = inputs[source].filter(~id_status.isin(IDFA, ADID))
        return rejected.select(
            *source_structs,
            "day",
            id_status.alias("verdict"),
            lit(source).alias("source")
        )

    return union_all(map(quarantine_source, DEVICE_ID_COLUMNS))


def with_quarantined_id(df: DataFrame) -> DataFrame:
    """Add `scode` to the output of `quarantined_rows`, taking the device ID from each row's source struct."""
    return df.withColumn(
        "scode",
        coalesce(*(col(name)[column] for name, column in DEVICE_ID_COLUMNS.items())),
    )


def platform_id_agreement(events: DataFrame) -> DataFrame:
    """Count rows and devices by day, platform-implied ID type and actual ID type."""
    platform_type = coalesce(platform_id_type(col("platform")), lit("none")).alias(
        "platform_type"
    )
    id_type = coalesce(device_id_type(col("deviceid")), lit("none")).alias("id_type")
    device_counts = events.groupBy("day", platform_type, "deviceid").count()
    return device_counts.groupBy("day", "platform_type", id_type).agg(
        F.sum("count").alias("row_count"), count("deviceid").alias("devices")
    )


def snapshot_readiness(snapshots: Mapping[str, DataFrame], run_date: str) -> DataFrame:
    """Report each snapshot's size and age, whether the run will read it, and whether it looks incomplete.

    A snapshot is flagged as `thin` if it has fewer than half as many devices as the previous one.
    """
    rows = union_all(
        table.select(lit(name).alias("source"), "day", "scode")
        for name, table in snapshots.items()
    )
    daily_stats = (
        rows.groupBy("source", "day", "scode")
        .count()
        .groupBy("source", "day")
        .agg(
            F.sum("count").alias("row_count"),
            count("scode").alias("devices"),
            count_if(col("scode").isNotNull() & (col("count") > 1)).alias(
                "repeated_devices"
            ),
        )
    )
    day = col("day")
    source_window = Window.partitionBy("source")
    return daily_stats.withColumns(
        {
            "age_days": days_until(day, run_date),
            "chosen": day.eqNullSafe(
                F.max(when(day <= run_date, day)).over(source_window)
            ),
            "thin": 2 * col("devices")
            < lag("devices", default=0).over(source_window.orderBy(day)),
        }
    )


def unmapped_codes(codes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count eligible devices for each source code with no exposed entry, labeled `hidden` or `unknown`."""
    exposure_lookup = (
        lookup_keys(dictionary)
        .groupBy("namespace", "code")
        .agg(bool_or("exposed").alias("exposed"))
    )
    eligible_codes = codes.filter(is_eligible(col("scode")) & (col("code") != ""))
    with_exposure = eligible_codes.join(
        broadcast_if_small(exposure_lookup), ["namespace", "code"], "left"
    )
    reason = when(col("exposed").isNull(), "unknown").otherwise("hidden")
    return (
        with_exposure.filter(~col("exposed").eqNullSafe(True))
        .groupBy(col("origin").alias("source"), "code", reason.alias("reason"))
        .agg(count_distinct("scode").alias("devices"))
    )


def policy_impact(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Compare holdings under the current and proposed policies for reading the sources.

    For each affected code, return its current device count and the number of devices that would gain or lose it.
    """
    is_current = col("is_current")
    combined = current.withColumn("is_current", lit(True)).unionByName(
        proposed.withColumn("is_current", lit(False))
    )
    code_stats = (
        combined.groupBy("segment", "scode")
        .agg(bool_or(is_current).alias("now"), bool_or(~is_current).alias("then"))
        .groupBy("segment")
        .agg(
            count_if("now").alias("devices"),
            count_if(~col("now")).alias("gained"),
            count_if(~col("then")).alias("lost"),
        )
    )
    return code_stats.filter(col("gained") + col("lost") > 0)


def exclusive_contribution(signals: DataFrame, origin: str) -> DataFrame:
    """For each code that some devices get only from `origin`, count those devices (`gained`) and its other holders."""
    holdings = signals.groupBy("segment", "scode").agg(
        bool_and(col("origin") == origin).alias("alone")
    )
    counts = count_if(~col("alone")).alias("devices"), count_if("alone").alias("gained")
    return holdings.groupBy("segment").agg(*counts).filter(col("gained") > 0)


def brand_key_collisions(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Find brand keys that collide with a leaf category code and count the device-days on which they occur.

    `brand_only` counts the device-days that are assigned the category only because of the collision. The small
    set of colliding keys is computed first, so most category keys are never shuffled.
    """
    leaf_codes = categories.select(
        col("lv4_code").alias("code"), global_code(LEAF_LEVEL).alias("category_code")
    )
    brand_keys = activity.select(
        explode(map_keys("brand_map")).alias("brand_key")
    ).distinct()
    collisions = brand_keys.withColumn("code", col("brand_key").cast("string")).join(
        leaf_codes.distinct(), "code"
    )
    is_brand = col("origin") == "brand_map"
    device_days = (
        activity_codes(activity.filter(is_eligible(col("deviceid"))))
        .join(broadcast_if_small(materialize(collisions, "colliding-keys")), "code")
        .groupBy("brand_key", "category_code", "scode", "day")
        .agg(
            bool_or(is_brand).alias("as_brand"),
            bool_and(is_brand).alias("only_as_brand"),
        )
    )
    return (
        device_days.filter("as_brand")
        .groupBy("brand_key", "category_code")
        .agg(
            count("*").alias("device_days"),
            count_if("only_as_brand").alias("brand_only"),
        )
    )
