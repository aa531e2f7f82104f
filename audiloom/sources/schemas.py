"""Declared schemas of the inputs and of every table that the jobs publish."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

ENTRY_COLUMNS = (
    "old_code",
    "new_code",
    "segment",
    "table_name",
    "description",
    "exposure",
)
ENTRY_SCHEMA = ", ".join(f"{name} string" for name in ENTRY_COLUMNS)

INPUT_SCHEMAS = {
    "targets": "tsegment_cd bigint, name string, description string, target_type string",
    "categories": (
        "lv1_name string, lv2_name string, lv3_name string, lv4_name string, "
        "lv1_code string, lv2_code string, lv3_code string, lv4_code string, day string"
    ),
    "regions": "admin_code string, r1 string, r2 string, r3 string",
    "brands": f"row_no bigint, {ENTRY_SCHEMA}",
    "activity": "deviceid string, category_map map<bigint,bigint>, brand_map map<bigint,bigint>, day string",
    "persona": "scode string, ic_segment_list array<bigint>, apc_segment_list array<bigint>, day string",
    "locations": "scode string, home_address string, work_address string, day string",
    "predictions": "scode string, target_segments array<bigint>, day string",
    "carriers": "scode string, pred_carrier int, day string",
    "commerce_events": (
        "deviceid string, platform string, event_name string, price string, event_time timestamp_ntz, day string"
    ),
    "segment_rules": (
        "custom_segment string, stat string, word_list array<string>, segment_list array<string>, "
        "segment_sign string, day string"
    ),
    "query_rules": "custom_segment string, stat string, query string, day string",
}

# Inputs that hold a full snapshot per day.
SNAPSHOT_TABLES = ("persona", "locations", "predictions", "carriers")

# The device ID column of each input that has one.
DEVICE_ID_COLUMNS = {
    "activity": "deviceid",
    **dict.fromkeys(SNAPSHOT_TABLES, "scode"),
    "commerce_events": "deviceid",
}


@dataclass(frozen=True)
class Table:
    """Definition of a published table. The schema lists the partition columns last, in partition order.

    `range_keys` are for tables with many partitions per day: range partitioning writes fewer, evenly sized files.
    `bucket_key` is for fully overwritten tables: joins on that column avoid shuffling the stored rows.
    """

    name: str
    schema: str
    file_format: str
    partitions: tuple[str, ...] = ("day",)
    range_keys: tuple[str, ...] = ()
    bucket_key: str | None = None

    @property
    def has_days(self) -> bool:
        return self.partitions[:1] == ("day",)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


DICTIONARY = Table("segment_dictionary", f"{ENTRY_SCHEMA}, day string", "parquet")
MEMBERS = Table(
    "audience_members",
    "scode string, day string, custom_segment string, scode_type string",
    "orc",
    ("day", "custom_segment", "scode_type"),
    range_keys=("custom_segment", "scode_type", "scode"),
)
PROFILES = Table(
    "device_profiles",
    "scode string, segment_list array<string>, day string, scode_type string",
    "orc",
    ("day", "scode_type"),
)
SEGMENT_RULES = Table("segment_rules", INPUT_SCHEMAS["segment_rules"], "orc")
QUERY_RULES = Table("query_rules", INPUT_SCHEMAS["query_rules"], "orc")
INPUT_TABLES = {
    name: Table(name, INPUT_SCHEMAS[name], "orc") for name in DEVICE_ID_COLUMNS
}
EVENTS_TABLE = INPUT_TABLES["commerce_events"]
OPT_OUTS = Table("opted_out_devices", "scode string", "parquet", ())
AUDIENCE_LISTS = Table(
    "audience_lists",
    "scode string, segment_list array<string>, scode_type string, day string",
    "parquet",
)
AUDIENCE_CHANGES = Table(
    "audience_changes",
    "scode string, action string, day string, custom_segment string, scode_type string",
    "parquet",
    ("day", "custom_segment", "scode_type"),
    range_keys=("custom_segment", "scode_type", "scode"),
)
CURRENT_PROFILES = Table(
    "current_profiles",
    "scode string, segment_list array<string>, scode_type string, first_day string, last_day string",
    "parquet",
    (),
    bucket_key="scode",
)
# A quarantined row keeps its original values and types in the struct named after its source table.
QUARANTINE = Table(
    "quarantined_rows",
    "".join(f"{name} struct<{INPUT_SCHEMAS[name]}>, " for name in DEVICE_ID_COLUMNS)
    + "day string, verdict string, source string",
    "parquet",
    ("source",),
)
ACTIVITY_SKETCHES = Table(
    "activity_sketches", "segment string, sketch binary, day string", "parquet"
)
PROFILE_SKETCHES = Table(
    "profile_sketches", "segment string, sketch binary, day string", "parquet"
)

WAREHOUSE_TABLES = (
    DICTIONARY,
    MEMBERS,
    PROFILES,
    SEGMENT_RULES,
    QUERY_RULES,
    *INPUT_TABLES.values(),
    OPT_OUTS,
    AUDIENCE_LISTS,
    AUDIENCE_CHANGES,
    CURRENT_PROFILES,
    QUARANTINE,
    ACTIVITY_SKETCHES,
    PROFILE_SKETCHES,
)
