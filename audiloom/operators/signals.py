"""Extract per-device signals from the activity log and the four snapshot tables.

Each source is first normalized to source codes with the schema (day, source, origin, scode, namespace, code).
`source` is the table name, and `origin` also distinguishes the two map columns of `activity`. A row without codes
emits one null code to preserve its device. A join with the dictionary then maps source codes to segments.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    inline,
    lit,
    map_keys,
    nullif,
    struct,
    when,
)

from audiloom.functions.days import day_bitset, shift_day
from audiloom.functions.identity import is_eligible
from audiloom.operators.dictionary import GLOBAL_NAMESPACE, build_exposed_lookup
from audiloom.operators.entries import CARRIER_NAMESPACE, CATEGORY_NAMESPACE
from audiloom.operators.frames import broadcast_if_small, join_lookup, union_all
from audiloom.operators.regions import HOME_PREFIX, WORK_PREFIX
from audiloom.operators.snapshots import snapshot_days
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import SNAPSHOT_TABLES
from audiloom.sources.scratch import materialize

SOURCES = ("activity", *SNAPSHOT_TABLES)
LOOKUP_KEY = ["namespace", "code"]
UNKNOWN_ADDRESS = "0"
PARTIAL_PERSONA = "partial_persona"

SourceDays = dict[str, dict[str, str]]


@dataclass(frozen=True)
class SignalPolicy:
    """Configures which sources are read and how they are interpreted.

    By default, brand keys share the category namespace, so a brand key that collides with a category key also maps
    to that category. A persona row with one null list is treated as malformed by default and yields no codes.
    """

    sources: tuple[str, ...] = SOURCES
    brand_namespace: str = CATEGORY_NAMESPACE
    null_list_as_empty: bool = False


SNAPSHOTS_ONLY = SignalPolicy(sources=SNAPSHOT_TABLES)


def activity_codes(
    activity: DataFrame, policy: SignalPolicy = SignalPolicy()
) -> DataFrame:
    """Extract source codes from the category and brand map keys in a single scan, ignoring the map values."""
    namespaces = {
        "category_map": CATEGORY_NAMESPACE,
        "brand_map": policy.brand_namespace,
    }
    map_structs = (
        struct(
            lit(column).alias("origin"),
            lit(namespace).alias("namespace"),
            map_keys(column).alias("keys"),
        )
        for column, namespace in namespaces.items()
    )
    per_map = activity.select(
        "day", col("deviceid").alias("scode"), inline(array(*map_structs))
    )
    return _explode_codes(
        per_map, "activity", col("keys"), col("namespace"), col("origin")
    )


def persona_codes(
    persona: DataFrame, policy: SignalPolicy = SignalPolicy()
) -> DataFrame:
    """Extract interest and app usage source codes from persona rows.

    If the policy allows rows with one null list, their codes have the origin `PARTIAL_PERSONA`.
    """
    interests = col("ic_segment_list")
    apps = col("apc_segment_list")
    if not policy.null_list_as_empty:
        return _explode_codes(persona, "persona", concat(interests, apps))
    origin = when(interests.isNull() | apps.isNull(), PARTIAL_PERSONA).otherwise(
        "persona"
    )
    return _explode_codes(
        persona,
        "persona",
        coalesce(concat(interests, apps), interests, apps),
        origin=origin,
    )


def location_codes(locations: DataFrame) -> DataFrame:
    """Extract home and work source codes from location rows. Unknown addresses yield null codes."""
    address_codes = (
        concat(lit(prefix), nullif(column, lit(UNKNOWN_ADDRESS)))
        for prefix, column in (
            (HOME_PREFIX, "home_address"),
            (WORK_PREFIX, "work_address"),
        )
    )
    return _explode_codes(locations, "locations", array(*address_codes))


def prediction_codes(predictions: DataFrame) -> DataFrame:
    """Extract source codes from the upstream model's predictions."""
    return _explode_codes(predictions, "predictions", col("target_segments"))


def carrier_codes(carriers: DataFrame) -> DataFrame:
    """Extract source codes from carrier predictions."""
    return _explode_codes(
        carriers, "carriers", array("pred_carrier"), CARRIER_NAMESPACE
    )


def resolve_source_days(
    inputs: Inputs, sources: Collection[str], run_dates: Sequence[str]
) -> SourceDays:
    """For each source, map each run date to the day partition it reads, if any. All dates share one lookup."""
    days_read = snapshot_days(
        {name: inputs[name] for name in sources if name in SNAPSHOT_TABLES}, run_dates
    )
    if "activity" in sources:
        days_read["activity"] = {
            run_date: shift_day(run_date, -1) for run_date in run_dates
        }
    return days_read


def read_source_codes(
    inputs: Inputs,
    *run_dates: str,
    policy: SignalPolicy = SignalPolicy(),
    days_read: SourceDays | None = None
) -> DataFrame:
    """Read source codes from the previous day's activity and the latest snapshots as of each run date.

    A snapshot shared by several runs is read once. The added `runs` bitmask has bit i set on rows used by the
    i-th run date. Pass the result of `resolve_source_days` for these dates as `days_read` to avoid recomputing it.
    """
    readers = {
        "activity": partial(activity_codes, policy=policy),
        "persona": partial(persona_codes, policy=policy),
        "locations": location_codes,
        "predictions": prediction_codes,
        "carriers": carrier_codes,
    }
    days_read = days_read or resolve_source_days(inputs, policy.sources, run_dates)

    def read_source(source: str) -> DataFrame:
        day = col("day")
        days = [days_read[source].get(run_date) for run_date in run_dates]
        codes = readers[source](
            inputs[source].filter(day.isin(sorted(set(days) - {None})))
        )
        return codes.withColumn("runs", day_bitset(day, days))

    return union_all(map(read_source, policy.sources))


def code_translations(dictionary: DataFrame) -> DataFrame:
    """Return the rows of `build_exposed_lookup` for source codes outside the global namespace."""
    return build_exposed_lookup(dictionary).filter(col("namespace") != GLOBAL_NAMESPACE)


def translated_signals(
    codes: DataFrame, dictionary: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Map source codes to `segment` for all non-null IDs, retaining hidden and unknown global codes.

    `segment` is null if a row has no code, or a non-global code with no exposed entry. For repeated calls, pass
    the dictionary's `code_translations`, materialized and ready to join, as `translations`.
    """
    if translations is None:
        translations = broadcast_if_small(code_translations(dictionary))
    is_global = col("namespace") == GLOBAL_NAMESPACE
    segment = when(is_global, nullif("code", lit(""))).otherwise(col("segment"))
    joined = codes.filter(col("scode").isNotNull()).join(
        translations, LOOKUP_KEY, "left"
    )
    return joined.withColumn("segment", segment).drop(*LOOKUP_KEY)


def exposed_signals(codes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map source codes to `segment` for building profiles, keeping only eligible IDs and exposed codes.

    The lookup is materialized so the dictionary is computed once for the size check and all subsequent joins.
    """
    lookup = materialize(build_exposed_lookup(dictionary), "exposed-codes")
    return join_lookup(
        codes.filter(is_eligible(col("scode"))), lookup, LOOKUP_KEY
    ).drop(*LOOKUP_KEY)


def _explode_codes(
    df: DataFrame,
    source: str,
    codes: Column,
    namespace: Column | str = GLOBAL_NAMESPACE,
    origin: Column | None = None,
) -> DataFrame:
    return df.select(
        "day",
        lit(source).alias("source"),
        lit(source if origin is None else origin).alias("origin"),
        "scode",
        lit(namespace).alias("namespace"),
        explode_outer(codes.cast("array<string>")).alias("code"),
    )
