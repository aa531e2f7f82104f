"""Device profiles: one (scode, segment_list, day, scode_type) row per device and day.

Operators that work on individual codes take holdings: (scode, segment) rows that may contain duplicates.
`held_codes` derives them from stored profiles. Exposed signals can be used directly, which avoids an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    size,
    when,
)

from audiloom.functions.codes import collect_codes
from audiloom.functions.days import has_day, in_lookback_window
from audiloom.functions.identity import device_id_type, is_eligible, is_excluded
from audiloom.operators.dictionary import code_exposure
from audiloom.operators.frames import broadcast_if_small
from audiloom.operators.signals import (
    SignalPolicy,
    SourceDays,
    activity_codes,
    exposed_signals,
    read_source_codes,
)
from audiloom.sources.inputs import Inputs


def build_profiles(
    inputs: Inputs,
    dictionary: DataFrame,
    run_date: str,
    members: DataFrame | None = None,
    policy: SignalPolicy = SignalPolicy(),
    days_read: SourceDays | None = None,
) -> DataFrame:
    """Build the profiles for one run date, listing each eligible device's exposed codes and audiences.

    `members` contains (scode, custom_segment) rows; audience codes need no dictionary entry. IDs and codes are
    filtered at read time, so only rows that end up in a profile are shuffled, and only once.
    """
    codes = read_source_codes(inputs, run_date, policy=policy, days_read=days_read)
    signals = exposed_signals(codes, dictionary).select("scode", "segment")
    if members is not None:
        signals = signals.unionByName(audience_signals(members))
    return collect_profiles(signals, run_date)


def build_profile_days(
    inputs: Inputs,
    dictionary: DataFrame,
    run_dates: Sequence[str],
    policy: SignalPolicy = SignalPolicy(),
) -> DataFrame:
    """Build profiles for multiple run dates, without audiences, using one scan per source and one shuffle."""
    signals = exposed_signals(
        read_source_codes(inputs, *run_dates, policy=policy), dictionary
    )
    map_args = (
        arg
        for index, date in enumerate(run_dates)
        for arg in (lit(date), collect_run_codes(index))
    )
    devices = signals.groupBy("scode").agg(create_map(*map_args).alias("by_date"))
    daily_segments = devices.select(
        "scode", explode("by_date").alias("day", "segment_list")
    )
    return _to_profiles(daily_segments.filter(size("segment_list") > 0))


def collect_run_codes(run_index: int) -> Column:
    """Return an aggregate over multi-date signals that collects the codes for the run date at `run_index`."""
    return collect_codes(when(has_day(col("runs"), run_index), col("segment")))


def audience_signals(members: DataFrame) -> DataFrame:
    """Convert the memberships of eligible devices to (scode, segment) rows, using the audience as the code."""
    valid_members = members.filter(
        is_eligible(col("scode")) & (col("custom_segment") != "")
    )
    return valid_members.select("scode", col("custom_segment").alias("segment"))


def collect_profiles(signals: DataFrame, day: str) -> DataFrame:
    """Aggregate (scode, segment) rows into profiles for `day`."""
    segment_lists = signals.groupBy("scode").agg(
        collect_codes(col("segment")).alias("segment_list")
    )
    return _to_profiles(segment_lists.withColumn("day", lit(day)))


def held_codes(profiles: DataFrame) -> DataFrame:
    """Explode profiles into holdings: one row per code, with `segment` replacing `segment_list`."""
    return profiles.withColumn("segment", explode("segment_list")).drop("segment_list")


def code_holders(profiles: DataFrame) -> DataFrame:
    """Return (segment, holders) with the number of profiles that contain each code."""
    return held_codes(profiles).groupBy("segment").agg(count("*").alias("holders"))


def flag_devices(
    profiles: DataFrame, devices: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking profiles whose `scode` is in `devices`, which may contain duplicates."""
    flagged_devices = (
        devices.select("scode").distinct().withColumn(flag_column, lit(True))
    )
    return profiles.join(flagged_devices, "scode", "left").fillna({flag_column: False})


def merge_signals(signals: DataFrame, day: str) -> DataFrame:
    """Build unfiltered profiles from translated signals, keeping hidden codes, untyped IDs and empty lists."""
    return collect_profiles(signals.filter(~is_excluded(col("scode"))), day)


def restrict_to_exposed(profiles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Filter profiles to known ID types and exposed codes, dropping devices that have no exposed codes."""
    holdings = held_codes(profiles.filter(col("scode_type").isNotNull()))
    exposed = holdings.join(_exposed_codes(dictionary), "segment", "left_semi")
    return _to_profiles(
        exposed.groupBy("scode", "day").agg(
            collect_codes(col("segment")).alias("segment_list")
        )
    )


def with_lost_segments(profiles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Split each profile's codes into those exposed by `dictionary` (`segment_list`) and the rest (`lost_list`)."""
    holdings = held_codes(profiles).join(_exposed_codes(dictionary), "segment", "left")
    return holdings.groupBy("scode", "day", "scode_type").agg(
        collect_codes(when(col("exposed"), col("segment"))).alias("segment_list"),
        collect_codes(when(col("exposed").isNull(), col("segment"))).alias("lost_list"),
    )


def activity_lookback(
    activity: DataFrame, dictionary: DataFrame, last_day: str, days: int = 7
) -> DataFrame:
    """Return the active day count and last active day per device and category or brand segment in the window."""
    signals = exposed_signals(
        activity_codes(activity.filter(in_lookback_window(last_day, days))), dictionary
    )
    segment_days = signals.groupBy("scode", "segment").agg(
        collect_set("day").alias("days")
    )
    return segment_days.select(
        "scode",
        "segment",
        size("days").cast("bigint").alias("active_days"),
        array_max("days").alias("last_day"),
    )


def _exposed_codes(dictionary: DataFrame) -> DataFrame:
    exposed = code_exposure(dictionary).filter("exposed")
    return broadcast_if_small(
        exposed.select(col("new_code").alias("segment"), "exposed")
    )


def _to_profiles(segment_lists: DataFrame) -> DataFrame:
    return segment_lists.select(
        "scode", "segment_list", "day", device_id_type(col("scode")).alias("scode_type")
    )
