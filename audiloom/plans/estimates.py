"""Persisted sketches for estimating reach without rescanning activity or profiles."""

from pyspark.sql import DataFrame

from audiloom.functions.days import in_lookback_window, shift_day
from audiloom.operators.profiles import held_codes
from audiloom.operators.sketches import (
    activity_sketches,
    period_reach,
    profile_sketches,
    rule_reach,
)
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import (
    ACTIVITY_SKETCHES,
    DICTIONARY,
    PROFILE_SKETCHES,
    PROFILES,
)
from audiloom.sources.warehouse import Warehouse


def publish_sketches(warehouse: Warehouse, inputs: Inputs, run_date: str) -> None:
    """Publish sketches of a completed run's input activity and output profiles."""
    activity = inputs["activity"].filter(in_lookback_window(shift_day(run_date, -1), 1))
    publish_activity_sketches(
        warehouse, activity, warehouse.read_day(DICTIONARY, run_date)
    )
    publish_profile_sketches(
        warehouse, held_codes(warehouse.read_day(PROFILES, run_date)), run_date
    )


def publish_activity_sketches(
    warehouse: Warehouse, activity: DataFrame, dictionary: DataFrame
) -> None:
    """Write one sketch per segment for each day in `activity`, overwriting those partitions."""
    warehouse.replace_days(ACTIVITY_SKETCHES, activity_sketches(activity, dictionary))


def estimate_segment_reach(
    warehouse: Warehouse, end_day: str, lookback_days: int = 7
) -> DataFrame:
    """Estimate distinct devices per activity segment over the lookback window ending on `end_day`."""
    return period_reach(
        warehouse.read(ACTIVITY_SKETCHES).filter(
            in_lookback_window(end_day, lookback_days)
        )
    )


def publish_profile_sketches(
    warehouse: Warehouse, device_segments: DataFrame, day: str
) -> None:
    """Write one sketch per segment from the device-segment pairs of one profile partition."""
    warehouse.replace_day(PROFILE_SKETCHES, day, profile_sketches(device_segments))


def estimate_rule_reach(warehouse: Warehouse, rules: DataFrame, day: str) -> DataFrame:
    """Estimate audience sizes for stored or draft code-list rules against the profiles for `day`."""
    return rule_reach(rules, warehouse.read_day(PROFILE_SKETCHES, day))
