"""Delivery tables for ad-serving systems, derived from published memberships and profiles."""

from pyspark.sql import DataFrame

from audiloom.functions.days import shift_day
from audiloom.operators.audiences import (
    audience_lists,
    diff_memberships,
    membership_day,
)
from audiloom.operators.history import merge_current_profiles
from audiloom.sources.schemas import (
    AUDIENCE_CHANGES,
    AUDIENCE_LISTS,
    CURRENT_PROFILES,
    MEMBERS,
    PROFILES,
)
from audiloom.sources.warehouse import Warehouse


def deliver(warehouse: Warehouse, run_date: str) -> None:
    """Update all three delivery tables from a completed run. For the first run, every member is exported as an add."""
    day = membership_day(run_date)
    members = warehouse.read_day(MEMBERS, day)
    profiles = warehouse.read_day(PROFILES, run_date)
    publish_audience_lists(warehouse, members, day)
    export_audience_changes(
        warehouse,
        warehouse.read_day(MEMBERS, shift_day(day, -1), missing_ok=True),
        members,
        day,
    )
    upsert_current_profiles(warehouse, profiles)


def publish_audience_lists(warehouse: Warehouse, members: DataFrame, day: str) -> None:
    """Publish the memberships for `day` as one audience list per device."""
    warehouse.replace_day(AUDIENCE_LISTS, day, audience_lists(members))


def export_audience_changes(
    warehouse: Warehouse, previous_members: DataFrame, members: DataFrame, day: str
) -> None:
    """Export the membership additions and removals for `day`, partitioned by audience and ID type."""
    warehouse.replace_day(
        AUDIENCE_CHANGES, day, diff_memberships(previous_members, members)
    )


def upsert_current_profiles(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Upsert profiles, keeping the latest per device. Safe for late-arriving and replayed partitions."""
    warehouse.replace(
        CURRENT_PROFILES,
        merge_current_profiles(warehouse.read(CURRENT_PROFILES), profiles),
    )
