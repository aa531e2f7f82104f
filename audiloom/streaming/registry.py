"""Registry of streaming jobs by name, and their locations in the warehouse."""

from audiloom.sources.folders import Folder
from audiloom.sources.warehouse import Warehouse
from audiloom.streaming.job import StreamJob
from audiloom.streaming.purchases import (
    AudienceConversions,
    PriceBandMembers,
    PurchaseBursts,
    RepeatBuyers,
)
from audiloom.streaming.signals import ActivityProfiles, LatestLocations, RuleMembers

JOB_TYPES: dict[str, type[StreamJob]] = {
    "price_band_members": PriceBandMembers,
    "repeat_buyers": RepeatBuyers,
    "purchase_bursts": PurchaseBursts,
    "audience_conversions": AudienceConversions,
    "activity_profiles": ActivityProfiles,
    "rule_members": RuleMembers,
    "latest_locations": LatestLocations,
}


def get_job_folder(warehouse: Warehouse, job_name: str) -> Folder:
    """Return the directory containing the job's checkpoint and output table."""
    return warehouse.root / "streams" / job_name
