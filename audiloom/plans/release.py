"""Write-audit-publish: a profile partition is staged and audited before it becomes visible to readers.

An incomplete source produces a valid but undersized partition, which would cost campaigns most of their devices.
Such a partition is held with the failure reason, and readers continue to see the previously published data.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit

from audiloom.sources.schemas import PROFILES
from audiloom.sources.warehouse import UnpublishedDayError, Warehouse

log = logging.getLogger(__name__)

MIN_HOLDINGS_SHARE = 0.5


class AuditFailedError(UnpublishedDayError):
    """Raised when a partition fails its audit and is not published."""


def audit_and_publish_profiles(
    warehouse: Warehouse,
    day: str,
    profiles: DataFrame,
    min_ratio: float = MIN_HOLDINGS_SHARE,
) -> str | None:
    """Stage `profiles` and publish them as the partition for `day`, or hold them and return the reason.

    The staged write is held if its count of holdings (device-segment pairs) is below `min_ratio` times that of the
    latest earlier non-empty published partition. With no such baseline it is published. Safe to retry after a crash.
    """
    staged_write = warehouse.offer_day(PROFILES, day, profiles)
    staged_count = _count_holdings(warehouse.read_offer(staged_write))
    prior_days = (
        date for date in reversed(warehouse.published_days(PROFILES)) if date < day
    )
    prior_counts = (
        (date, _count_holdings(warehouse.read_day(PROFILES, date)))
        for date in prior_days
    )
    baseline_day, baseline_count = next(
        (entry for entry in prior_counts if entry[1] is not None), (None, 0)
    )
    if (staged_count or 0) >= min_ratio * baseline_count:
        warehouse.release(staged_write)
        return None
    reason = f"{staged_count or 0} holdings are less than {min_ratio:.0%} of the {baseline_count} of {baseline_day}"
    warehouse.hold(staged_write, reason)
    log.warning("the profiles of %s are held: %s", day, reason)
    return reason


def release_held_profiles(warehouse: Warehouse, day: str) -> None:
    """Override the audit and publish the latest held write for `day`."""
    held_writes = [
        staged_write
        for staged_write in warehouse.held_offers(PROFILES)
        if staged_write.day == day
    ]
    if not held_writes:
        raise ValueError(f"no profiles of {day} are held")
    warehouse.release(held_writes[-1])


def visible_profile_days(warehouse: Warehouse) -> DataFrame:
    """Return (day, devices, holdings) for the profile partitions currently visible to SQL readers."""
    warehouse.create(PROFILES)
    return warehouse.spark.sql(
        "SELECT day, count(*) AS devices, sum(size(segment_list)) AS holdings FROM IDENTIFIER(:name) GROUP BY day",
        {"name": warehouse.name(PROFILES)},
    )


def _count_holdings(profiles: DataFrame) -> int | None:
    """Count device-segment pairs, or return None if there are no rows."""
    return profiles.agg(F.sum(coalesce(array_size("segment_list"), lit(0)))).first()[0]
