"""Ingestion jobs that run as inputs arrive, before the daily run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from audiloom.functions.commerce import is_valid_purchase
from audiloom.operators.quality import (
    device_id_rows,
    quarantined_rows,
    count_by_id_status,
    with_quarantined_id,
)
from audiloom.plans.erasure import without_opt_outs
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import EVENTS_TABLE, QUARANTINE
from audiloom.sources.warehouse import Warehouse


def load_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Load full day partitions of raw commerce events. A redelivered day overwrites the existing partition."""
    warehouse.replace_days(EVENTS_TABLE, events)


def stored_event_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows, devices and valid purchases per stored day, for reconciliation with the source system."""
    device_counts = (
        warehouse.read(EVENTS_TABLE)
        .groupBy("day", "deviceid")
        .agg(
            count("*").alias("events"), count_if(is_valid_purchase()).alias("purchases")
        )
    )
    return device_counts.groupBy("day").agg(
        F.sum("events").alias("row_count"),
        count("deviceid").alias("devices"),
        F.sum("purchases").alias("valid_purchases"),
    )


def quarantine_device_ids(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Overwrite the quarantine table with input rows that have invalid IDs, and count all rows by ID status.

    Rows with opted-out IDs are counted but not stored.
    """
    warehouse.replace(
        QUARANTINE,
        without_opt_outs(with_quarantined_id(quarantined_rows(inputs)), warehouse),
    )
    return count_by_id_status(device_id_rows(inputs))
