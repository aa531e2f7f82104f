"""Day-partitioned storage and retention for the six input tables that grow over time.

Expiration is metadata-only: it uses partition names and never reads or rewrites rows. Expired partitions are
dropped from the tables immediately, but the storage owner is responsible for deleting their files.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from audiloom.functions.days import parse_day
from audiloom.operators.frames import union_all
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import INPUT_TABLES, SNAPSHOT_TABLES, WAREHOUSE_TABLES
from audiloom.sources.warehouse import Warehouse
from audiloom.streaming.registry import JOB_TYPES, get_job_folder

log = logging.getLogger(__name__)


def store_inputs(warehouse: Warehouse, inputs: Inputs) -> None:
    """Write full day partitions of the input tables unchanged. A redelivered day overwrites the existing partition."""
    for name, table in INPUT_TABLES.items():
        warehouse.replace_days(table, inputs[name])


def with_stored_inputs(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return the inputs with the day-partitioned tables read from the warehouse."""
    if missing_tables := [
        name for name, table in INPUT_TABLES.items() if not warehouse.exists(table)
    ]:
        raise ValueError(f"the warehouse has never stored {', '.join(missing_tables)}")
    return inputs.replacing(
        **{name: warehouse.read(table) for name, table in INPUT_TABLES.items()}
    )


def expire_inputs(warehouse: Warehouse, cutoff: str) -> list[str]:
    """Expire partitions before `cutoff`, retaining each snapshot still effective on that date regardless of age.

    Runs dated after the cutoff therefore see the same signals as before. This operation is idempotent.
    Returns the directories that are no longer referenced and can be deleted.
    """
    parse_day(cutoff)
    for name, table in INPUT_TABLES.items():
        expired_days = days_to_expire(name, warehouse.published_days(table), cutoff)
        warehouse.expire_days(table, expired_days)
        log.info("expired %d days of %s", len(expired_days), name)
    return [
        path for table in INPUT_TABLES.values() for path in warehouse.superseded(table)
    ]


def days_to_expire(source: str, days: Sequence[str], cutoff: str) -> list[str]:
    """Return the stored `days` of a table that are no longer needed from `cutoff` onward."""
    if source in SNAPSHOT_TABLES:
        cutoff = max((day for day in days if day <= cutoff), default=cutoff)
    return [day for day in days if day < cutoff]


def superseded_paths(warehouse: Warehouse) -> list[str]:
    """List all directories and commit files that no table or streaming job references, in deletion order.

    Call this only when no publish is running, since an in-progress write looks like an orphaned one. Once a
    superseded partition is deleted, the release that replaced it can no longer be rolled back.
    """
    paths = []
    for table in filter(warehouse.exists, WAREHOUSE_TABLES):
        paths += warehouse.superseded(table) + warehouse.superseded_commits(table)
    for name, job_type in JOB_TYPES.items():
        paths += job_type.table_in(get_job_folder(warehouse, name)).superseded()
    return paths


def stored_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return (source, day, row_count) for each stored input partition."""
    dfs = (
        warehouse.read(table).select(lit(name).alias("source"), "day")
        for name, table in INPUT_TABLES.items()
    )
    return union_all(dfs).groupBy("source", "day").agg(count("*").alias("row_count"))
