"""Opt-out handling: erase devices from published data and exclude them from later runs.

This covers memberships, profiles, the three delivery tables, the quarantine table and streaming output tables. It
does not cover inputs, streaming checkpoint state, aggregates without IDs, or copies fetched by downstream
systems; share the stored opt-out list with those systems.
"""

import logging

from pyspark.sql import DataFrame

from audiloom.operators.frames import broadcast_if_small
from audiloom.operators.quality import with_quarantined_id
from audiloom.sources.schemas import (
    AUDIENCE_CHANGES,
    AUDIENCE_LISTS,
    CURRENT_PROFILES,
    MEMBERS,
    OPT_OUTS,
    PROFILES,
    QUARANTINE,
    Table,
)
from audiloom.sources.warehouse import Warehouse
from audiloom.streaming.registry import JOB_TYPES, get_job_folder

log = logging.getLogger(__name__)

ERASURE_TABLES = (MEMBERS, PROFILES, AUDIENCE_LISTS, AUDIENCE_CHANGES, CURRENT_PROFILES)


def erase_devices(warehouse: Warehouse, devices: DataFrame) -> list[str]:
    """Add the IDs in `scode` to the opt-out list and republish affected partitions without opted-out devices.

    IDs are matched exactly; nulls and duplicates are ignored. Partitions are filtered, not rebuilt from the inputs,
    and unaffected ones are not rewritten. The list is persisted first, so an interrupted call is safe to retry.
    Earlier releases and held staged writes are discarded, since a rollback could otherwise restore the devices.
    Streaming jobs may keep running, but an in-flight batch can still write a device: call again once it completes.

    Returns the directories of superseded versions. No table references them, but they still contain the erased rows:
    erasure is complete only after the storage owner deletes them.
    """
    existing_ids = warehouse.read(OPT_OUTS)
    new_ids = (
        devices.select("scode")
        .dropna()
        .distinct()
        .join(existing_ids, "scode", "left_anti")
    )
    if not new_ids.isEmpty():
        warehouse.replace(OPT_OUTS, existing_ids.unionByName(new_ids))
    opt_outs = broadcast_if_small(warehouse.read(OPT_OUTS))
    superseded_paths = []
    for table in filter(warehouse.exists, (*ERASURE_TABLES, QUARANTINE)):
        _erase_from_table(warehouse, table, opt_outs)
        superseded_paths += warehouse.superseded(table)
    for name, job_type in JOB_TYPES.items():
        if (folder := get_job_folder(warehouse, name)).exists():
            superseded_paths += job_type.erase(folder, opt_outs)
    return superseded_paths


def without_opt_outs(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter out rows whose `scode` is on the warehouse's opt-out list."""
    if not warehouse.exists(OPT_OUTS):
        return rows
    return rows.join(broadcast_if_small(warehouse.read(OPT_OUTS)), "scode", "left_anti")


def _erase_from_table(warehouse: Warehouse, table: Table, opt_outs: DataFrame) -> None:
    df = (
        with_quarantined_id(warehouse.read(table))
        if table == QUARANTINE
        else warehouse.read(table)
    )
    matched_df = df.join(opt_outs, "scode", "left_semi")
    if table.has_days:
        affected_days = {
            row.day for row in matched_df.select("day").distinct().collect()
        }
        for day in sorted(affected_days.intersection(warehouse.published_days(table))):
            warehouse.replace_day(
                table,
                day,
                warehouse.read_day(table, day).join(opt_outs, "scode", "left_anti"),
            )
            log.info("erased devices from day %s of %s", day, table.name)
        warehouse.forget_history(table)
    elif not matched_df.isEmpty():
        warehouse.replace(table, df.join(opt_outs, "scode", "left_anti"))
        log.info("erased devices from %s", table.name)
