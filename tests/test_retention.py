import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from audiloom.cli import main
from audiloom.operators.profiles import build_profiles
from audiloom.plans import retention
from audiloom.queries.jobs import input_retention_job
from audiloom.sources.schemas import EVENTS_TABLE
from audiloom.sources.warehouse import UnpublishedDayError, Warehouse
from tests.builders import (
    adid,
    make_dictionary,
    entry,
    event,
    make_inputs,
    collect_segment_lists,
    collect_unique_rows,
    table,
)

CUTOFF = "20230724"


@pytest.mark.parametrize(
    "source, days, expired",
    [
        ("activity", ["20230722", "20230723", "20230725"], ["20230722", "20230723"]),
        ("commerce_events", ["20230723", CUTOFF], ["20230723"]),
        ("persona", ["20200101", "20210101", "20230725"], ["20200101"]),
        ("locations", ["20230723", CUTOFF], ["20230723"]),
        ("carriers", ["20230725", "20230801"], []),
        ("predictions", [], []),
    ],
)
def test_old_partitions_expire_except_latest_snapshot_as_of_cutoff(
    source, days, expired
):
    assert retention.days_to_expire(source, days, CUTOFF) == expired


def test_expiry_leaves_data_files_and_later_profiles_unchanged(
    spark, warehouse, tmp_path
):
    inputs = make_inputs(
        spark,
        persona=[
            (adid(1), [10], [], "20230601"),
            (adid(2), [10], [], "20230701"),
            (adid(3), [10], [], "20230801"),
        ],
        commerce_events=[
            event(adid(1), day="20230723"),
            *[event(None, day=CUTOFF)] * 2,
        ],
    )
    retention.store_inputs(warehouse, inputs)
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.orc")}

    expired_dirs = retention.expire_inputs(warehouse, CUTOFF)
    assert [Path(expired_dir).name for expired_dir in expired_dirs] == [
        "day=20230601",
        "day=20230723",
    ]
    assert retention.expire_inputs(warehouse, CUTOFF) == expired_dirs
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.orc")
    } == mtimes_before
    for warehouse_instance in (warehouse, Warehouse(spark, warehouse.root.path)):
        assert collect_unique_rows(retention.stored_row_counts(warehouse_instance)) == {
            ("persona", "20230701", 1),
            ("persona", "20230801", 1),
            ("commerce_events", CUTOFF, 2),
        }
    stored_inputs = retention.with_stored_inputs(inputs, warehouse)
    assert collect_segment_lists(
        build_profiles(stored_inputs, make_dictionary(spark, entry("10")), "20230725")
    ) == {adid(2): ["10"]}


def test_expired_partition_can_be_deleted_or_reloaded(
    spark, warehouse, tmp_path, capsys
):
    events = [event(adid(1), day=day) for day in ("20230722", "20230723", CUTOFF)]
    warehouse.replace_days(EVENTS_TABLE, table(spark, "commerce_events", events))
    assert (
        main(
            [
                "expire",
                "--cutoff",
                CUTOFF,
                "--inputs",
                str(tmp_path),
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 0
    )
    oldest_dir, superseded_dir = capsys.readouterr().out.splitlines()
    with pytest.raises(UnpublishedDayError):
        warehouse.read_day(EVENTS_TABLE, "20230723", missing_ok=True)

    shutil.rmtree(urlparse(oldest_dir).path)
    warehouse.replace_days(
        EVENTS_TABLE, table(spark, "commerce_events", [event(adid(2), day="20230723")])
    )
    assert collect_unique_rows(warehouse.read(EVENTS_TABLE), "deviceid", "day") == {
        (adid(2), "20230723"),
        (adid(1), CUTOFF),
    }
    assert warehouse.published_days(EVENTS_TABLE) == ["20230723", CUTOFF]
    assert warehouse.superseded(EVENTS_TABLE) == [superseded_dir]
    assert (
        spark.sql(f"SHOW PARTITIONS {warehouse.storage_name(EVENTS_TABLE)}").count()
        == 2
    )


def test_with_stored_inputs_raises_if_inputs_were_never_stored(spark, warehouse):
    with pytest.raises(ValueError, match="never stored"):
        retention.with_stored_inputs(make_inputs(spark), warehouse)


def test_retention_job_deletes_expired_partition_files_from_scratch_warehouse(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "audiloom.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    rows = input_retention_job(spark, str(data_root / "sf0.001")).collect()
    stored_partitions = {
        (path.parts[-4], path.parts[-2]) for path in tmp_path.rglob("*.orc")
    }
    assert stored_partitions == {
        (row.source, f"day={row.day}") for row in rows if not row.expired
    } and len(stored_partitions) < len(rows)
