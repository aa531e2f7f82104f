import shutil
from urllib.parse import urlparse

import pytest
from pyarrow import orc, parquet

from audiloom.cli import main
from audiloom.plans.daily import DailyJob
from audiloom.plans.delivery import deliver
from audiloom.plans.erasure import ERASURE_TABLES, erase_devices
from audiloom.plans.intake import quarantine_device_ids
from audiloom.plans.live import JOB_NAMES, create_stream_job
from audiloom.sources.folders import Folder
from audiloom.sources.inputs import Inputs
from audiloom.sources.literals import create_local_df
from audiloom.sources.schemas import (
    DEVICE_ID_COLUMNS,
    MEMBERS,
    OPT_OUTS,
    PROFILES,
    QUARANTINE,
)
from audiloom.streaming.job import read_input_stream
from audiloom.streaming.tables import AppendTable, TotalsTable
from tests.builders import (
    adid,
    make_devices,
    event,
    make_inputs,
    collect_segment_lists,
    make_members,
    make_profiles,
    make_query_rule,
    collect_unique_rows,
)

LEAVER, STAYER = adid(1), adid(2)


def find_files_with_device(device, folder):
    readers = {"*.orc": orc.read_table, "*.parquet": parquet.read_table}
    files = (
        (path, read)
        for pattern, read in readers.items()
        for path in folder.rglob(pattern)
    )
    return [
        path
        for path, read in files
        if device in read(path, columns=["scode"])["scode"].to_pylist()
    ]


def test_erasure_removes_device_from_tables_and_reports_folders_to_purge(
    spark, warehouse, tmp_path
):
    warehouse.replace_day(
        MEMBERS,
        "20230730",
        make_members(spark, {"both": [LEAVER, STAYER], "alone": [LEAVER]}),
    )
    for day, devices in {
        "20230729": [STAYER],
        "20230730": [LEAVER],
        "20230731": [LEAVER, STAYER],
    }.items():
        warehouse.replace_day(
            PROFILES, day, make_profiles(spark, dict.fromkeys(devices, ["10"]))
        )
    deliver(warehouse, "20230731")

    devices_to_erase = make_devices(spark, [LEAVER, LEAVER, None, STAYER.upper()])
    folders = erase_devices(warehouse, devices_to_erase)
    for table in ERASURE_TABLES:
        assert {row.scode for row in warehouse.read(table).collect()} == {STAYER}
        stale_files = find_files_with_device(
            LEAVER, tmp_path / "warehouse" / table.name
        )
        assert stale_files and all(
            any(path.is_relative_to(urlparse(folder).path) for folder in folders)
            for path in stale_files
        )
    assert warehouse.read_day(PROFILES, "20230730").isEmpty()
    assert len(warehouse.superseded(PROFILES)) == 2
    assert erase_devices(warehouse, devices_to_erase) == folders


def test_opt_outs_accumulate_and_apply_to_signals_and_stored_queries(
    spark, warehouse, tmp_path
):
    assert erase_devices(warehouse, make_devices(spark, [])) == []
    erase_devices(warehouse, make_devices(spark, ["untyped"]))
    (tmp_path / "ids.txt").write_text(f"{LEAVER}\n")
    path_args = ["--inputs", str(tmp_path), "--warehouse", warehouse.root.path]
    assert main(["erase", "--devices", str(tmp_path / "ids.txt"), *path_args]) == 0
    assert collect_unique_rows(warehouse.read(OPT_OUTS)) == {"untyped", LEAVER}

    inputs = make_inputs(
        spark,
        targets=[(10, "IC_books", "Books", "IC")],
        persona=[(device, [10], [], "20230701") for device in (LEAVER, STAYER)],
        commerce_events=[event(device) for device in (LEAVER, STAYER, "untyped")],
        query_rules=[
            make_query_rule("buyers", "SELECT deviceid AS scode FROM commerce_events")
        ],
    )
    DailyJob(inputs, warehouse).run("20230801")
    assert collect_unique_rows(warehouse.read(MEMBERS), "scode") == {STAYER}
    assert collect_segment_lists(warehouse.read(PROFILES)) == {STAYER: ["10", "buyers"]}


def test_running_stream_stops_storing_device_after_opt_out(spark, warehouse, tmp_path):
    landing_path = str(tmp_path / "landing")
    job = create_stream_job("repeat_buyers", make_inputs(spark), warehouse, "20230801")
    purchases = make_inputs(spark, commerce_events=[event(LEAVER), event(STAYER)] * 2)[
        "commerce_events"
    ].coalesce(1)
    purchases.write.parquet(landing_path)
    query = job.start(read_input_stream(spark, job.source, landing_path), "1 second")
    try:
        query.processAllAvailable()
        erase_devices(warehouse, make_devices(spark, [LEAVER]))
        purchases.write.mode("append").parquet(landing_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(row.scode, row.repeat_count) for row in job.result().collect()] == [
        (STAYER, 4)
    ]


def test_every_streaming_job_filters_opted_out_devices(spark, warehouse, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    DailyJob(inputs, warehouse).publish_dictionary("20230801")
    warehouse.replace_day(MEMBERS, "20230731", make_members(spark, {"one": [STAYER]}))
    sources = ("commerce_events", "activity", "locations")
    devices = {
        row[0]
        for name in sources
        for row in inputs[name].select(DEVICE_ID_COLUMNS[name]).collect()
    }
    opted_out = sorted(devices - {None})[::2]
    erase_devices(warehouse, make_devices(spark, opted_out))
    for name in JOB_NAMES:
        job = create_stream_job(name, inputs, warehouse, "20230801")
        incoming_df = job.prepare(inputs[job.source]).select("scode").distinct()
        assert collect_unique_rows(job.screen(incoming_df)) == collect_unique_rows(
            incoming_df
        ) - set(opted_out)
        job.release()


def test_erasure_removes_device_from_stream_output_and_stream_resumes(
    spark, warehouse, tmp_path
):
    landing_path = str(tmp_path / "landing")
    counts_path = tmp_path / "warehouse/streams/repeat_buyers/counts"
    purchases = make_inputs(spark, commerce_events=[event(LEAVER), event(STAYER)] * 3)[
        "commerce_events"
    ].coalesce(1)

    def append_and_run_job():
        purchases.write.mode("append").parquet(landing_path)
        job = create_stream_job(
            "repeat_buyers", make_inputs(spark), warehouse, "20230801"
        )
        job.run(read_input_stream(spark, job.source, landing_path))
        return job

    job = append_and_run_job()
    assert collect_unique_rows(job.result(), "scode") == {LEAVER, STAYER}
    folders = erase_devices(warehouse, make_devices(spark, [LEAVER]))
    assert collect_unique_rows(job.result(), "scode", "repeat_count") == {(STAYER, 3)}
    assert erase_devices(
        warehouse, make_devices(spark, [LEAVER])
    ) == folders and find_files_with_device(LEAVER, counts_path)
    for folder in folders:
        shutil.rmtree(urlparse(folder).path)
    assert collect_unique_rows(
        append_and_run_job().result(), "scode", "repeat_count"
    ) == {(STAYER, 6)}
    assert find_files_with_device(LEAVER, counts_path) == []


def test_erasure_between_batches_replays_and_compaction_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    schema = "day string, scode string"
    table = AppendTable(Folder(spark, str(tmp_path)), schema)

    def write_batch(batch_id, day, *devices):
        table.write(
            create_local_df(spark, [(day, device) for device in devices], schema),
            batch_id,
        )

    def read_devices():
        return "".join(sorted(row.scode or "-" for row in table.read().collect()))

    write_batch(0, "20230729", "z")
    write_batch(1, "20230730", "a", "b", "c", None)
    write_batch(2, "20230730", "d")
    with monkeypatch.context() as failure_patch, pytest.raises(ZeroDivisionError):
        failure_patch.setattr(Folder, "mark", lambda *_: 1 / 0)
        table.erase(make_devices(spark, ["a"]), last_batch=1)
    assert read_devices() == "-abcdz"
    for device in "ab":
        table.erase(make_devices(spark, [device]), last_batch=1)
    write_batch(2, "20230730", "d", "e")
    assert (
        read_devices() == "-cdez"
        and len(list(tmp_path.glob("day=20230729/generation=*"))) == 1
    )

    monkeypatch.setattr("audiloom.streaming.tables.BATCHES_PER_GENERATION", 3)
    write_batch(3, "20230730", "f")
    table.compact(lambda df: df.filter("scode IS DISTINCT FROM 'c'"))
    assert read_devices() == "-defz"
    for folder in table.erase(make_devices(spark, list("defz")), last_batch=3):
        shutil.rmtree(folder)
    assert read_devices() == "-" and not any(
        find_files_with_device(device, tmp_path) for device in "abcdefz"
    )


def test_erasure_skips_totals_without_device_ids(spark, tmp_path):
    schema = "day string, buyers bigint"
    totals = TotalsTable(Folder(spark, str(tmp_path)), schema, ["buyers"])
    totals.write(create_local_df(spark, [("20230730", 2)], schema), 0)
    assert totals.erase(
        make_devices(spark, [LEAVER]), last_batch=0
    ) == [] and collect_unique_rows(totals.read(), "buyers") == {2}


def test_erased_id_is_removed_from_quarantine_and_excluded_on_rerun(spark, warehouse):
    inputs = make_inputs(
        spark,
        commerce_events=[event("gone"), event(None)],
        carriers=[("gone", 1, "20230730")],
    )
    counts = collect_unique_rows(quarantine_device_ids(warehouse, inputs))
    assert warehouse.read(QUARANTINE).count() == 3
    assert (
        erase_devices(warehouse, make_devices(spark, ["gone"]))
        == warehouse.superseded(QUARANTINE)
        != []
    )
    for _ in range(2):
        assert [
            row.commerce_events.deviceid for row in warehouse.read(QUARANTINE).collect()
        ] == [None]
        assert collect_unique_rows(quarantine_device_ids(warehouse, inputs)) == counts
