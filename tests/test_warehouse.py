import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, lit, raise_error, upper, when

from audiloom.cli import main
from audiloom.sources.catalog import Catalog
from audiloom.sources.commits import EMPTY_RELEASE, Commit, superseded_commits
from audiloom.sources.folders import Folder
from audiloom.sources.literals import create_local_df
from audiloom.sources.schemas import EVENTS_TABLE, MEMBERS, PROFILES
from audiloom.sources.warehouse import UnpublishedDayError, Warehouse
from tests.builders import (
    collect_row_counts,
    event,
    make_members,
    make_profiles,
    collect_unique_rows,
    table,
)

WRITE_STEPS = {
    "save": DataFrameWriter,
    "add_partitions": Catalog,
    "write_text": Folder,
    "move_to": Folder,
    "point": Catalog,
}


def make_failing_members(spark):
    """Return a members DataFrame that raises an error when its last row is evaluated."""
    scode = (
        when(col("id") < 3, "x")
        .otherwise(raise_error(lit("staged failure")))
        .alias("scode")
    )
    return spark.range(4).select(
        scode, lit("c1").alias("custom_segment"), lit("adid").alias("scode_type")
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_day_fully_overwrites_only_target_partition(spark, tmp_path, mode):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    warehouse = Warehouse(session, str(tmp_path))
    for day in ("20230730", "20230731"):
        warehouse.replace_day(
            MEMBERS, day, make_members(session, {"c1": ["a"], "c2": ["b"]})
        )
    unchanged_rows = {("20230730", "c1", "a"), ("20230730", "c2", "b")}

    warehouse.replace_day(MEMBERS, "20230731", make_members(session, {"c1": ["z"]}))
    assert collect_unique_rows(
        warehouse.read(MEMBERS), "day", "custom_segment", "scode"
    ) == unchanged_rows | {("20230731", "c1", "z")}

    warehouse.replace_day(MEMBERS, "20230731", make_members(session, {}))
    assert (
        collect_unique_rows(warehouse.read(MEMBERS), "day", "custom_segment", "scode")
        == unchanged_rows
    )
    assert warehouse.read_day(MEMBERS, "20230731").isEmpty()


def test_reopened_warehouse_preserves_special_partition_values(spark, tmp_path):
    location = str(tmp_path / "it's a folder")
    rows = {("a", "007", None), ("b", "x/y=z %41", "idfa"), ("c", "it's", "adid")}
    members = create_local_df(
        spark, rows, "scode string, custom_segment string, scode_type string"
    )
    Warehouse(spark, location).replace_day(MEMBERS, "20230731", members)
    for reopened in (
        Warehouse(spark, location),
        Warehouse(spark, location, "under_another_name"),
    ):
        assert (
            collect_unique_rows(
                reopened.read_day(MEMBERS, "20230731"), *members.columns
            )
            == rows
        )


def test_failure_before_write_preserves_published_partition(spark, warehouse):
    warehouse.replace_day(MEMBERS, "20230731", make_members(spark, {"c1": ["a"]}))
    with pytest.raises(Exception, match="staged failure"):
        warehouse.replace_day(
            MEMBERS, "20230731", make_failing_members(spark).distinct()
        )
    assert collect_unique_rows(warehouse.read_day(MEMBERS, "20230731"), "scode") == {
        "a"
    }


def test_overwrite_failure_in_final_stage_preserves_published_partition(
    spark, warehouse
):
    warehouse.replace_day(PROFILES, "20230731", make_profiles(spark, {"a": "x"}))
    with pytest.raises(Exception, match="staged failure"):
        warehouse.replace_day(
            PROFILES,
            "20230731",
            make_failing_members(spark).withColumn("segment_list", array("scode")),
        )
    sql_df = spark.sql(f"TABLE {warehouse.name(PROFILES)}")
    for stored_df in (
        warehouse.read(PROFILES),
        warehouse.read_day(PROFILES, "20230731"),
        sql_df,
    ):
        assert collect_unique_rows(stored_df, "scode") == {"a"}


def test_read_day_raises_after_failed_first_write_until_rewritten(spark, warehouse):
    with pytest.raises(Exception, match="staged failure"):
        warehouse.replace_day(
            PROFILES,
            "20230731",
            make_failing_members(spark).withColumn("segment_list", array("scode")),
        )
    for missing_ok in (False, True):
        with pytest.raises(UnpublishedDayError):
            warehouse.read_day(PROFILES, "20230731", missing_ok)

    warehouse.replace_day(PROFILES, "20230731", make_profiles(spark, {"b": "x"}))
    assert collect_unique_rows(warehouse.read_day(PROFILES, "20230731"), "scode") == {
        "b"
    }


@pytest.mark.parametrize("is_done", [False, True], ids=["before", "after"])
@pytest.mark.parametrize(("step", "owner"), WRITE_STEPS.items(), ids=WRITE_STEPS)
def test_overwrite_is_atomic_for_sql_readers_on_crash_at_any_step(
    spark, warehouse, owner, step, is_done
):
    old_members = {"gone": ["a"], "kept": ["b"]}
    new_members = {"kept": ["c"], "added": ["d"]}
    warehouse.replace_day(MEMBERS, "20230731", make_members(spark, old_members))
    original_method = getattr(owner, step)

    def simulate_crash(*args):
        if is_done:
            original_method(*args)
        raise SystemExit

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(owner, step, simulate_crash)
        # Disable cleanup, since a killed process would not run it.
        patch.setattr(Folder, "remove", lambda folder: None)
        warehouse.replace_day(MEMBERS, "20230731", make_members(spark, new_members))
    is_visible = (step, is_done) == ("point", True)
    is_committed = step == "point" or (step, is_done) == ("move_to", True)
    assert collect_unique_rows(
        spark.sql(f"SELECT scode FROM {warehouse.name(MEMBERS)}")
    ) == set("cd" if is_visible else "ab")

    restarted = Warehouse(spark, warehouse.root.path)
    assert collect_unique_rows(restarted.read_day(MEMBERS, "20230731"), "scode") == set(
        "cd" if is_committed else "ab"
    )
    restarted.replace_day(MEMBERS, "20230731", make_members(spark, new_members))
    assert collect_row_counts(
        spark.sql(f"SELECT scode FROM {warehouse.name(MEMBERS)}")
    ) == {("c",): 1, ("d",): 1}


def test_publish_moves_no_data_files_and_preserves_reader_snapshot(
    spark, warehouse, tmp_path
):
    warehouse.replace_day(PROFILES, "20230731", make_profiles(spark, {"a": "x"}))
    original_files = set(tmp_path.rglob("*.orc"))
    snapshot_df = spark.sql(f"SELECT scode FROM {warehouse.name(PROFILES)}")
    warehouse.replace_day(PROFILES, "20230731", make_profiles(spark, {"b": "x"}))
    assert original_files < set(tmp_path.rglob("*.orc")) and collect_unique_rows(
        snapshot_df
    ) == {"a"}

    (superseded_uri,) = warehouse.superseded(PROFILES)
    shutil.rmtree(urlparse(superseded_uri).path)
    with pytest.raises(UnpublishedDayError, match="deleted"):
        warehouse.undo_release(PROFILES, "20230731")
    assert collect_unique_rows(warehouse.read(PROFILES), "scode") == {"b"}


def test_read_day_prunes_other_partitions_and_releases(spark, warehouse, tmp_path):
    for day in ("20230730", "20230731"):
        warehouse.replace_day(PROFILES, day, make_profiles(spark, {"a": "x"}))
    for path in tmp_path.rglob("*.orc"):
        path.write_text("corrupted for the test")
    warehouse.replace_day(PROFILES, "20230731", make_profiles(spark, {"b": "x"}))
    assert collect_unique_rows(warehouse.read_day(PROFILES, "20230731"), "scode") == {
        "b"
    }


def test_warehouse_removes_only_its_own_superseded_directories(spark, warehouse):
    warehouse.replace_day(PROFILES, "20230731", make_profiles(spark, {"a": "x"}))
    second_writer = Warehouse(spark, warehouse.root.path)
    second_writer.replace_day(PROFILES, "20230731", make_profiles(spark, {"b": "x"}))
    previous_run_dirs = second_writer.superseded(PROFILES)
    second_writer.replace_day(PROFILES, "20230731", make_profiles(spark, {"c": "x"}))
    second_writer.remove_own_superseded(PROFILES)
    assert second_writer.superseded(PROFILES) == previous_run_dirs != []
    assert collect_unique_rows(warehouse.read(PROFILES), "scode") == {"c"}


def test_stale_writer_cannot_commit(spark, tmp_path):
    table_dir = Folder(spark, str(tmp_path))
    first_commit = Commit().followed_by(
        table_dir, releases={"20230731": [EMPTY_RELEASE]}
    )
    with pytest.raises(OSError):
        Commit().followed_by(table_dir)
    assert Commit().newest(table_dir) == first_commit

    second_commit = first_commit.followed_by(table_dir)
    Path(*superseded_commits(table_dir)).unlink()
    with pytest.raises(OSError):
        Commit().followed_by(table_dir)
    assert Commit().newest(table_dir) == first_commit.newest(table_dir) == second_commit


def test_deleting_superseded_files_preserves_data_for_existing_and_new_readers(
    spark, warehouse, tmp_path, capsys
):
    warehouse.replace_day(PROFILES, "20230730", make_profiles(spark, {"a": ["1"]}))
    writer = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_writer")
    for device in "bc":
        writer.replace_day(PROFILES, "20230731", make_profiles(spark, {device: ["1"]}))
    assert (
        main(
            [
                "superseded",
                "--inputs",
                str(tmp_path),
                "--warehouse",
                warehouse.root.path,
            ]
        )
        == 0
    )
    superseded_dir, *commit_files = (
        Path(urlparse(line).path) for line in capsys.readouterr().out.splitlines()
    )
    assert len(commit_files) == 2
    shutil.rmtree(superseded_dir)
    for commit_file in commit_files:
        commit_file.unlink()

    for reader in (
        warehouse,
        Warehouse(spark, warehouse.root.path, f"{warehouse.database}_reader"),
    ):
        assert collect_unique_rows(reader.read(PROFILES), "scode") == {"a", "c"}
    warehouse.replace_day(PROFILES, "20230730", make_profiles(spark, {"d": ["1"]}))
    assert collect_unique_rows(writer.read(PROFILES), "scode") == {"c", "d"}


@pytest.mark.parametrize("appending", [False, True])
def test_task_output_from_killed_write_is_never_published(spark, warehouse, appending):
    task_output = "_temporary/0/task_202307310000_0001_m_000000/day=20230731/custom_segment=c1/scode_type=adid"
    members = make_members(spark, {"c1": ["a"]})
    members.select("scode").write.orc(f"{warehouse.create(MEMBERS).path}/{task_output}")
    assert warehouse.read(MEMBERS).isEmpty()
    if appending:
        warehouse.append(MEMBERS, members.withColumn("day", lit("20230731")))
    else:
        warehouse.replace_day(MEMBERS, "20230731", members)
    assert collect_row_counts(warehouse.read(MEMBERS), "scode") == {("a",): 1}


def test_missing_partition_raises_unless_missing_ok(warehouse):
    assert warehouse.read_day(MEMBERS, "20230731", missing_ok=True).isEmpty()
    with pytest.raises(UnpublishedDayError):
        warehouse.read_day(MEMBERS, "20230731")


def test_reset_empties_table_without_deleting_files(spark, warehouse, tmp_path):
    warehouse.reset(MEMBERS)
    warehouse.replace_day(MEMBERS, "20230731", make_members(spark, {"c1": ["a"]}))
    files = list(tmp_path.rglob("*.orc"))
    warehouse.reset(MEMBERS)
    assert warehouse.read(MEMBERS).isEmpty()
    assert Warehouse(spark, str(tmp_path / "warehouse")).read(MEMBERS).isEmpty()
    assert files and all(path.exists() for path in files)


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace_day(MEMBERS, "20230731", make_members(spark, {"c1": ["a"]}))
    with pytest.raises(Exception, match="staged failure"):
        warehouse.replace(
            MEMBERS, make_failing_members(spark).withColumn("day", lit("20230731"))
        )
    warehouse.replace(
        MEMBERS, warehouse.read(MEMBERS).withColumn("scode", upper("scode"))
    )
    assert collect_unique_rows(warehouse.read(MEMBERS), "scode") == {"A"}


def test_rejects_table_owned_by_another_warehouse(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "contested").create(MEMBERS)
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "two"), "contested").reset(MEMBERS)


def test_replace_days_overwrites_redelivered_partitions_and_preserves_values(
    spark, warehouse
):
    retained_events = [
        event(None, None, "", "1500-03-01 02:30:00.000001", "20230729", " ")
    ] * 2
    replacement_events = [event("a", time="2023-03-26 02:30:00"), event("", price=None)]
    warehouse.replace_days(
        EVENTS_TABLE,
        table(spark, "commerce_events", [*retained_events, event("superseded")]),
    )
    warehouse.replace_days(
        EVENTS_TABLE, table(spark, "commerce_events", replacement_events)
    )
    warehouse.register_partitions(EVENTS_TABLE)
    assert collect_row_counts(warehouse.read(EVENTS_TABLE)) == collect_row_counts(
        table(spark, "commerce_events", retained_events + replacement_events)
    )
    assert collect_row_counts(
        warehouse.read_day(EVENTS_TABLE, "20230730")
    ) == collect_row_counts(table(spark, "commerce_events", replacement_events))
