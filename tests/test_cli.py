import shutil

import pytest

from audiloom.cli import main
from audiloom.plans.authoring import BIG_SPENDERS_RULE
from audiloom.plans.estimates import estimate_segment_reach
from audiloom.plans.live import JOB_NAMES, create_stream_job
from audiloom.sources import schemas
from audiloom.sources.inputs import Inputs
from audiloom.sources.warehouse import Warehouse
from tests.builders import collect_unique_rows


@pytest.fixture
def places(spark, data_root, tmp_path):
    return [
        "--inputs",
        str(data_root / "sf0.001"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]


def test_daily_workflow_end_to_end(spark, data_root, places, tmp_path):
    (tmp_path / "arrivals").mkdir()
    shutil.copy(data_root / "sf0.001" / "activity.parquet", tmp_path / "arrivals")
    (tmp_path / "rule.sql").write_text(BIG_SPENDERS_RULE)
    (tmp_path / "brands.csv").write_text(
        f",{','.join(schemas.ENTRY_COLUMNS)}\n0,1,b1,Only Brand,category,,yes\n"
    )
    dated_args = [*places, "--date", "20230801"]
    for command in (
        ["load-events", *places],
        ["quarantine", *places],
        ["add-query-audience", "spenders", str(tmp_path / "rule.sql"), *dated_args],
        [
            "run",
            "--stored-events",
            "--brand-file",
            str(tmp_path / "brands.csv"),
            *dated_args,
        ],
        ["add-keyword-audience", "fans", "Only Brand", *dated_args],
        ["deliver", *dated_args],
        ["sketch", *dated_args],
        [
            "stream",
            "rule_members",
            "--arrivals",
            str(tmp_path / "arrivals"),
            *dated_args,
        ],
    ):
        assert main(command) == 0

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_unique_rows(
        warehouse.read(schemas.SEGMENT_RULES), "custom_segment", "segment_list"
    ) == {("fans", ("b1",))}
    assert (
        not warehouse.read(schemas.AUDIENCE_CHANGES)
        .filter("custom_segment = 'spenders'")
        .isEmpty()
    )
    assert (
        warehouse.read(schemas.CURRENT_PROFILES).count()
        == warehouse.read(schemas.PROFILES).count()
        > 0
    )
    assert not estimate_segment_reach(warehouse, "20230731").isEmpty()
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    jobs_with_output = [
        name
        for name in JOB_NAMES
        if not create_stream_job(name, inputs, warehouse, "20230801").result().isEmpty()
    ]
    assert jobs_with_output == ["rule_members"]


def test_step_with_unpublished_dependency_fails_and_logs_error(places, caplog):
    assert main(["run", "--step", "profiles", "--date", "20230801", *places]) == 1
    assert "not published" in caplog.text


def test_backfill_with_reversed_date_range_fails_and_logs_error(places, caplog):
    assert main(["backfill", "--first", "20230801", "--last", "20230726", *places]) == 1
    assert "is after the last day" in caplog.text


def test_invalid_date_format_exits_with_usage_error(places, capsys):
    with pytest.raises(SystemExit):
        main(["run", "--date", "2023-08-01", *places])
    assert "yyyyMMdd" in capsys.readouterr().err


def test_query_command_accepts_date_and_writes_output(spark, places, tmp_path):
    assert (
        main(
            [
                "query",
                "snapshot_readiness",
                *places[:2],
                "--date",
                "20230701",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    selected_snapshots = spark.read.parquet(f"{tmp_path}/out").filter("chosen")
    assert collect_unique_rows(selected_snapshots, "source", "day") == {
        ("locations", "20230701")
    }
