import pytest

from audiloom.cli import main
from audiloom.plans.daily import DailyJob
from audiloom.plans.erasure import erase_devices
from audiloom.plans.release import (
    AuditFailedError,
    audit_and_publish_profiles,
    visible_profile_days,
)
from audiloom.sources.schemas import PROFILES
from audiloom.sources.warehouse import Warehouse
from tests.builders import (
    adid,
    make_devices,
    make_inputs,
    make_profiles,
    collect_unique_rows,
)


def stage_day(warehouse, day, device_count):
    """Stage a day of `device_count` profiles with two codes each, and publish it if the audit passes."""
    return audit_and_publish_profiles(
        warehouse,
        day,
        make_profiles(
            warehouse.spark, {adid(n + 1): "ab" for n in range(device_count)}
        ),
    )


def test_audit_holds_low_volume_day_with_reason_and_passes_at_exactly_half(
    spark, warehouse
):
    assert stage_day(warehouse, "20230801", 4) is None
    reason = stage_day(warehouse, "20230803", 1)
    assert reason == "2 holdings are less than 50% of the 8 of 20230801"
    assert collect_unique_rows(visible_profile_days(warehouse)) == {("20230801", 4, 8)}

    reopened = Warehouse(spark, warehouse.root.path, "for_inspection")
    ((held_version, stored_reason),) = reopened.held_offers(PROFILES).items()
    assert stored_reason == reason and collect_unique_rows(
        reopened.read_offer(held_version), "scode", "day"
    ) == {(adid(1), "20230803")}
    assert reopened.superseded(PROFILES) == []

    assert stage_day(warehouse, "20230803", 2) is None
    assert collect_unique_rows(visible_profile_days(warehouse)) == {
        ("20230801", 4, 8),
        ("20230803", 2, 4),
    }


def test_audit_baseline_is_latest_prior_non_empty_day(spark, warehouse):
    stage_day(warehouse, "20230802", 10)
    warehouse.replace_day(PROFILES, "20230803", make_profiles(spark, {}))
    assert stage_day(warehouse, "20230801", 1) is None
    assert "20230802" in stage_day(warehouse, "20230804", 0)
    assert stage_day(warehouse, "20230802", 1) is None


def test_rollback_reverts_one_release_at_a_time_and_preserves_other_days(warehouse):
    for day, device_count in [("20230731", 2), ("20230801", 3), ("20230801", 4)]:
        stage_day(warehouse, day, device_count)
    for rolled_back, remaining in [
        (True, {("20230801", 3, 6)}),
        (True, set()),
        (False, set()),
    ]:
        assert warehouse.undo_release(PROFILES, "20230801") == rolled_back
        assert (
            collect_unique_rows(visible_profile_days(warehouse))
            == {("20230731", 2, 4)} | remaining
        )
    assert warehouse.read_day(PROFILES, "20230801", missing_ok=True).isEmpty()


def test_erased_devices_cannot_be_restored_by_rollback_or_held_version(
    spark, warehouse
):
    for day, device_count in [("20230801", 5), ("20230801", 4), ("20230802", 1)]:
        stage_day(warehouse, day, device_count)
    erase_devices(warehouse, make_devices(spark, [adid(1), adid(5)]))
    warehouse.undo_release(PROFILES, "20230801")
    assert warehouse.read(PROFILES).isEmpty() and warehouse.held_offers(PROFILES) == {}
    assert collect_unique_rows(
        spark.table(warehouse.storage_name(PROFILES)), "scode"
    ) == {adid(2), adid(3), adid(4)}


def test_audited_run_fails_on_low_volume_day_and_cli_can_release_and_roll_back(
    spark, warehouse, tmp_path, capsys
):
    persona = [(adid(n), [10], [], "20230731") for n in range(1, 6)] + [
        (adid(1), [10], [], "20230801")
    ]
    job = DailyJob(
        make_inputs(spark, targets=[(10, "IC_a", "A", "IC")], persona=persona),
        warehouse,
        audited=True,
    )
    job.run("20230731")
    with pytest.raises(AuditFailedError):
        job.run("20230801")

    path_args = ["--inputs", str(tmp_path), "--warehouse", warehouse.root.path]
    assert main(["held", *path_args]) == 0 and capsys.readouterr().out.startswith(
        "20230801"
    )
    for command, expected_days in [
        ("release-held", ["20230731", "20230801"]),
        ("undo-release", ["20230731"]),
    ]:
        assert main([command, *path_args, "--date", "20230801"]) == 0
        assert warehouse.published_days(PROFILES) == expected_days
    assert main(["release-held", *path_args, "--date", "20230801"]) == 1
