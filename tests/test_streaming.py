"""Streaming tests that restart each job after every input batch and force one batch to be reprocessed."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from audiloom.sources.folders import Folder
from audiloom.sources.literals import create_local_df
from audiloom.sources.schemas import EVENTS_TABLE
from audiloom.streaming.job import read_input_stream
from audiloom.streaming.purchases import (
    AudienceConversions,
    PriceBandMembers,
    PurchaseBursts,
    RepeatBuyers,
)
from audiloom.streaming.replay import replay
from audiloom.streaming.signals import ActivityProfiles, LatestLocations, RuleMembers
from audiloom.streaming.tables import BATCHES_PER_GENERATION, AppendTable, TotalsTable
from tests.builders import (
    adid,
    make_code_rule,
    make_dictionary,
    entry,
    event,
    make_members,
    make_profiles,
    collect_unique_rows,
    table,
)

ONE, TWO = adid(1), adid(2)
PURCHASE_JOBS = [PriceBandMembers, RepeatBuyers, PurchaseBursts, AudienceConversions]


@pytest.fixture
def consume(spark, tmp_path):
    def run_job(job_type, batches, *job_args):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                table(spark, job_type.source, rows).toArrow(),
                input_dir / f"{batch_index}.parquet",
            )
            job = job_type(spark, str(job_dir), *job_args)
            job.start(
                read_input_stream(spark, job.source, str(input_dir))
            ).awaitTermination()
            if batch_index == 1:
                # Simulate a crash after the batch output is written but before the checkpoint commit.
                for commit_file in (job_dir / "checkpoint" / "commits").glob("*1*"):
                    commit_file.unlink()
        rows = collect_unique_rows(job.result())
        assert job.result().count() == len(rows)
        return rows

    return run_job


@pytest.fixture
def dictionary(spark):
    return make_dictionary(
        spark, *(entry(f"304{key}", str(key), "category") for key in (1, 2, 3))
    )


def test_price_band_members_are_deduplicated_per_day(consume):
    large_purchase = event(ONE, price="2e7")
    batches = [
        [large_purchase, large_purchase, event(TWO)],
        [large_purchase, event("x", price="3e7")],
        [event(ONE, price="2e7", day="20200101")],
    ]
    expected = {
        ("20230730", ONE, "adid"),
        ("20230730", "x", None),
        ("20200101", ONE, "adid"),
    }
    assert consume(PriceBandMembers, batches) == expected


def test_daily_purchase_counts_accumulate_across_batches(consume):
    late_event = event(TWO, day="20200101")
    batches = [
        [event(ONE), late_event, late_event],
        [event(ONE), event(ONE), event(TWO)],
        [event(ONE, "view")],
        [event(ONE), late_event],
    ]
    assert consume(RepeatBuyers, batches) == {
        ("20230730", ONE, 4),
        ("20200101", TWO, 3),
    }


def test_late_purchase_merges_bursts_across_midnight(consume):
    def make_purchases(device, *times):
        return [event(device, time=time and f"2023-07-{time}") for time in times]

    batches = [
        make_purchases(ONE, "29 23:35", "30 00:35")
        + make_purchases(TWO, "30 10:00", "30 10:00", None),
        make_purchases(ONE, "30 01:05:00.000001") + make_purchases(TWO, "30 10:00"),
        make_purchases(ONE, "30 00:05"),
    ]
    assert consume(PurchaseBursts, batches) == {
        (ONE, datetime(2023, 7, 29, 23, 35), datetime(2023, 7, 30, 0, 35), 3),
        (TWO, datetime(2023, 7, 30, 10), datetime(2023, 7, 30, 10), 3),
    }


def test_conversions_deduplicate_events_and_count_distinct_buyers(spark, consume):
    def make_purchase(device, time, price=None, day="20230731"):
        return event(device, price=price, time=f"2023-07-31 {time}", day=day)

    batches = [
        [
            make_purchase(ONE, "10:05"),
            make_purchase(ONE, "10:05"),
            make_purchase(TWO, "10:06", day="20230730"),
            make_purchase("stranger", "10:00"),
        ],
        [
            make_purchase(ONE, "10:05"),
            make_purchase(ONE, "10:05", day="20230801"),
            make_purchase(TWO, "11:00"),
        ],
        [make_purchase(ONE, "10:05", price="5"), make_purchase(TWO, "10:59")],
    ]
    members = make_members(spark, {"both": [ONE, TWO], "first": [ONE]})
    hour_10 = datetime(2023, 7, 31, 10)
    hour_11 = datetime(2023, 7, 31, 11)
    expected = {
        ("both", hour_10, 4, 2),
        ("both", hour_11, 1, 1),
        ("first", hour_10, 3, 1),
    }
    assert consume(AudienceConversions, batches, members, "20230731") == expected


def test_late_activity_is_merged_into_daily_profile(consume, dictionary):
    batches = [
        [
            (ONE, {2: 1}, None, "20230730"),
            (TWO, {99: 1}, None, "20230730"),
            ("untyped", {1: 1}, None, "20230730"),
        ],
        [(ONE, None, {3: 0}, "20230731")],
        [(ONE, {1: 1, 2: 1}, {}, "20230730")],
    ]
    expected = {
        ("20230730", ONE, ("3041", "3042"), "adid"),
        ("20230731", ONE, ("3043",), "adid"),
    }
    assert consume(ActivityProfiles, batches, dictionary) == expected


def test_and_rule_matches_across_batches_but_not_across_days(
    spark, consume, dictionary
):
    rules = [
        make_code_rule("pair", ["3041", "3042"], "and"),
        make_code_rule("mixed", ["3041", "s"], "and"),
        make_code_rule("standing", ["s"]),
    ]
    batches = [
        [(ONE, {1: 1}, None, "20230730"), (TWO, {1: 1}, None, "20230730")],
        [(ONE, {2: 1}, None, "20230730"), (TWO, {2: 1}, None, "20230731")],
        [(ONE, {3: 1}, None, "20230730"), (TWO, None, None, "20230729")],
    ]
    static_profiles = make_profiles(spark, {TWO: "s", adid(3): "s"})
    assert consume(
        RuleMembers,
        batches,
        dictionary,
        static_profiles,
        table(spark, "segment_rules", rules),
    ) == {
        ("20230730", ONE, "pair"),
        ("20230730", TWO, "mixed"),
        *((day, TWO, "standing") for day in ("20230729", "20230730", "20230731")),
    }


def test_memberships_are_unique_despite_nulls_and_duplicates(
    spark, consume, dictionary
):
    or_rule = make_code_rule("either", ["3041", "3042", None, "s"])
    rules = [
        or_rule,
        or_rule,
        make_code_rule("either", ["3041", "3043"], "and"),
        make_code_rule("mixed", ["3042", "t"], "and"),
    ]
    rules += [make_code_rule(None, ["3041"]), make_code_rule("no codes", None, "and")]
    duplicate_row = (ONE, {1: 1}, {1: None}, "20230730")
    batches = [
        [
            duplicate_row,
            duplicate_row,
            (None, {1: 1}, None, "20230730"),
            (TWO, None, {}, "20230730"),
        ],
        [duplicate_row],
        [
            (ONE, {2: 1, 3: 1}, None, "20230730"),
            (TWO, {2: 1}, None, "20230730"),
            (adid(3), None, None, "20230730"),
        ],
    ]
    profile_rows = [(TWO, ["s"]), (TWO, ["s", "t", None]), (TWO, None), (None, ["s"])]
    static_profiles = create_local_df(
        spark, profile_rows, "scode string, segment_list array<string>"
    )
    assert consume(
        RuleMembers,
        batches,
        dictionary,
        static_profiles,
        table(spark, "segment_rules", rules),
    ) == {
        ("20230730", ONE, "either"),
        ("20230730", ONE, None),
        ("20230730", TWO, "either"),
        ("20230730", TWO, "mixed"),
    }


def test_newer_snapshot_permanently_supersedes_older_snapshots(consume):
    batches = [
        [("retired", "1", "1", "20230715"), ("future", "1", "1", "20230802")],
        [(ONE, "5", "0", "20230729"), (None, "5", "5", "20230729")],
        [("late", "1", "1", "20230715"), (ONE, "5", "", "20230729")],
    ]
    assert consume(LatestLocations, batches, "20230801") == {
        (ONE, "h5", "20230729"),
        (ONE, "w", "20230729"),
    }


def test_snapshot_with_only_null_ids_supersedes_previous_snapshot(consume):
    batches = [
        [(ONE, "1", "1", "20230715")],
        [(None, None, None, "20230729")],
        [(TWO, "1", "1", "20230715")],
    ]
    assert consume(LatestLocations, batches) == set()


def test_compaction_bounds_files_read_and_retained(spark, tmp_path):
    schema = "day string, key int, total bigint"
    totals_table = TotalsTable(Folder(spark, str(tmp_path)), schema, ["total"])
    for batch_id in sorted(
        [*range(30), BATCHES_PER_GENERATION - 1, BATCHES_PER_GENERATION]
    ):
        totals_table.write(
            create_local_df(spark, [("20230730", batch_id % 3, 1)], schema), batch_id
        )
        totals_table.compact()
        assert len(totals_table.history().inputFiles()) <= BATCHES_PER_GENERATION
    assert collect_unique_rows(totals_table.read(), "key", "total") == {
        (0, 10),
        (1, 10),
        (2, 10),
    }
    assert len(list(tmp_path.glob("day=*/generation=*"))) == 3
    assert len(list(tmp_path.rglob("*.parquet"))) <= 2 * BATCHES_PER_GENERATION


def test_interrupted_compaction_is_ignored_and_retried(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("audiloom.streaming.tables.BATCHES_PER_GENERATION", 2)
    schema = "day string, key int"
    partial_output_dir = tmp_path / "day=20230730/generation=2/batch=1"
    append_table = AppendTable(Folder(spark, str(tmp_path)), schema)
    for batch_id in range(3):
        append_table.write(
            create_local_df(spark, [("20230730", batch_id or None)], schema), batch_id
        )
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-0.parquet").write_text("made up for the test")
    for expected_file_count in (3, 2):
        assert (
            collect_unique_rows(append_table.read(), "key") == {None, 1, 2}
            and len(append_table.read().inputFiles()) == expected_file_count
        )
        append_table.compact()


@pytest.mark.parametrize("job_type", [PriceBandMembers, RepeatBuyers, PurchaseBursts])
def test_batch_accesses_only_its_state_keys_and_reads_no_output_files(
    spark, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")

    def run_batch(device_numbers):
        events = [
            event(adid(number), price="2e7", time="2023-07-30 10:00")
            for number in device_numbers
        ]
        table(spark, job.source, events).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        query = job.start(read_input_stream(spark, job.source, input_dir))
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    run_batch(range(1, 1001))
    for path in (tmp_path / "job").rglob("*.parquet"):
        path.write_text("corrupted for the test")
    state_metrics = run_batch([1, 1, 2000])
    assert (state_metrics["numRowsTotal"], state_metrics["numRowsUpdated"]) == (1001, 2)
    assert state_metrics["customMetrics"]["rocksdbGetCount"] < 20


@pytest.fixture
def narrow(spark):
    """Return a session with two state partitions and a time zone with a large UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def feed_input_stream(job, input_dir, rows):
    table(job.spark, job.source, rows).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )
    return read_input_stream(job.spark, job.source, str(input_dir))


def test_late_rows_for_closed_day_are_dropped_and_logged(narrow, tmp_path, caplog):
    job = RepeatBuyers(narrow, str(tmp_path / "job"), min_count=1)
    days = ["20230728", "20230729", "20230730"]
    job.run(
        feed_input_stream(
            job, tmp_path / "inbox", [event(ONE, day=day) for day in [*days, "no date"]]
        ),
        open_days=2,
    )
    assert "closed days" not in caplog.text
    job.run(
        feed_input_stream(
            job, tmp_path / "inbox", [event(ONE, day=day) for day in days]
        ),
        open_days=2,
    )
    assert collect_unique_rows(job.result()) == {
        ("20230728", ONE, 1),
        ("20230729", ONE, 2),
        ("20230730", ONE, 2),
    }
    assert "closed days" in caplog.text
    with pytest.raises(ValueError):
        job.start(feed_input_stream(job, tmp_path / "inbox", []), open_days=0)


def test_clock_skew_does_not_close_days_for_other_devices(narrow, tmp_path):
    job = PurchaseBursts(narrow, str(tmp_path / "job"), min_count=1)
    future_events = [
        event(TWO, time="2099-01-01 00:00"),
        event(TWO, time="2023-07-31 00:00"),
    ]
    for batch in (
        [event(ONE, time="2023-07-30 10:00"), *future_events],
        [event(ONE, time="2023-07-30 10:01")],
    ):
        job.run(feed_input_stream(job, tmp_path / "inbox", batch), open_days=1)
    assert collect_unique_rows(job.result(), "scode", "purchases") == {
        (ONE, 2),
        (TWO, 1),
    }


@pytest.mark.parametrize(
    "job_type", [*PURCHASE_JOBS, ActivityProfiles, RuleMembers, LatestLocations]
)
def test_state_is_retained_only_for_open_days(narrow, tmp_path, job_type):
    days = range(10, 30)
    rows_by_source = {
        "commerce_events": [
            event(ONE, price="2e7", time=f"2023-07-{day} 10:00", day=f"202307{day}")
            for day in days
        ]
        * 3,
        "activity": [(ONE, {1: 1}, None, f"202307{day}") for day in days],
        "locations": [(ONE, "5", "0", f"202307{day}") for day in days],
    }
    dictionary = make_dictionary(narrow, entry("3041", "1", "category"))
    args_by_job_type = {
        AudienceConversions: (make_members(narrow, {"c": [ONE]}), "20230701"),
        ActivityProfiles: (dictionary,),
        RuleMembers: (
            dictionary,
            make_profiles(narrow, {}),
            table(narrow, "segment_rules", [make_code_rule("c", ["3041"])]),
        ),
    }
    job = job_type(narrow, str(tmp_path / "job"), *args_by_job_type.get(job_type, ()))
    query = job.start(
        feed_input_stream(job, tmp_path / "inbox", rows_by_source[job.source]),
        open_days=2,
    )
    query.awaitTermination()
    initial_counts, final_counts = (
        [
            state["numRowsTotal"]
            for state in query.recentProgress[index]["stateOperators"]
        ]
        for index in (0, -1)
    )
    retained_days = 4 if job_type in (PurchaseBursts, AudienceConversions) else 2
    assert all(final_counts) and final_counts == [
        count // len(days) * retained_days for count in initial_counts
    ]
    assert job.table.days() == [f"202307{day}" for day in days]
    assert job.result().count() == (1 if job_type is LatestLocations else len(days))


def test_event_store_can_be_replayed(spark, warehouse, tmp_path):
    warehouse.replace_days(
        EVENTS_TABLE, table(spark, "commerce_events", [event(ONE)] * 4)
    )
    job = RepeatBuyers(spark, str(tmp_path / "job"))
    assert collect_unique_rows(
        replay(job, warehouse.read(EVENTS_TABLE), deliveries=2)
    ) == {("20230730", ONE, 4)}
