from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from audiloom.operators.rules import RuleMatcher
from audiloom.operators.snapshots import snapshot_days
from audiloom.operators.stored_queries import run_query_rules
from audiloom.plans import authoring, delivery, intake
from audiloom.plans.daily import DailyJob
from audiloom.plans.repair import exclude_late_days, backfill_late_input
from audiloom.sources import schemas
from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize
from audiloom.sources.warehouse import UnpublishedDayError
from tests.builders import (
    adid,
    collect_row_counts,
    make_code_rule,
    make_dictionary,
    entry,
    event,
    make_inputs,
    collect_segment_lists,
    make_members,
    make_profiles,
    make_query_rule,
    collect_unique_rows,
    table,
)

BUYERS_QUERY = "SELECT deviceid AS scode\nFROM commerce_events WHERE day = '{day}' -- it's \"quoted\""
READER, BUYER = adid(1), adid(2)


@pytest.fixture
def job(spark, warehouse):
    inputs = make_inputs(
        spark,
        targets=[(10, "IC_books", "Books", "IC")],
        persona=[(READER, [10], [], "20230701")],
        commerce_events=[event(BUYER, day="20230726")],
        segment_rules=[
            make_code_rule("readers", ["10"]),
            make_code_rule("earlier buyers", ["buyers"]),
        ],
        query_rules=[
            make_query_rule("buyers", BUYERS_QUERY),
            make_query_rule("broken", "SELEKT"),
        ],
    )
    return DailyJob(inputs, warehouse)


def test_audience_profile_feedback_loop_has_two_day_lag(spark, job):
    job.warehouse.replace_day(
        schemas.PROFILES, "20230726", make_profiles(spark, {adid(9): ["10"]})
    )
    rejected = job.backfill("20230728", "20230730", reset=True)
    assert collect_unique_rows(
        job.warehouse.read(schemas.MEMBERS), "day", "scode", "custom_segment"
    ) == {
        ("20230727", BUYER, "buyers"),
        ("20230729", BUYER, "earlier buyers"),
        ("20230729", READER, "readers"),
    }
    assert collect_unique_rows(
        job.warehouse.read(schemas.PROFILES), "day", "scode", "segment_list"
    ) == {
        ("20230728", READER, ("10",)),
        ("20230728", BUYER, ("buyers",)),
        ("20230729", READER, ("10",)),
        ("20230730", READER, ("10", "readers")),
        ("20230730", BUYER, ("earlier buyers",)),
    }
    assert [[rule.custom_segment for rule in rules] for rules in rejected.values()] == [
        ["broken"]
    ] * 3


def test_backfill_reads_taxonomies_once_and_writes_same_dictionary_each_day(
    spark, warehouse
):
    brand = (1, "7", "407", "Brand", "brand", "", "yes")
    brands = materialize(
        table(spark, "brands", [brand, brand, (2, *[None] * 6)]), "brands"
    )
    job = DailyJob(make_inputs(spark).replacing(brands=brands), warehouse)
    warehouse.replace_day(
        schemas.DICTIONARY, "20230728", make_dictionary(spark, entry("stale"))
    )
    with patch.object(
        warehouse, "replace_day", wraps=warehouse.replace_day
    ) as write_spy:
        job.backfill("20230728", "20230729")
    written_dfs = [
        call.args[2]
        for call in write_spy.call_args_list
        if call.args[0] == schemas.DICTIONARY
    ]
    assert [set(brands.inputFiles()) <= set(df.inputFiles()) for df in written_dfs] == [
        True,
        False,
    ]

    job.publish_dictionary("20230730")
    daily_dfs = (
        warehouse.read_day(schemas.DICTIONARY, day)
        for day in ("20230728", "20230729", "20230730")
    )
    first, copied, rebuilt = (collect_row_counts(df.drop("day")) for df in daily_dfs)
    assert first == copied == rebuilt


def test_backfill_lists_snapshots_once_and_reads_as_of_each_date(spark, warehouse):
    old_snapshot = [(READER, [10], [], "20230101")] * 2 + [
        (None, [10], [], "20230101"),
        (BUYER, None, [10], "20230101"),
    ]
    inputs = make_inputs(
        spark,
        targets=[(10, "IC_books", "Books", "IC")],
        persona=[
            *old_snapshot,
            (BUYER, [10, None], [], "20230729"),
            (adid(3), [10], [], "20230730"),
        ],
        predictions=[(adid(4), [10], "20230729"), (adid(5), [], "20230729")],
    )
    with patch(
        "audiloom.operators.signals.snapshot_days", wraps=snapshot_days
    ) as lookup_spy:
        DailyJob(inputs, warehouse).backfill("20230728", "20230729")
    assert lookup_spy.call_count == 1
    assert collect_unique_rows(
        warehouse.read(schemas.PROFILES), "day", "scode", "segment_list"
    ) == {
        ("20230728", READER, ("10",)),
        ("20230729", BUYER, ("10",)),
        ("20230729", adid(4), ("10",)),
    }


def test_rule_runtime_error_does_not_fail_job(spark, job):
    rules = [
        make_query_rule("buyers", BUYERS_QUERY),
        make_query_rule("bad", f"{BUYERS_QUERY}\nAND xpath_string(price, 'a') = 'x'"),
    ]
    job = replace(
        job, inputs=job.inputs.replacing(query_rules=table(spark, "query_rules", rules))
    )
    assert [rule.custom_segment for rule in job.run("20230728")] == ["bad"]
    assert collect_segment_lists(job.warehouse.read(schemas.PROFILES)) == {
        READER: ["10"],
        BUYER: ["buyers"],
    }


def test_late_backfill_propagates_downstream_and_rewrites_only_affected_days(job):
    late_days = {"commerce_events": ["20230726"]}
    replace(job, inputs=exclude_late_days(job.inputs, late_days)).backfill(
        "20230728", "20230730"
    )
    assert collect_unique_rows(backfill_late_input(job, late_days)) == {
        ("members", "20230727", BUYER, "buyers", "add"),
        ("profiles", "20230728", BUYER, "buyers", "add"),
        ("members", "20230729", BUYER, "earlier buyers", "add"),
        ("profiles", "20230730", BUYER, "earlier buyers", "add"),
    }
    tables = (schemas.DICTIONARY, schemas.MEMBERS, schemas.PROFILES)
    assert [len(job.warehouse.superseded(output_table)) for output_table in tables] == [
        0,
        2,
        2,
    ]


def test_late_backfill_lists_snapshots_once_per_table(spark, warehouse):
    inputs = make_inputs(
        spark,
        targets=[(10, "IC_books", "Books", "IC")],
        persona=[(READER, [10], [], "20230728")] * 2
        + [(None, [10], [], "20230728"), (BUYER, None, [], "20230728")],
        predictions=[(adid(3), [10], "20230101"), (adid(4), [10, None], "20230729")],
    )
    job = DailyJob(inputs, warehouse)
    late_days = {"persona": ["20230728"]}
    assert backfill_late_input(job, late_days).isEmpty()
    replace(job, inputs=exclude_late_days(inputs, late_days)).backfill(
        "20230728", "20230729"
    )
    with patch(
        "audiloom.operators.signals.snapshot_days", wraps=snapshot_days
    ) as lookup_spy:
        corrections = backfill_late_input(job, late_days)
    assert sorted(
        name for call in lookup_spy.call_args_list for name in call.args[0]
    ) == sorted(schemas.SNAPSHOT_TABLES)
    assert collect_unique_rows(corrections) == {
        ("profiles", day, READER, "10", "add") for day in ("20230728", "20230729")
    }


def test_late_backfill_materializes_only_corrections_and_they_survive_history_cleanup(
    job, monkeypatch
):
    late_days = {"commerce_events": ["20230726"]}
    materialized_dfs = []

    def materialize_and_record(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr("audiloom.plans.repair.materialize", materialize_and_record)
    replace(job, inputs=exclude_late_days(job.inputs, late_days)).run("20230728")
    corrections = backfill_late_input(job, late_days)
    for output_table in (schemas.MEMBERS, schemas.PROFILES):
        job.warehouse.forget_history(output_table)
        job.warehouse.remove_own_superseded(output_table)
    assert collect_unique_rows(corrections, "output", "scode", "action") == {
        ("members", BUYER, "add"),
        ("profiles", BUYER, "add"),
    }
    assert [df.count() for df in materialized_dfs] == [2]


def test_late_backfill_counts_null_and_duplicate_segments_in_replaced_partition(
    spark, job
):
    job.publish_dictionary("20230728")
    job.publish_memberships("20230728")
    segment_lists = [
        (READER, ["10", "x", "x"]),
        (READER, ["10"]),
        (BUYER, [None]),
        (None, ["y"]),
        ("a", None),
        ("b", []),
    ]
    profiles = create_local_df(
        spark,
        [(*row, "20230728", "adid") for row in segment_lists],
        schemas.PROFILES.schema,
    )
    job.warehouse.replace_day(schemas.PROFILES, "20230728", profiles)
    assert collect_unique_rows(
        backfill_late_input(job, {"persona": ["20230701"]}),
        "scode",
        "segment",
        "action",
    ) == {
        (READER, "10", "remove"),
        (READER, "x", "remove"),
        (BUYER, None, "remove"),
        (BUYER, "buyers", "add"),
        (None, "y", "remove"),
    }


def test_late_backfill_compares_stored_queries_only_if_one_references_late_table(
    spark, job
):
    rules = [make_query_rule("buyers", BUYERS_QUERY)] * 2 + [
        make_query_rule("no text", None),
        make_query_rule(None, "FROM persona"),
    ]
    job = replace(
        job, inputs=job.inputs.replacing(query_rules=table(spark, "query_rules", rules))
    )
    late_days = {"persona": ["20230701"]}
    initial_job = replace(job, inputs=exclude_late_days(job.inputs, late_days))
    initial_job.publish_memberships("20230728")
    with patch(
        "audiloom.plans.repair.run_query_rules", wraps=run_query_rules
    ) as query_spy:
        assert backfill_late_input(job, late_days).isEmpty()
    assert not query_spy.called

    authoring.register_query_audience(
        job.warehouse, job.inputs, "known", "SELECT scode FROM Persona", "20230729"
    )
    initial_job.publish_memberships("20230729")
    assert collect_unique_rows(backfill_late_input(job, late_days)) == {
        ("members", "20230728", READER, "known", "add")
    }


def test_rerun_recovers_from_partial_write_and_is_idempotent(spark, job):
    tables = (schemas.DICTIONARY, schemas.MEMBERS, schemas.PROFILES)
    job.publish_dictionary("20230728")
    partial_df = make_members(spark, {"buyers": [BUYER], "stale": [READER]}).withColumn(
        "day", lit("20230727")
    )
    job.warehouse.append(schemas.MEMBERS, partial_df)
    with pytest.raises(UnpublishedDayError):
        job.publish_profiles("20230728")
    assert job.warehouse.read(schemas.PROFILES).isEmpty()

    job.run("20230728")
    assert collect_segment_lists(job.warehouse.read(schemas.PROFILES)) == {
        READER: ["10"],
        BUYER: ["buyers"],
    }
    first_run_counts = [
        collect_row_counts(job.warehouse.read(output_table)) for output_table in tables
    ]
    job.run("20230728")
    assert [
        collect_row_counts(job.warehouse.read(output_table)) for output_table in tables
    ] == first_run_counts


def test_code_rules_are_indexed_only_when_profile_partition_exists(spark, job):
    events = table(
        spark,
        "commerce_events",
        [event(device, day="20230726") for device in (BUYER, BUYER, None, "-")],
    )
    job = replace(job, inputs=job.inputs.replacing(commerce_events=events))
    buyers = [(BUYER, "20230727", "buyers", "adid"), ("-", "20230727", "buyers", None)]
    with patch(
        "audiloom.operators.audiences.RuleMatcher", wraps=RuleMatcher
    ) as matcher_spy:
        assert [
            rule.custom_segment for rule in job.publish_memberships("20230728")
        ] == ["broken"]
        assert sorted(job.warehouse.read(schemas.MEMBERS).collect()) == sorted(buyers)
        assert not matcher_spy.called

        job.warehouse.replace_day(
            schemas.PROFILES, "20230726", make_profiles(spark, {READER: ["10"]})
        )
        job.publish_memberships("20230728")
        assert collect_unique_rows(job.warehouse.read(schemas.MEMBERS), "scode") == {
            BUYER,
            "-",
            READER,
        }
        assert matcher_spy.call_count == 1


def test_publish_memberships_rejects_partially_written_profile_partition(spark, job):
    job.warehouse.append(
        schemas.PROFILES, make_profiles(spark, {READER: ["10"]}, "20230726")
    )
    with pytest.raises(UnpublishedDayError):
        job.publish_memberships("20230728")


def test_removing_all_query_rules_empties_membership_partition(spark, job):
    job.publish_memberships("20230728")
    assert not job.warehouse.read(schemas.MEMBERS).isEmpty()
    without_rules = job.inputs.replacing(query_rules=table(spark, "query_rules", []))
    replace(job, inputs=without_rules).publish_memberships("20230728")
    assert job.warehouse.read(schemas.MEMBERS).isEmpty()


def test_profiles_can_be_published_without_audiences(job):
    job.publish_dictionary("20230728")
    job.publish_profiles("20230728", with_audiences=False)
    assert collect_segment_lists(job.warehouse.read(schemas.PROFILES)) == {
        READER: ["10"]
    }


def test_invalid_dates_are_rejected_before_any_write(job):
    with pytest.raises(ValueError):
        job.run("20230231")
    with pytest.raises(ValueError):
        job.backfill("20230802", "20230801", reset=True)
    assert not job.warehouse.exists(schemas.DICTIONARY)


def test_registered_rules_are_stored_unchanged_and_applied_in_next_run(spark, job):
    warehouse = job.warehouse
    dictionary = make_dictionary(spark, entry("10", label="100% D'Books"), entry("11"))
    authoring.register_keyword_audience(
        warehouse, dictionary, "found", ["D'B", "0%"], "20230727", way="and"
    )
    authoring.register_keyword_audience(
        warehouse, dictionary, "no hits", ["absent"], "20230727", sign="and"
    )
    authoring.register_query_audience(
        warehouse, job.inputs, "by sql", BUYERS_QUERY, "20230727"
    )
    assert collect_unique_rows(warehouse.read(schemas.SEGMENT_RULES)) == {
        ("found", "use", ("D'B", "0%"), ("10",), "or", "20230727"),
        ("no hits", "use", ("absent",), (), "and", "20230727"),
    }
    assert collect_unique_rows(warehouse.read(schemas.QUERY_RULES)) == {
        ("by sql", "use", BUYERS_QUERY, "20230727")
    }

    warehouse.replace_day(
        schemas.PROFILES, "20230726", make_profiles(spark, {READER: ["10"]})
    )
    job.publish_memberships("20230728")
    assert collect_unique_rows(warehouse.read(schemas.MEMBERS), "custom_segment") == {
        "found",
        "by sql",
        "readers",
        "buyers",
    }


def test_invalid_rules_are_not_registered(spark, job):
    warehouse = job.warehouse
    dictionary = make_dictionary(spark)
    for audience, words, operator in [
        ("c", [], "or"),
        ("c", ["a"], "AND"),
        ("", ["a"], "or"),
    ]:
        with pytest.raises(ValueError):
            authoring.register_keyword_audience(
                warehouse, dictionary, audience, words, "20230727", sign=operator
            )
    for sql in [
        "",
        "SELECT deviceid FROM commerce_events",
        "DROP VIEW commerce_events",
    ]:
        with pytest.raises(ValueError):
            authoring.register_query_audience(
                warehouse, job.inputs, "c", sql, "20230727"
            )
    assert not warehouse.exists(schemas.SEGMENT_RULES) and not warehouse.exists(
        schemas.QUERY_RULES
    )


def test_delivery_is_idempotent(spark, warehouse, tmp_path):
    warehouse.replace_day(
        schemas.MEMBERS, "20230730", make_members(spark, {"c1": [adid(1), adid(2)]})
    )
    warehouse.replace_day(
        schemas.MEMBERS,
        "20230731",
        make_members(spark, {"c1": [adid(2)], "c2": [adid(2), "CID1"]}),
    )
    warehouse.replace_day(
        schemas.PROFILES, "20230801", make_profiles(spark, {adid(2): ["c1", "c2"]})
    )
    for _ in range(2):
        delivery.deliver(warehouse, "20230801")
    changes = collect_unique_rows(
        warehouse.read(schemas.AUDIENCE_CHANGES), "custom_segment", "scode", "action"
    )
    assert changes == {("c1", adid(1), "remove"), ("c2", adid(2), "add")}
    files = list(
        tmp_path.glob(
            "**/audience_changes/*/day=20230731/custom_segment=*/scode_type=adid/*.parquet"
        )
    )
    (superseded_path,) = warehouse.superseded(schemas.AUDIENCE_CHANGES)
    assert (
        len(
            [
                path
                for path in files
                if not superseded_path.endswith(str(path.parents[2]))
            ]
        )
        == 2
    )
    assert collect_segment_lists(warehouse.read(schemas.AUDIENCE_LISTS)) == {
        adid(2): ["c1", "c2"],
        "CID1": ["c2"],
    }
    assert collect_segment_lists(warehouse.read(schemas.CURRENT_PROFILES)) == {
        adid(2): ["c1", "c2"]
    }


def test_upsert_keeps_newer_profile_over_late_data_but_applies_same_day_rebuild(
    spark, warehouse
):
    batches = [
        ("20230731", {"a": "x", "b": "z"}),
        ("20230729", {"a": "o", "c": "o"}),
        ("20230731", {"b": "y"}),
    ]
    for day, segments_by_device in batches:
        delivery.upsert_current_profiles(
            warehouse, make_profiles(spark, segments_by_device, day)
        )
    assert collect_unique_rows(
        warehouse.read(schemas.CURRENT_PROFILES).drop("scode_type")
    ) == {
        ("a", ("x",), "20230729", "20230731"),
        ("b", ("y",), "20230731", "20230731"),
        ("c", ("o",), "20230729", "20230729"),
    }


def test_quarantine_preserves_original_values_and_is_overwritten_on_rerun(
    spark, warehouse
):
    intake.quarantine_device_ids(
        warehouse, make_inputs(spark, carriers=[("-", 1, "20230701")])
    )
    inputs = make_inputs(
        spark,
        activity=[(None, {1: None}, None, "20230731"), (adid(1), {}, {}, "20230731")],
    )
    counts = intake.quarantine_device_ids(warehouse, inputs)
    assert collect_unique_rows(counts) == {
        ("activity", "20230731", "missing", 1),
        ("activity", "20230731", "adid", 1),
    }
    [row] = warehouse.read(schemas.QUARANTINE).collect()
    assert (row.source, row.verdict) == ("activity", "missing")
    assert tuple(row.activity) == (None, {1: None}, None, "20230731")
