import pytest

from audiloom.operators.purchases import repeat_buyers
from audiloom.operators.stored_queries import run_query_rules
from audiloom.plans.authoring import WEEKLY_REPEAT_BUYERS_RULE
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import MEMBERS
from tests.builders import (
    adid,
    event,
    make_members,
    make_query_rule,
    collect_unique_rows,
    table,
)

DEVICES_QUERY = "SELECT deviceid AS scode FROM commerce_events"


def run(spark, queries, events=(), day="20230730"):
    rules = table(
        spark,
        "query_rules",
        [make_query_rule(audience, sql) for audience, sql in queries.items()],
    )
    inputs = Inputs(
        spark, commerce_events=table(spark, "commerce_events", events).repartition(2)
    )
    return run_query_rules(rules, inputs, day)


def test_accepts_equivalent_query_syntax_variants(spark):
    queries = {
        "placeholder": f"{DEVICES_QUERY} WHERE day = '{{day}}'",
        "same text": f"{DEVICES_QUERY} WHERE day = '{{day}}'",
        "parameter": f"{DEVICES_QUERY} WHERE day = :day",
        "comment": f"/* {{x}} */ {DEVICES_QUERY}\nWHERE day = '{{day}}' AND platform LIKE '%d' -- it's :day",
        "semicolon": f"{DEVICES_QUERY} WHERE day = '{{day}}'; -- done",
        "with": "WITH e AS (TABLE Commerce_Events) SELECT day, day, deviceid AS SCODE FROM e WHERE day = '{day}'",
    }
    result = run(
        spark,
        queries,
        [
            event(adid(1)),
            event(adid(1)),
            event(None),
            event("other day", day="20230729"),
        ],
    )
    assert result.rejected == []
    assert collect_unique_rows(result.members()) == {
        (adid(1), audience, "adid") for audience in queries
    }


def test_non_query_statements_are_never_executed(spark, warehouse, tmp_path):
    warehouse.replace_day(MEMBERS, "20230731", make_members(spark, {"c1": ["kept"]}))
    table_name = warehouse.name(MEMBERS)
    # Synthetic malicious rules.
    statements = [
        f"DROP TABLE {table_name}",
        f"INSERT OVERWRITE {table_name} VALUES ('x', '20230731', 'c1', 'adid')",
        f"WITH x AS (SELECT 'x' AS scode, 'd', 'c', 't') INSERT INTO {table_name} SELECT * FROM x",
        f"FROM (SELECT 'x' AS scode) INSERT INTO {table_name} SELECT scode, 'd', 'c', 't'",
        f"SELECT 'x' AS scode; DROP TABLE {table_name}",
        f"BEGIN DROP TABLE {table_name}; SELECT 'x' AS scode; END",
        f"EXECUTE IMMEDIATE 'DROP TABLE {table_name}'",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/leak' USING csv SELECT 'x' AS scode",
        "SELECT 'x' AS scode) UNION (SELECT 'y'",
        "SET audiloom.touched = true",
    ]
    result = run(spark, {f"c{index}": sql for index, sql in enumerate(statements)})
    assert len(result.rejected) == len(statements)
    assert result.members().isEmpty()
    assert collect_unique_rows(spark.table(table_name), "scode") == {"kept"}
    assert spark.conf.get("audiloom.touched", None) is None
    assert not (tmp_path / "leak").exists()


def test_invalid_rules_are_reported_without_blocking_valid_rules(spark, caplog):
    invalid_queries = {
        "null": None,
        "only a comment": "-- nothing",
        "malformed": f"{DEVICES_QUERY} WHERE (",
        "no scode": "SELECT deviceid FROM commerce_events",
        "no table": "SELECT scode FROM coupons",
        "bad cast": f"{DEVICES_QUERY} WHERE CAST(price AS DOUBLE) > 0",
        "bad pattern": f"{DEVICES_QUERY} WHERE deviceid RLIKE day || '('",
        "bad argument": f"{DEVICES_QUERY} WHERE size(sequence(1, length(day), -1)) > 0",
        "bad subquery": f"{DEVICES_QUERY} WHERE price = (SELECT price FROM commerce_events)",
    }
    events = [
        event(adid(1)),
        event(adid(1)),
        event("untyped", price="12,900"),
        event(None),
    ]
    result = run(
        spark,
        {
            "good": DEVICES_QUERY,
            "empty": f"{DEVICES_QUERY} WHERE false",
            **invalid_queries,
        },
        events,
    )
    assert collect_unique_rows(result.members()) == {
        (adid(1), "good", "adid"),
        ("untyped", "good", None),
    }
    assert collect_unique_rows(result.report().drop("day", "problem")) == {
        ("good", True, 4, 2, 1),
        ("empty", True, 0, 0, 0),
        *((audience, False, None, None, None) for audience in invalid_queries),
    }
    assert all(f"query of {audience} " in caplog.text for audience in invalid_queries)


def test_rules_that_fail_at_runtime_are_rejected_with_root_cause(spark):
    failing_queries = {
        "SAXParseException": f"{DEVICES_QUERY} WHERE xpath_string(price, 'a') = 'x'",
        "COLLECTION_SIZE_LIMIT_EXCEEDED": f"{DEVICES_QUERY} WHERE size(sequence(0L, 9000000000L + length(price))) > 0",
        "java.io.IOException": f"{DEVICES_QUERY} WHERE CAST(price AS DOUBLE) > 0",
        "CAST_INVALID_INPUT": "SELECT deviceid AS scode, CAST(price AS DOUBLE) AS p FROM commerce_events",
    }
    wide_query = "SELECT deviceid AS scode, map(1, price), NULL, * FROM commerce_events"
    # The price value is crafted to look like a storage error.
    result = run(
        spark,
        {"wide": wide_query, **failing_queries},
        [event("a", price="java.io.IOException")],
    )
    assert collect_unique_rows(result.members(), "scode", "custom_segment") == {
        ("a", "wide")
    }
    assert {
        rule.custom_segment
        for rule in result.rejected
        if rule.custom_segment in rule.problem
    } == set(failing_queries)


def test_unwritable_scratch_directory_fails_run(spark, tmp_path, monkeypatch):
    (tmp_path / "file").touch()
    monkeypatch.setattr(
        "audiloom.sources.scratch._shared_folder", lambda _: str(tmp_path / "file")
    )
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        run(spark, {"c": DEVICES_QUERY}, [event("a")])


def test_unreadable_input_fails_run_instead_of_rejecting_rule(spark, tmp_path):
    # A file that is deliberately not Parquet.
    (tmp_path / "commerce_events.parquet").write_text("made up for the test")
    rules = table(spark, "query_rules", [make_query_rule("c", DEVICES_QUERY)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_query_rules(rules, Inputs(spark, str(tmp_path)), "20230730")


def test_rules_are_batched_across_jobs(spark, monkeypatch):
    monkeypatch.setattr("audiloom.operators.stored_queries.QUERIES_PER_JOB", 2)
    result = run(
        spark,
        {name: f"{DEVICES_QUERY} WHERE deviceid = '{name}'" for name in "abcde"},
        map(event, "abcde"),
    )
    assert collect_unique_rows(result.members(), "scode", "custom_segment") == {
        (name, name) for name in "abcde"
    }


def test_empty_rule_set_returns_no_members(spark):
    result = run(spark, {})
    assert result.members().isEmpty() and result.report().isEmpty()


def test_session_temp_views_are_unchanged(spark):
    session = spark.newSession()
    run(session, {"c": DEVICES_QUERY})
    assert not session.catalog.tableExists("commerce_events")
    session.range(3).createTempView("commerce_events")
    assert collect_unique_rows(
        run(session, {"c": DEVICES_QUERY}, [event("a")]).members(), "scode"
    ) == {"a"}
    assert session.table("commerce_events").count() == 3


def test_builtin_weekly_rule_matches_repeat_buyers_operator(spark):
    events = [
        event(device, day=day)
        for device, day in [("in", "20230724"), ("out", "20230723")]
    ]
    events += [event(device) for device in ("in", "out", "-", "-")] * 2
    members = run(spark, {"c": WEEKLY_REPEAT_BUYERS_RULE}, events).members()
    buyers = repeat_buyers(table(spark, "commerce_events", events), "20230730", days=7)
    assert (
        collect_unique_rows(members, "scode")
        == collect_unique_rows(buyers, "scode")
        == {"in"}
    )
