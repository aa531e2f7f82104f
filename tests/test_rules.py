import itertools
import random

import pytest

from audiloom.operators import rules
from audiloom.operators.nested_audiences import nested_members
from audiloom.operators.rule_reports import (
    validate_code_rules,
    code_contribution,
    keyword_refresh_impact,
)
from tests.builders import (
    adid,
    collect_row_counts,
    make_code_rule,
    make_devices,
    make_dictionary,
    entry,
    make_device_segments,
    make_members,
    make_profiles,
    collect_unique_rows,
    table,
)


def reference_matching_audiences(rule_rows, device_codes: set) -> set:
    """Return the audiences matching a device's codes by evaluating each rule separately."""
    audiences = set()
    for audience, _, _, codes, operator, _ in rule_rows:
        rule_codes = set(codes or []) - {None}
        if rule_codes and (
            rule_codes <= device_codes
            if operator == "and"
            else rule_codes & device_codes
        ):
            audiences.add(audience)
    return audiences


def test_active_rules_are_enabled_named_and_not_future_dated(spark):
    rows = [
        make_code_rule(status, ["a"], stat=status)
        for status in ("use", "USE", "use ", "O", "stop", None)
    ]
    rows += [
        make_code_rule("", ["a"]),
        make_code_rule(None, ["a"]),
        make_code_rule("use", ["a"], stat="stop", day="20230720"),
    ]
    rows += [
        make_code_rule("today", ["a"], day="20230801"),
        make_code_rule("tomorrow", ["a"], day="20230802"),
    ]
    active = rules.active_rules(table(spark, "segment_rules", rows), "20230801")
    assert collect_unique_rows(active, "custom_segment") == {"use", "today"}


def test_code_rules_handle_operators_duplicates_and_versions(spark):
    rule_rows = [
        make_code_rule("yes: any", ["a", "b", "z"]),
        make_code_rule("no: all", ["a", "z"], "and"),
        make_code_rule("yes: all", ["b", "a"], "and"),
        make_code_rule("yes: upper-case sign means any", ["a", "z"], "AND"),
        make_code_rule("yes: null sign means any", ["a", "z"], None),
        make_code_rule("yes: repeats and nulls are ignored", ["a", "a", None], "and"),
        make_code_rule("no: empty list", [], "and"),
        make_code_rule("no: null list", None, "and"),
        make_code_rule("no: versions are not pooled", ["a", "y"], "and"),
        make_code_rule("no: versions are not pooled", ["b", "z"], "and"),
    ]
    members = rules.code_rule_members(
        make_profiles(spark, {"d": "ab"}), table(spark, "segment_rules", rule_rows * 2)
    )
    assert collect_unique_rows(members, "custom_segment") == {
        row[0] for row in rule_rows if row[0].startswith("yes")
    }


def test_all_of_rule_is_indexed_by_least_frequent_code(spark):
    profiles = make_profiles(spark, {"one": "abc", "two": "ab", "three": "a"})
    codes_by_rule = {"pair": "ab", "triple": "abc", "unheld": "acz", "ends": "ac"}
    rule_table = table(
        spark,
        "segment_rules",
        [
            make_code_rule(name, list(codes), "and")
            for name, codes in codes_by_rule.items()
        ],
    )
    profile_based_index = collect_unique_rows(
        rules.build_trigger_index(rule_table, profiles), "custom_segment", "trigger"
    )
    assert profile_based_index == {
        ("pair", "b"),
        ("triple", "c"),
        ("unheld", "z"),
        ("ends", "c"),
    }
    rule_based_index = collect_unique_rows(
        rules.build_trigger_index(rule_table), "custom_segment", "trigger"
    )
    assert rule_based_index == {
        ("pair", "b"),
        ("triple", "b"),
        ("unheld", "z"),
        ("ends", "c"),
    }

    expected = {("one", "pair"), ("one", "triple"), ("one", "ends"), ("two", "pair")}
    for profile_sample in (profiles, profiles.limit(0), None):
        assert (
            collect_unique_rows(
                rules.RuleMatcher(rule_table, profile_sample).matches(profiles),
                "scode",
                "custom_segment",
            )
            == expected
        )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_code_rule_members_match_per_rule_evaluation(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("audiloom.operators.frames.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("audiloom.operators.rules.HOLDERS_PER_SLICE", 10)
    rng = random.Random(1)
    codes_by_device = {
        f"d{number}": set(rng.sample("abcdefgh", rng.randint(1, 6)))
        for number in range(60)
    }
    rule_rows = [
        make_code_rule(
            f"c{number % 25}", rng.choices([*"abcdefghz", None], k=number % 5), operator
        )
        for number, operator in enumerate(rng.choices(["and", "or"], k=40))
    ]
    members = rules.code_rule_members(
        make_profiles(spark, codes_by_device), table(spark, "segment_rules", rule_rows)
    )
    expected = {
        (scode, audience)
        for scode, codes in codes_by_device.items()
        for audience in reference_matching_audiences(rule_rows, codes)
    }
    assert collect_unique_rows(members, "scode", "custom_segment") == expected


@pytest.mark.parametrize(
    "codes, any_of, all_of",
    [
        (["b", "a", "a", None], {("ab", 2), ("a", 1)}, {"ab"}),
        ([], set(), set()),
        ([None], set(), set()),
    ],
)
def test_match_any_and_match_all_filter_profiles_by_codes(spark, codes, any_of, all_of):
    profiles = make_profiles(spark, {"ab": "ab", "a": "a", "longer code": ["ab"]})
    assert (
        collect_unique_rows(rules.match_any(profiles, codes), "scode", "matched")
        == any_of
    )
    assert collect_unique_rows(rules.match_all(profiles, codes), "scode") == all_of


def test_campaign_targets_apply_all_four_filters(spark):
    profiles = make_profiles(
        spark,
        {"in": "ra", "lacks": "a", "no option": "r", "barred": "rax", "bought": "rb"},
    )
    targets = rules.campaign_targets(
        profiles, "r", "ab", "x", make_devices(spark, ["bought", "bought", None])
    )
    assert collect_unique_rows(targets, "scode") == {"in"}
    assert collect_unique_rows(
        rules.campaign_targets(profiles, excluded="a"), "scode"
    ) == {"no option", "bought"}


def test_nested_audiences_match_reference_fixed_point_iteration(spark):
    rule_rows = [
        make_code_rule(f"chain{number + 1}", [f"chain{number}"]) for number in range(4)
    ] + [
        make_code_rule("chain0", ["a", "by query"]),
        make_code_rule("both", ["chain1", "b"], "and"),
        make_code_rule("ping", ["pong", "c"]),
        make_code_rule("pong", ["ping"]),
        make_code_rule("itself", ["itself"]),
        make_code_rule("b", ["b"]),
        make_code_rule("by query", ["chain2"]),
    ]
    codes_by_device = {
        adid(1): {"a"},
        adid(2): {"a", "b"},
        adid(3): {"c"},
        adid(4): {"z"},
    }
    seed_ids = [adid(3), adid(5)]

    expected = set()
    for scode in {*codes_by_device, *seed_ids}:
        memberships = {"by query": 0} if scode in seed_ids else {}
        for iteration in itertools.count(1):
            new_audiences = reference_matching_audiences(
                rule_rows, codes_by_device.get(scode, set()) | set(memberships)
            ) - set(memberships)
            if not new_audiences:
                break
            memberships |= dict.fromkeys(new_audiences, iteration)
        expected |= {(scode, *membership) for membership in memberships.items()}

    query_members = make_members(spark, {"by query": [*seed_ids, "untyped"]})
    actual = nested_members(
        make_device_segments(spark, codes_by_device),
        table(spark, "segment_rules", rule_rows),
        query_members,
    )
    assert collect_unique_rows(actual) == expected


def test_rule_validation_assigns_each_code_to_first_matching_class(spark):
    hidden_entries = [
        entry("x", exposure="no"),
        entry("h", exposure="no"),
        entry("c1", exposure=None),
    ]
    dictionary = make_dictionary(spark, entry("x"), *hidden_entries)
    rows = [
        make_code_rule("c1", ["x", "x", "c1", "h", "?", None]),
        make_code_rule("c2", ["x", "h"], "and"),
        make_code_rule("c3", None),
    ]
    rule_table = table(spark, "segment_rules", [*rows, rows[0]])
    assert collect_row_counts(
        validate_code_rules(rule_table, dictionary, rule_table).drop("day")
    ) == {
        ("c1", "any", 1, 1, 1, 1, True): 2,
        ("c2", "all", 1, 0, 1, 0, False): 1,
        ("c3", "any", 0, 0, 0, 0, False): 1,
    }


def test_code_contribution_counts_exclusive_devices_across_rule_versions(spark):
    rule_table = table(
        spark,
        "segment_rules",
        [make_code_rule("c", ["a", "z"]), make_code_rule("c", ["a", "b"])],
    )
    counts = code_contribution(
        rule_table, make_device_segments(spark, {"1": "a", "2": "ab", "3": "ax"})
    )
    assert collect_unique_rows(counts) == {
        ("c", "a", 3, 2),
        ("c", "b", 1, 0),
        ("c", "z", 0, 0),
    }


def test_keyword_refresh_counts_retained_gained_and_lost_devices(spark):
    dictionary = make_dictionary(
        spark, entry("a", label="tea"), entry("n", description="green tea")
    )
    rows = [
        make_code_rule("c1", ["a", "o"], words=["tea", None]),
        make_code_rule("c2", None, words=["coffee"]),
        make_code_rule("no word", ["a"], words=["", None]),
        make_code_rule("all-of", ["a"], "and", words=["tea"]),
    ]
    device_segments = make_device_segments(
        spark, {"1": "a", "2": "on", "3": "n", "4": "o", "5": "z"}
    )
    impact = keyword_refresh_impact(
        table(spark, "segment_rules", rows), dictionary, device_segments
    )
    assert collect_unique_rows(impact) == {("c1", 2, 2, 2, 1, 1), ("c2", 0, 0, 0, 0, 0)}
