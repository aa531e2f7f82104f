import pytest

from audiloom.operators import audience_reports, quality, reach
from tests.builders import (
    adid,
    make_dictionary,
    entry,
    event,
    make_device_segments,
    make_members,
    make_profiles,
    collect_unique_rows,
    table,
)


def test_exposed_codes_have_zero_reach_without_profiles(spark):
    dictionary = make_dictionary(
        spark, entry("a"), entry("a"), entry("hidden", exposure="no"), entry(None)
    )
    assert collect_unique_rows(
        reach.segment_reach(make_profiles(spark, {}), dictionary)
    ) == {("a", 0, 0, 0, 0.0)}


def test_category_reach_rolls_up_to_both_parents_and_counts_distinct_devices(spark):
    leaves = [("1", None, "5", "8"), ("1", None, "6", "8"), ("1", None, "6", "9")]
    categories = table(
        spark, "categories", [("", "", "", "", *codes, "20230701") for codes in leaves]
    )
    report = reach.category_reach(
        make_device_segments(spark, {"a": ["3048", "3049"], "b": ["3049"]}), categories
    )
    assert collect_unique_rows(report, "code", "devices") == {
        ("3011", 2),
        ("3035", 1),
        ("3036", 2),
        ("3048", 1),
        ("3049", 2),
    }


def test_region_reach_excludes_areas_with_missing_names(spark):
    regions = table(
        spark,
        "regions",
        [("1", "P", "C", "t"), ("2", "P", "-", "u"), ("3", "", "C", "v")],
    )
    report = reach.region_reach(
        make_device_segments(spark, {"a": ["h1", "w2"], "b": ["w1", "h3"]}), regions
    )
    assert collect_unique_rows(report) == {(1, "P", 1, 2, 2), (2, "P>C", 1, 1, 2)}


def test_new_audience_has_null_retention(spark):
    previous = make_members(spark, {"kept": "abcd", "ended": "a"})
    current = make_members(spark, {"kept": "ae", "begun": "a"})
    expected = {
        ("kept", 1, 1, 3, 0.25),
        ("ended", 0, 0, 1, 0.0),
        ("begun", 0, 1, 0, None),
    }
    assert (
        collect_unique_rows(audience_reports.audience_churn(previous, current))
        == expected
    )


def test_affinity_breaks_ties_by_shared_devices_then_code(spark):
    profiles = make_profiles(spark, {"1": "abcz", "2": "z", "3": "bcz", "4": "z"})
    members = make_members(spark, {"c": ["1", "2", "without a profile"]})
    top_segments = audience_reports.segment_affinity(
        members, profiles, size=3, min_shared=1
    )
    assert collect_unique_rows(top_segments, "position", "segment", "affinity") == {
        (1, "a", 2.0),
        (2, "z", 1.0),
        (3, "b", 1.0),
    }


def test_purchase_is_attributed_to_every_audience_containing_the_device(spark):
    events = table(
        spark,
        "commerce_events",
        [event("a", price="9.9"), event("a", price="NaN"), event("b", "cart")],
    )
    performance = audience_reports.purchase_performance(
        make_members(spark, {"x": "ab", "y": "a", "z": "b"}), events
    )
    assert collect_unique_rows(performance) == {
        ("x", 2, 1, 2, 9, 0.5),
        ("y", 1, 1, 2, 9, 1.0),
        ("z", 1, 0, 0, 0, 0.0),
    }


@pytest.mark.parametrize(
    "run_date, chosen", [("20230702", {"20230702"}), ("20230630", set())]
)
def test_readiness_flags_snapshot_below_half_of_previous_volume(
    spark, run_date, chosen
):
    ids_by_day = {
        "20230701": ["a", "a", "b"],
        "20230702": ["a"],
        "20230703": [None, None],
    }
    carriers = table(
        spark,
        "carriers",
        [(scode, 0, day) for day, ids in ids_by_day.items() for scode in ids],
    )
    report = quality.snapshot_readiness({"carriers": carriers}, run_date)
    expected = {(3, 2, 1, False), (1, 1, 0, False), (2, 0, 0, True)}
    assert (
        collect_unique_rows(report, "row_count", "devices", "repeated_devices", "thin")
        == expected
    )
    assert collect_unique_rows(report.filter("chosen"), "day") == chosen


def test_brand_key_collisions_check_categories_in_all_rows_of_same_device_and_day(
    spark,
):
    rows = [
        (adid(1), None, {8: 1, 9: 1}, "20230730"),
        (adid(1), {8: 0}, None, "20230730"),
    ]
    activity = table(spark, "activity", [*rows, (adid(1), None, {8: 1}, "20230731")])
    categories = table(
        spark,
        "categories",
        [("",) * 7 + (code, "20230701") for code in ("8", "8", "09")],
    )
    assert collect_unique_rows(quality.brand_key_collisions(activity, categories)) == {
        (8, "3048", 2, 1)
    }


def test_policy_impact_lists_only_changed_codes(spark):
    impact = quality.policy_impact(
        make_device_segments(spark, {"1": "ab", "2": "b"}),
        make_device_segments(spark, {"1": "abc"}),
    )
    assert collect_unique_rows(impact) == {("b", 2, 0, 1), ("c", 0, 1, 0)}
