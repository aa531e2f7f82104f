from collections import Counter

import pytest

from audiloom.operators import categories, regions, targets
from audiloom.operators.dictionary import build_dictionary, find_dictionary_conflicts
from audiloom.operators.search import search_each_word, search_segments
from audiloom.sources.literals import create_local_df
from tests.builders import (
    collect_row_counts,
    make_dictionary,
    entry,
    make_inputs,
    collect_unique_rows,
    table,
)

TARGETS = [
    (1, "R F M_score > top", "both", "IC"),
    (2, "소비자성향", "hidden", None),
    (3, "RFMX_score", "neither", "IC "),
    (4, None, None, "apcv2"),
    (5, "Age renewed", "demographic", "DEMO_AGE"),
    (6, "Age old", "retired", "DEMO_AGE"),
]


def leaf(name, code, day="20230701", parent="c"):
    return ("a", "b", parent, name, "1", "1", "3", code, day)


def test_targets_produce_one_entry_per_matching_filter(spark):
    entries = targets.target_entries(table(spark, "targets", [*TARGETS, TARGETS[1]]))
    assert collect_row_counts(entries, "new_code", "exposure", "segment") == Counter(
        {("1", "no", "both"): 1, ("1", "yes", "both"): 1, ("2", "no", "hidden"): 2}
        | {("4", "yes", None): 1, ("5", "yes", "demographic"): 1}
    )


def test_target_filters_can_be_case_sensitive(spark):
    entries = targets.target_entries(
        table(spark, "targets", TARGETS), targets.TargetPolicy(case_sensitive=True)
    )
    assert collect_unique_rows(entries, "new_code", "exposure") == {
        ("1", "no"),
        ("1", "yes"),
        ("2", "no"),
    }


def test_segment_names_split_on_separators_or_fall_back_to_full_name(spark):
    names = ["RFM _a_b > mid >  x-y ", "rfm", "RFM_a>b", "Other_a > b"]
    parts = targets.split_segment_names(
        table(spark, "targets", [(n, name, "", "") for n, name in enumerate(names)])
    )
    assert collect_unique_rows(parts) == {
        (0, "RFM_a_b", "xy", "b"),
        (1, "rfm", "rfm", "rfm"),
        (2, "RFM_a", "RFM_a>b", "a"),
    }


def test_segment_families_ignore_case_and_exclude_test_entries(spark):
    names = ["app_x", "A pp > y_z", "TEST _x", "테스트", "test > kept", "_x", None]
    families = targets.segment_families(
        table(spark, "targets", [(1, name, "", "") for name in names])
    )
    assert collect_unique_rows(families) == {"App", "test", ""}


def test_category_entries_use_pinned_edition_and_preserve_nulls(spark):
    rows = [
        leaf("d", "9"),
        leaf("", None),
        leaf("e", "8", parent=None),
        leaf("newer", "7", day="20230801"),
    ]
    entries = categories.category_entries(
        categories.filter_edition(table(spark, "categories", rows))
    )
    assert collect_unique_rows(entries, "new_code", "description") == {
        ("3049", "a>b>c>d"),
        (None, "a>b>c>"),
        ("3048", None),
    }


def test_same_source_code_at_different_levels_produces_distinct_nodes(spark):
    nodes = categories.category_nodes(
        table(spark, "categories", [leaf(None, "9"), leaf("x", None, parent="")])
    )
    assert collect_unique_rows(nodes) == {
        ("3011", 1, "a"),
        ("3021", 2, "b"),
        ("3033", 3, ""),
        ("3049", 4, None),
    }


def test_label_corrections_never_add_or_remove_rows(spark):
    pinned = [
        leaf("old", "1"),
        leaf(None, "2"),
        leaf("same", "3"),
        leaf("kept", "4"),
        leaf("keyless", None),
    ]
    latest = [
        ("z", "1"),
        ("new", "1"),
        ("named", "2"),
        ("same", "3"),
        ("", "4"),
        ("x", None),
        ("extra", "5"),
    ]
    editions = table(
        spark, "categories", pinned + [leaf(*row, day="20230801") for row in latest]
    )
    corrected = categories.override_labels(
        categories.filter_edition(editions), categories.get_latest_labels(editions)
    )
    expected = {
        ("new", True),
        ("named", True),
        ("same", False),
        ("kept", False),
        ("keyless", False),
    }
    assert collect_unique_rows(corrected, "lv4_name", "corrected") == expected


def test_dictionary_applies_label_corrections_from_inputs(spark):
    corrections = create_local_df(
        spark, [("9", "shirts")], "lv4_code string, label string"
    )
    inputs = make_inputs(spark, categories=[leaf("shrits", "9")]).replacing(
        label_corrections=corrections
    )
    products = build_dictionary(inputs).filter("table_name = 'category'")
    assert collect_unique_rows(products, "segment", "description") == {
        ("shirts", "a>b>c>shirts")
    }


def test_regions_use_deepest_level_name_and_preserve_path_gaps(spark):
    cases = {
        ("A", "B", "C-1"): ("C-1", "A>B>C-1"),
        ("A", "B", "-"): ("B", "A>B"),
        ("A", "", "-"): ("A", "A"),
        ("A", "-", "C"): ("C", "A>>C"),
        ("A", "B", None): ("B", None),
        ("-", "-", "-"): (None, ""),
    }
    cleaned = regions.clean_regions(
        table(spark, "regions", [(str(levels), *levels) for levels in cases])
    )
    assert collect_unique_rows(cleaned) == {
        (str(levels), *result) for levels, result in cases.items()
    }


def test_dictionary_includes_all_five_taxonomies(spark):
    inputs = make_inputs(
        spark,
        targets=[TARGETS[3]],
        categories=[leaf("d", "9")],
        regions=[("11", "A", "-", "-")],
        brands=[(0, "77", "b1", "", "brand", None, "YES")],
    )
    assert collect_unique_rows(
        build_dictionary(inputs),
        "table_name",
        "old_code",
        "new_code",
        "segment",
        "exposure",
    ) == {
        ("target", "4", "4", None, "yes"),
        ("category", "9", "3049", "d", "yes"),
        ("geo", "11", "h11", "A", "yes"),
        ("geo", "11", "w11", "A", "yes"),
        ("carrier", "0", "1122330", "SKT", "yes"),
        ("carrier", "1", "1122331", "KT", "yes"),
        ("carrier", "2", "1122332", "LGU", "yes"),
        ("carrier", "3", "1122333", "ETC", "yes"),
        ("brand", "77", "b1", None, "YES"),
    }


def test_conflict_check_distinguishes_duplicates_from_conflicting_entries(spark):
    conflicting = [
        entry("clash"),
        entry("clash", namespace="geo", exposure=None),
        entry("clash", namespace=None),
    ]
    dictionary = make_dictionary(
        spark,
        entry("once"),
        entry("twice"),
        entry("twice"),
        entry(None),
        entry(None),
        *conflicting
    )
    assert collect_unique_rows(find_dictionary_conflicts(dictionary)) == {
        ("twice", 2, 1, 1, False),
        ("clash", 3, 3, 2, True),
    }


SEARCH_ENTRIES = [
    entry("1", label="100% wool", description="coats>D'Or"),
    entry("2", label="1000 wools", exposure="no"),
    entry("3", label="벨로쥰 👟"),
    entry("3", description="x" * 5000 + " coats", exposure="no"),
    entry(None, label="wool"),
]


@pytest.mark.parametrize(
    "words, way, expected",
    [
        (["wool"], "or", {("1", True), ("2", False)}),
        (["0%", "D'Or", "w_ol", "Wool"], "or", {("1", True)}),
        (["wool", "coats"], "and", {("1", True)}),
        (["로쥰", "coats"], "and", set()),
        (["coats"], "and", {("1", True), ("3", True)}),
    ],
)
def test_search_matches_literal_substrings_within_one_entry(
    spark, words, way, expected
):
    assert (
        collect_unique_rows(
            search_segments(make_dictionary(spark, *SEARCH_ENTRIES), words, way)
        )
        == expected
    )


def test_search_can_exclude_hidden_codes(spark):
    assert collect_unique_rows(
        search_segments(
            make_dictionary(spark, *SEARCH_ENTRIES), ["wool"], exposed_only=True
        ),
        "new_code",
    ) == {"1"}


@pytest.mark.parametrize(
    "words, way", [([], "or"), ([""], "or"), ("wool", "or"), (["wool"], "AND")]
)
def test_search_rejects_invalid_arguments(spark, words, way):
    with pytest.raises(ValueError):
        search_segments(make_dictionary(spark), words, way)


def test_search_each_word_matches_python_substring_search(spark):
    words = [
        "w",
        "s",
        "👟",
        " 👟",
        "쥰 ",
        " ",
        "wool",
        "l c",
        "coats",
        "%",
        "absent",
        "",
        None,
    ]
    expected = {
        (word, code)
        for word in filter(None, words)
        for _, code, label, _, description, _ in SEARCH_ENTRIES
        if code and (word in (label or "") or word in (description or ""))
    }
    words_df = create_local_df(spark, [(word,) for word in words], "word string")
    assert (
        collect_unique_rows(
            search_each_word(make_dictionary(spark, *SEARCH_ENTRIES), words_df)
        )
        == expected
    )
