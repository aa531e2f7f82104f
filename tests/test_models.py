"""Test the models on synthetic devices, each biased towards one of a few topics, using held-out data for evaluation."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import size

from audiloom.models import classifiers
from audiloom.models.clusters import cluster_devices
from audiloom.models.features import fit_code_vectorizer
from audiloom.models.propagation import propagate_scores
from audiloom.models.recommendations import recommend_categories
from audiloom.models.suggestions import suggest_segments
from tests.builders import (
    ZERO_ID,
    adid,
    make_code_rule,
    make_devices,
    make_dictionary,
    entry,
    event,
    make_profiles,
    collect_unique_rows,
    table,
)

TOPICS = {topic: [f"{topic}{number}" for number in range(8)] for topic in "abcd"}
TOPIC_BY_DEVICE = {adid(number): "abcd"[number % 4] for number in range(400)}


@pytest.fixture(scope="module")
def held():
    rng = random.Random(7)
    all_codes = sum(TOPICS.values(), [])
    return {
        scode: {*rng.sample(TOPICS[topic], 3), rng.choice(all_codes)}
        for scode, topic in TOPIC_BY_DEVICE.items()
    }


def is_held_out(scode: str) -> bool:
    return hashlib.md5(scode.encode()).hexdigest()[0] in "0123"


def test_propensity_ranks_held_out_buyers_without_label_leakage(spark, held):
    def score_devices(buyers):
        events = table(
            spark,
            "commerce_events",
            [event(scode) for scode in [*buyers, *buyers, None]],
        )
        return classifiers.purchase_propensity(
            make_profiles(spark, held), events
        ).collect()

    buyers = [scode for scode, topic in TOPIC_BY_DEVICE.items() if topic == "a"]
    rows = score_devices(buyers)
    assert {(row.scode, row.bought, row.held_out) for row in rows} == {
        (s, s in buyers, is_held_out(s)) for s in held
    }
    buyer_scores, non_buyer_scores = (
        [row.score for row in rows if row.held_out and row.bought == label]
        for label in (True, False)
    )
    assert np.mean(np.subtract.outer(buyer_scores, non_buyer_scores) > 0) > 0.95

    masked_label_rows = score_devices(
        [scode for scode in buyers if not is_held_out(scode)]
    )
    assert {row.scode: row.score for row in masked_label_rows} == pytest.approx(
        {row.scode: row.score for row in rows}, abs=1e-9
    )


def test_lookalikes_are_top_decile_and_recover_held_out_members(spark, held):
    members = [scode for scode, topic in TOPIC_BY_DEVICE.items() if topic == "b"]
    audience = classifiers.build_lookalike_audience(
        make_profiles(spark, held), make_devices(spark, members)
    )
    rows = audience.sort("position").collect()
    candidates = {scode for scode in held if scode not in members or is_held_out(scode)}
    assert [row.position for row in rows] == list(
        range(1, math.ceil(len(candidates) / 10) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (-row.score, row.scode))
    assert {row.scode for row in rows} <= candidates
    assert {row.scode for row in rows if row.withheld} == set(
        filter(is_held_out, members)
    )


def test_lookalikes_without_seeds_break_ties_by_id(spark, held):
    audience = classifiers.build_lookalike_audience(
        make_profiles(spark, held), make_devices(spark, [])
    )
    assert collect_unique_rows(audience, "scode", "score") == {
        (scode, 0.5) for scode in sorted(held)[:40]
    }


def test_vectorizer_keeps_one_feature_per_code_beyond_default_vocab_size(spark):
    profiles = spark.range(2**18 + 1).selectExpr("array(string(id)) AS segment_list")
    assert (
        len(fit_code_vectorizer(profiles).transform(profiles).first().features)
        == 2**18 + 1
    )


def test_gender_is_imputed_from_non_gender_codes(spark, held):
    labelled = {
        scode: codes | {"3002" if TOPIC_BY_DEVICE[scode] in "ab" else "3001"}
        for scode, codes in held.items()
    }
    ambiguous = {
        "none": {"a1", "a2", "b3"},
        "both": {"3001", "3002", "a1", "a2", "b3"},
        "bare": {"3001", "3002"},
    }
    rows = {
        row.scode: row
        for row in classifiers.impute_gender(
            make_profiles(spark, labelled | ambiguous)
        ).collect()
    }
    assert (
        np.mean(
            [
                row.predicted_segment == row.known_segment
                for row in rows.values()
                if row.held_out
            ]
        )
        > 0.8
    )
    assert all(
        rows[scode].known_segment is None and not rows[scode].held_out
        for scode in ambiguous
    )
    assert rows["none"].probability == rows["both"].probability > 0.5
    assert 0 < rows["bare"].probability < 1


def test_gender_imputation_with_single_class_returns_default_probability(spark):
    imputed = classifiers.impute_gender(
        make_profiles(spark, {adid(number): ["3002", "a"] for number in range(9)})
    )
    assert {(row.probability, row.predicted_segment) for row in imputed.collect()} == {
        (0.5, "3001")
    }


def test_cluster_distance_is_squared_distance_to_centroid(spark, held):
    codes = sorted(set().union(*held.values()))
    rows = cluster_devices(make_profiles(spark, held), clusters=4).collect()
    vectors = np.array(
        [
            [(code in held[row.scode]) / math.sqrt(row.code_count) for code in codes]
            for row in rows
        ]
    )
    cluster_ids = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [vectors[cluster_ids == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    assert set(cluster_ids) == {0, 1, 2, 3} and len(rows) == len(held)
    assert [row.distance for row in rows] == pytest.approx(
        ((vectors - centroids) ** 2).sum(axis=1), abs=1e-9
    )
    assert (
        sum(row.distance for row in rows)
        < 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_clustering_separates_groups_sharing_most_frequent_codes(spark):
    common_codes = [f"common{number}" for number in range(12)]
    codes_by_device = {
        f"{group}:{copy}": [*common_codes, f"a{group}", f"b{group}"]
        for group in range(12)
        for copy in range(9)
    }
    assignments = {
        (row.scode.split(":")[0], row.cluster_id)
        for row in cluster_devices(make_profiles(spark, codes_by_device)).collect()
    }
    assert sorted(cluster_id for _, cluster_id in assignments) == list(range(12))


def test_empty_cluster_is_reinitialized(spark):
    profile_counts = {"ab": 5, "ac": 5, "bd": 2, "ce": 2, "be": 2, "cd": 2}
    codes_by_device = {
        f"{codes}{copy}": codes
        for codes, copies in profile_counts.items()
        for copy in range(copies)
    }
    assert {
        row.cluster_id
        for row in cluster_devices(
            make_profiles(spark, codes_by_device), clusters=3
        ).collect()
    } == {0, 1, 2}


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    rows = (
        cluster_devices(make_profiles(spark, {"1": "ab", "2": "ab", "3": "c"}))
        .sort("scode")
        .collect()
    )
    assert rows[0].cluster_id == rows[1].cluster_id != rows[2].cluster_id
    assert [row.distance for row in rows] == pytest.approx([0, 0, 0], abs=1e-12)


def test_propagation_matches_power_iteration(spark, held):
    codes_by_device = held | {"island": {"own code"}}
    ids = list(codes_by_device)
    codes = sorted(set().union(*codes_by_device.values()))
    seeds = [adid(0), adid(4), adid(5)]
    incidence = np.array(
        [[code in codes_by_device[scode] for code in codes] for scode in ids],
        dtype=float,
    )
    scores = seed_scores = np.isin(ids, seeds) / len(seeds)
    for _ in range(10):
        scores = (
            0.85
            * incidence
            @ (incidence.T @ (scores / incidence.sum(axis=1)) / incidence.sum(axis=0))
            + 0.15 * seed_scores
        )
    actual = propagate_scores(
        make_profiles(spark, codes_by_device),
        make_devices(spark, [*seeds, *seeds, "without a profile"]),
    )
    assert dict(collect_unique_rows(actual, "scode", "score")) == pytest.approx(
        dict(zip(ids, scores)), rel=1e-9
    )


def test_propagation_without_seeds_returns_zero_scores(spark):
    scores = propagate_scores(
        make_profiles(spark, {"a": "x"}), make_devices(spark, []), passes=2
    )
    assert collect_unique_rows(scores) == {("a", False, 0.0)}


def get_recommendations(spark, categories_by_device, **options) -> dict[str, list]:
    history = [
        (scode, dict.fromkeys(keys, 0), None, "20230730")
        for scode, keys in categories_by_device.items()
    ]
    edge_case_rows = [
        ("untyped", {-1: 1}, None, "20230730"),
        (adid(-1), None, {5: 1}, "20230730"),
    ]
    recommendations = defaultdict(list)
    for row in (
        recommend_categories(
            table(spark, "activity", history * 2 + edge_case_rows), **options
        )
        .sort("position")
        .collect()
    ):
        recommendations[row.scode].append(row)
    return recommendations


def test_recommendations_beat_popularity_baseline_on_held_out_category(spark):
    rng, seen, held_out = random.Random(8), {}, {}
    for number in range(300):
        held_out[adid(number)], *keys = (
            100 * (number % 5) + key for key in rng.sample(range(1, 12), 5)
        )
        seen[adid(number)] = {100 * (number % 5), *keys}
    recommendations = get_recommendations(spark, seen, size=5, tastes=8)
    by_popularity = sorted(
        set().union(*seen.values()),
        key=lambda key: -sum(key in keys for keys in seen.values()),
    )

    for scode, rows in recommendations.items():
        assert [row.position for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.category_key))
        assert len({row.category_key for row in rows} - seen[scode]) == 5
    hits = sum(
        held_out[scode] in [row.category_key for row in recommendations[scode]]
        for scode in seen
    )
    baseline_hits = sum(
        held_out[scode] in [key for key in by_popularity if key not in seen[scode]][:5]
        for scode in seen
    )
    assert hits > max(2 * baseline_hits, len(seen) / 2)


def test_recommendation_count_is_limited_by_unseen_categories(spark):
    recommendations = get_recommendations(spark, {ZERO_ID: {1, 2, 2**40}, adid(1): {1}})
    assert {
        scode: {row.category_key for row in rows}
        for scode, rows in recommendations.items()
    } == {adid(1): {2, 2**40}}


def test_suggestions_return_remaining_topic_codes_excluding_keyword_matches(
    spark, held
):
    codes = sum(TOPICS.values(), [])
    dictionary = make_dictionary(
        spark, *(entry(code, label="tea" if code == "c2" else None) for code in codes)
    )
    rules = table(
        spark,
        "segment_rules",
        [
            make_code_rule("c", ["c0", "c1"], words=["tea"]),
            make_code_rule("no words", ["a0"]),
        ],
    )
    suggestions = suggest_segments(
        rules, dictionary, make_profiles(spark, held | {ZERO_ID: codes}), size=5
    )
    assert collect_unique_rows(suggestions, "custom_segment", "segment") == {
        ("c", code) for code in TOPICS["c"][3:]
    }


def test_slowly_converging_logistic_regression_reaches_tolerance(spark, monkeypatch):
    models, original_fit = [], LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[-1],
    )
    monkeypatch.setattr(classifiers, "RIDGE_PENALTY", 0.01)
    monkeypatch.setattr(classifiers, "TOLERANCE", 1e-6)
    # The code lists are prefixes of one another, which makes the features nearly collinear.
    codes_by_device = {
        adid(number): [str(code) for code in range(number % 60 + 1)]
        for number in range(1, 301)
    }
    classifiers.with_probability(
        make_profiles(spark, codes_by_device).coalesce(1), size("segment_list") % 6 < 3
    )
    *_, previous_loss, final_loss = models[0].summary.objectiveHistory
    assert models[0].summary.totalIterations > 50 and previous_loss - final_loss < 1e-6
