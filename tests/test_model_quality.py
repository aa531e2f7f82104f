"""Check that the ML queries meet minimum quality thresholds on held-out data from the largest sample."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, map_keys

from audiloom.functions.identity import is_eligible
from audiloom.models.features import is_held_out
from audiloom.queries import learning
from audiloom.queries.profiles import base_profiles
from audiloom.queries.purchases import repeat_buyers_week
from audiloom.sources.inputs import Inputs


def browsing(spark, data_dir):
    activity = Inputs(spark, data_dir)["activity"].where(is_eligible(col("deviceid")))
    return activity.select(
        "deviceid", explode(map_keys("category_map")), col("day") > "20230730"
    )


def withheld_buyers(spark, data_dir):
    return repeat_buyers_week(spark, data_dir).where(is_held_out(col("scode")))


@pytest.fixture(scope="module")
def results(spark, data_root):
    queries = [
        learning.category_recommendations,
        learning.device_clusters,
        learning.purchase_propensity,
        learning.lookalike_audience,
        learning.gender_segment_fill,
        *(base_profiles, browsing, withheld_buyers),
    ]
    with ThreadPoolExecutor(4) as pool:
        pandas_dfs = pool.map(
            lambda query: query(spark, str(data_root / "sf0.1")).toArrow().to_pandas(),
            queries,
        )
        return dict(zip(queries, pandas_dfs, strict=True))


def test_purchase_propensity_meets_min_held_out_auc(results):
    held_out = results[learning.purchase_propensity].query("held_out")
    num_buyers = held_out.bought.sum()
    mann_whitney_u = (
        held_out.score.rank()[held_out.bought].sum() - num_buyers * (num_buyers + 1) / 2
    )
    assert mann_whitney_u / (num_buyers * (len(held_out) - num_buyers)) >= 0.63


def test_lookalike_audience_meets_min_held_out_recall(results):
    held_out_ids = set(results[withheld_buyers].scode) & set(
        results[base_profiles].scode
    )
    assert (
        len(held_out_ids & set(results[learning.lookalike_audience].scode))
        >= 0.15 * len(held_out_ids)
        > 0
    )


def test_gender_prediction_meets_min_held_out_accuracy(results):
    held_out = results[learning.gender_segment_fill].query("held_out")
    assert np.mean(held_out.predicted_segment == held_out.known_segment) >= 0.62


def test_cluster_inertia_is_below_single_cluster_baseline(results):
    profiles = results[base_profiles].segments.str.split(",")
    vector_sum = Counter()
    for codes in profiles:
        vector_sum.update(dict.fromkeys(codes, len(codes) ** -0.5))
    baseline_inertia = len(profiles) - sum(
        value**2 for value in vector_sum.values()
    ) / len(profiles)
    clusters = results[learning.device_clusters]
    assert (
        clusters.cluster_id.nunique() >= 10
        and clusters.distance.sum() <= 0.92 * baseline_inertia
    )


def test_recommendation_hit_rate_exceeds_popularity_baseline(results):
    train_keys = defaultdict(set)
    held_out_keys = defaultdict(set)
    for device, key, is_after_cutoff in results[browsing].itertuples(index=False):
        (held_out_keys if is_after_cutoff else train_keys)[device].add(key)
    device_counts = Counter(key for keys in train_keys.values() for key in keys)
    popular_keys = sorted(device_counts, key=lambda key: (-device_counts[key], key))
    recommendations = (
        results[learning.category_recommendations]
        .groupby("scode")
        .category_key.agg(set)
    )
    hits = sum(
        not held_out_keys[device].isdisjoint(recommendations[device])
        for device in train_keys
    )
    baseline_hits = sum(
        not held_out_keys[device].isdisjoint(
            islice((key for key in popular_keys if key not in keys), 10)
        )
        for device, keys in train_keys.items()
    )
    assert hits >= 1.15 * baseline_hits
