"""Compare the mining operators with brute-force results, including duplicate profiles and one with every segment."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from audiloom.operators.bundles import connected_components, segment_bundles
from audiloom.operators.cooccurrence import pair_counts
from audiloom.operators.itemsets import frequent_segment_sets
from audiloom.operators.reach import greedy_reach_plan
from audiloom.operators.similar_devices import find_similar_devices
from audiloom.sources.literals import create_local_df
from tests.builders import make_device_segments, make_profiles, collect_unique_rows

# The last two codes sort differently by code point than by UTF-16 code unit.
CODES = [*"abcdefg", "10", "9", "ｚ", "👟"]


@pytest.fixture(scope="module")
def held():
    rng = random.Random(4)
    devices = {f"d{i}": set(rng.sample(CODES, rng.randint(1, 5))) for i in range(50)}
    return (
        devices
        | {f"copy{i}": set("abcde") for i in range(4)}
        | {"shared id": set(CODES)}
    )


def count_itemsets(segments_by_device, size: int) -> Counter:
    return Counter(
        itemset
        for codes in segments_by_device.values()
        for itemset in itertools.combinations(sorted(codes), size)
    )


@pytest.mark.parametrize("min_shared", [1, 2, 6])
def test_pair_counts(spark, held, min_shared):
    device_counts = count_itemsets(held, 1)
    expected = {
        (
            segment_a,
            segment_b,
            shared,
            device_counts[segment_a,],
            device_counts[segment_b,],
        )
        for (segment_a, segment_b), shared in count_itemsets(held, 2).items()
        if shared >= min_shared
    }
    assert (
        collect_unique_rows(pair_counts(make_profiles(spark, held), min_shared))
        == expected
    )


def test_pair_counts_do_not_depend_on_block_sizes(spark, held, monkeypatch):
    monkeypatch.setattr("audiloom.operators.cooccurrence.BLOCK_ENTRIES", 8)
    monkeypatch.setattr("audiloom.operators.cooccurrence.OUTPUT_BATCH_ROWS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    pairs = collect_unique_rows(
        pair_counts(make_profiles(session, held)), "segment_a", "segment_b", "shared"
    )
    assert pairs == {
        (*pair, shared) for pair, shared in count_itemsets(held, 2).items()
    }


@pytest.mark.parametrize(
    "min_share, threshold", [(Fraction(0), 4), (Fraction(1, 10), 6)]
)
def test_frequent_itemsets_match_brute_force_for_all_sizes(
    spark, held, min_share, threshold
):
    expected = {
        (itemset, support)
        for size in range(2, len(CODES) + 1)
        for itemset, support in count_itemsets(held, size).items()
        if support >= threshold
    }
    assert (
        collect_unique_rows(
            frequent_segment_sets(make_profiles(spark, held), 4, min_share)
        )
        == expected
    )


def test_greedy_reach_plan_stops_at_zero_marginal_gain(spark, held):
    candidates, uncovered, expected = CODES[2:], list(held.values()), []
    while gains := Counter(
        code for codes in uncovered for code in codes if code in candidates
    ):
        best = min(gains, key=lambda code: (-gains[code], code))
        uncovered = [codes for codes in uncovered if best not in codes]
        expected.append(
            (len(expected) + 1, best, gains[best], len(held) - len(uncovered))
        )
    candidates_df = create_local_df(
        spark, [(code,) for code in [*candidates, *candidates, None]], "segment string"
    )
    assert collect_unique_rows(
        greedy_reach_plan(make_device_segments(spark, held), candidates_df, steps=20)
    ) == set(expected)


def test_connected_components_use_smallest_node_as_root_of_long_chains(spark):
    nodes = random.Random(5).sample([f"n{i:03d}" for i in range(150)], 150)
    chains = [nodes[:100], sorted(nodes[100:148]), nodes[148:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in itertools.pairwise(chain)
    ]
    expected = {
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    }
    assert (
        collect_unique_rows(
            connected_components(
                create_local_df(spark, edges, "node string, root string")
            )
        )
        == expected
    )


def test_bundle_edges_require_min_shared_devices_and_min_overlap_ratio(spark):
    groups = [
        ("ab", 3),
        ("bc", 3),
        ("cd", 2),
        ("ef", 3),
        ("f", 27),
        ("gh", 3),
        ("h", 28),
    ]
    profiles = make_profiles(
        spark, {f"{codes}{i}": codes for codes, size in groups for i in range(size)}
    )
    bundles = {
        (code, bundle[0], len(bundle))
        for bundle in ("abc", "d", "ef", "g", "h")
        for code in bundle
    }
    assert collect_unique_rows(segment_bundles(profiles)) == bundles


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2)])
def test_similar_devices_match_brute_force_jaccard_across_profile_lengths(
    spark, threshold
):
    rng = random.Random(6)
    all_codes = [f"s{i}" for i in range(260)]
    devices = {}
    for length in (1, 2, 3, 9, 12, 22, 24, 27, 32, 90, 96, 105, 128):
        base_codes = rng.sample(all_codes, length)
        for variant in range(10):
            num_edits = rng.randint(0, length // 3 + 1) if variant > 2 else 0
            num_dropped = min(rng.randint(0, num_edits), length - 1)
            retained_codes = rng.sample(base_codes, length - num_dropped)
            devices[f"{length}-{variant}"] = {
                *retained_codes,
                *rng.sample(all_codes, num_edits - num_dropped),
            }
    expected = {
        (device_a, device_b, len(codes_a & codes_b) / len(codes_a | codes_b))
        for (device_a, codes_a), (device_b, codes_b) in itertools.combinations(
            sorted(devices.items()), 2
        )
        if min(len(codes_a), len(codes_b)) >= 2
        and Fraction(len(codes_a & codes_b), len(codes_a | codes_b)) >= threshold
    }
    assert (
        collect_unique_rows(
            find_similar_devices(make_profiles(spark, devices), threshold, min_codes=2)
        )
        == expected
    )
