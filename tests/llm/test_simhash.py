import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, floor, spark_partition_id, when

from audiloom.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from audiloom.llm.golay import fuzzy_keys, nearby_codeword_indices
from audiloom.llm.queries import near_duplicates
from audiloom.llm.simhash import (
    SimHash,
    build_comparison_tiles,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from audiloom.sources.literals import create_local_df
from tests.builders import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_groups(fingerprints):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() < 4
        ),
    )


def test_fingerprints_match_reference_implementation():
    for text in [*EDGE_CASE_TEXTS[1:], "A b C d", prose(1), "so " * 70_000 + prose(2)]:
        assert SimHash().fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_each_word_has_one_or_six_nearby_golay_codewords():
    counts = (nearby_codeword_indices(np.arange(2048)) >= 0).sum(axis=1)
    assert Counter(counts.tolist()) == {1: 1 + 23 + 253, 6: 1771}


def test_fingerprints_within_hamming_distance_three_share_a_key():
    patterns = [
        sum(1 << bit for bit in bits)
        for distance in range(4)
        for bits in combinations(range(64), distance)
    ]
    error_masks = np.array(patterns, np.uint64).view(np.int64)
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, len(error_masks))
    composite_keys = [
        keys * len(error_masks) + row_indices
        for keys, row_indices in map(
            fuzzy_keys, (fingerprints, fingerprints ^ error_masks)
        )
    ]
    assert set(
        (
            np.intersect1d(*composite_keys, assume_unique=True) % len(error_masks)
        ).tolist()
    ) == set(range(len(error_masks)))
    assert len(composite_keys[0]) < 50 * len(error_masks)


def test_skewed_keys_preserve_connectivity_with_bounded_edge_count(spark):
    rng, fingerprints = Random(0), set()
    for centre in (rng.getrandbits(64) for _ in range(4)):
        bits = rng.sample(range(64), 22)
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6))))
            for _ in range(150)
        }
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(fingerprints_df, SimHash(slice_size=4)).collect()
    assert find_connected_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints
    )
    assert len(edges) < 8 * len(fingerprints)


def test_skewed_key_is_split_across_partitions(spark):
    key = when(col("id") < 300, -1).otherwise(floor(col("id") / 2))
    tiles = build_comparison_tiles(
        spark.range(901).select(key.alias("key"), col("id").alias("fingerprint")), 30
    )
    assert not re.search(r"hashpartitioning\(key#\d+L, \d+\)", get_query_plan(tiles))
    rows = tiles.withColumn("task", spark_partition_id()).collect()
    candidate_pairs = {
        (min(a, b), max(a, b))
        for row in rows
        for a in row.members
        for b in row.others
        if a != b
    }
    assert candidate_pairs == {
        *combinations(range(300), 2),
        *((first, first + 1) for first in range(300, 900, 2)),
    }
    assert max(len(side) for row in rows for side in (row.members, row.others)) < 60
    skewed_tiles_per_partition = Counter(
        row.task for row in rows if row.members[0] < 300
    )
    assert (
        max(skewed_tiles_per_partition.values())
        < skewed_tiles_per_partition.total() / 3
    )


def test_star_contraction_preserves_components_with_bounded_memory(monkeypatch):
    monkeypatch.setattr("audiloom.llm.components.HELD_LINKS", 40)
    edges = np.random.default_rng(0).integers(-200, 200, (2, 240))
    star_edges = [
        tuple(row.values())
        for batch in contract_to_stars(np.hsplit(edges, 24))
        for row in batch.to_pylist()
    ]
    assert find_connected_components(
        range(-200, 200), star_edges
    ) == find_connected_components(range(-200, 200), edges.T.tolist())


def test_path_and_star_graphs_converge_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    edges = [
        *pairwise(Random(0).sample(range(40), 40)),
        *((999, leaf) for leaf in range(100, 400)),
    ]
    roots = connected_components(
        create_local_df(
            session, [sorted(edge, reverse=True) for edge in edges], EDGE_SCHEMA
        )
    )
    assert sorted(roots.collect()) == [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = prose("original", 3000)
    rows = with_edge_case_rows(
        [(None, text), (7, text + " more"), (5, text), (5, text), (6, prose("other"))]
    )
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    expected = set(rows) - {
        (None, text),
        (7, text + " more"),
        (9001, ""),
        (9002, " \t\n"),
    }
    assert deduplicated.columns == docs.columns
    assert Counter(
        row[:2] for row in collect_and_check_extra_columns(deduplicated)
    ) == Counter(expected)


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    groups = find_near_duplicate_groups(set(fingerprints.values()))
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        near_duplicates(spark, str(data_root / "sf0.001")).collect()
    ) == sorted(expected)


def test_rejects_max_distance_above_three():
    with pytest.raises(ValueError, match="distance"):
        SimHash(max_distance=4)


def test_grouping_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (None, prose(1)),
        (7, prose(1)),
        (None, prose(2)),
        (8, None),
        (9, ""),
    ]
    groups = (
        near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(map(tuple, groups)) == Counter(
        [(5, 5), (5, 5), (None, 5), (7, 5), (None, None), (8, 8), (9, 8)]
    )
    assert near_duplicate_groups(documents(spark, [])).collect() == []
