import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from audiloom.llm import perfect_hash
from audiloom.llm.divergence import audit_sources, shares
from audiloom.llm.perfect_hash import PerfectHash, build_shard, shard_id
from audiloom.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from audiloom.llm.term_counts import TermCountConfig
from audiloom.sources.literals import create_local_df
from tests.llm.corpora import (
    assert_matches_reference_sql,
    documents,
    prose,
    with_edge_case_rows,
)


def reference_divergence_audit(docs, top_k):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for row in docs.select("lang", "source", "text").fillna("").collect():
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", row.text)
        ]
        term_counts[row.lang][row.source].update(terms)
        doc_freqs[row.lang].update(set(terms))
    for lang, counts_by_source in term_counts.items():
        vocabulary = [term for term, count in doc_freqs[lang].items() if count >= 3]

        def compute_distribution(counts):
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }

        lang_dist, source_dists = compute_distribution(
            sum(counts_by_source.values(), Counter())
        ), {
            name: compute_distribution(source_counts)
            for name, source_counts in counts_by_source.items()
        }
        for source, p in source_dists.items():
            pairs = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for name, q in source_dists.items()
                if name != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in lang_dist.items()
                if counts_by_source[source][t] and p[t] > q
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, top_k)):
                ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[
                    :limit
                ]
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                )


def test_perfect_hash_assigns_unique_slots_to_known_keys_only(spark):
    keys_df = create_local_df(spark, [(f"wörd{i}",) for i in range(5000)], "key string")
    sharded_rows = keys_df.withColumn("shard", shard_id("key", 3)).collect()
    shards = [
        pa.array([row.key for row in sharded_rows if row.shard == shard])
        for shard in range(3)
    ]
    built_shards = [build_shard(keys) for keys in shards]
    ordered_keys = pa.concat_arrays(
        [keys.take(order) for keys, (order, _) in zip(shards, built_shards)]
    )
    hash_table = PerfectHash([levels for _, levels in built_shards], ordered_keys)
    assert hash_table.slots(ordered_keys).tolist() == list(range(5000))
    assert set(
        hash_table.slots(pa.array([f"word{i}" for i in range(5000)] + [""]))
    ) == {-1}
    assert (
        8 * sum(len(level) for _, levels in built_shards for level in levels) < 4 * 5000
    )
    assert PerfectHash([], pa.array([], pa.string())).slots(
        ordered_keys[:2]
    ).tolist() == [-1, -1]


def test_perfect_hash_resolves_collisions_and_rejects_duplicate_keys(monkeypatch):
    original_hashes = perfect_hash._hashes
    monkeypatch.setattr(
        perfect_hash,
        "_hashes",
        lambda keys, level: original_hashes(keys, level) * np.uint64(level > 0),
    )
    keys = pa.array(list("abcdefgh"))
    order, levels = build_shard(keys)
    assert PerfectHash([levels], keys.take(order)).slots(
        keys.take(order)
    ).tolist() == list(range(8))
    with pytest.raises(ValueError):
        build_shard(pa.array(["a", "a"]))


def test_shares_are_exact_when_product_overflows_int64():
    counts = [0, 10**10 + 7, 3 * 10**14 + 1]
    total = 9 * 10**14 + 11
    assert shares(np.array(counts), total).tolist() == [
        1 + 10**9 * (count + 1) // total for count in counts
    ]


@pytest.mark.parametrize(
    ("counting", "panel_sources"),
    [
        (TermCountConfig(), 32),
        (TermCountConfig(shard_keys=50, broadcast_bytes=1500, fan_in=2), 2),
        (TermCountConfig(shard_keys=200, broadcast_bytes=0), 32),
    ],
    ids=["all broadcast", "rare terms joined", "nothing broadcast"],
)
def test_edge_case_rows_match_reference_for_each_join_strategy(
    spark, counting, panel_sources
):
    sources = ["hot"] * 4 + ["books", "Ünï", "", None, "a b"]
    rows = [
        (doc_id, f"{prose(doc_id)} R2D2 it's", sources[doc_id % 9])
        for doc_id in range(150)
    ]
    rows += [
        (200, "12 34", "digits"),
        (202, None, "silent"),
        (301, "alone", "x"),
        (302, "apart", "y"),
    ]
    lang = when(col("doc_id").isin(301, 302), "too few").when(
        col("doc_id") % 2 == 0, "en"
    )
    docs = (
        documents(spark, with_edge_case_rows(rows))
        .withColumns({"lang": lang, "key": lit(1)})
        .repartition(5)
    )
    audit_df = audit_sources(docs, 7, counting, panel_sources)
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        reference_divergence_audit(docs, 7)
    )
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]


def test_injected_term_ranks_first_and_its_source_diverges_most(spark):
    rows = [
        (n, prose(n) + " Casino casino" * (n % 3 == 0), ["spam", "news", "blog"][n % 3])
        for n in range(300)
    ]
    audit_df = audit_sources(documents(spark, rows)).filter("rank = 1")
    top_items = {(row.source, row.part): row.item for row in audit_df.collect()}
    assert (
        top_items["spam", "term"] == "casino"
        and top_items["news", "pair"] == top_items["blog", "pair"] == "spam"
    )


def test_empty_table_returns_no_rows(spark):
    assert audit_sources(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_reference_sql(
        source_divergence(spark, data_dir), SOURCE_DIVERGENCE_SQL, data_dir
    )
