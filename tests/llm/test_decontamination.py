import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from audiloom.llm.benchmark_windows import FIRST_WORD_ID, BenchmarkPart
from audiloom.llm.decontamination import (
    OverlapConfig,
    remove_overlap,
    drop_contaminated,
    find_overlap,
)
from audiloom.llm.fm_index import FMIndex, suffix_array
from audiloom.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from audiloom.llm.words import Words
from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize
from tests.builders import get_query_plan
from tests.llm.corpora import (
    assert_matches_reference_sql,
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text, items):
    item_ids_by_window = defaultdict(set)
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window[words[start : start + 13]].add(item_id)
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_window)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ids_by_window:
                hit_positions |= set(range(start, start + size))
                matched_ids |= item_ids_by_window[words[start : start + size]]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("alphabet", [1, 2, 5, 70_000])
def test_fm_index_matches_linear_scan(alphabet):
    rng = Random(alphabet)
    symbols = [rng.randint(1, alphabet) for _ in range(150)] * 2
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FMIndex(np.array(symbols), sample_rate=7)
    indexed_phrases = [
        symbols[start : start + rng.randint(1, 9)] for start in range(0, 300, 13)
    ]
    for phrase in [*indexed_phrases, [alphabet + 1], [0]]:
        length = np.array([len(phrase)])
        expected = [
            start
            for start in range(300)
            if symbols[start : start + len(phrase)] == phrase
        ]
        assert (
            sorted(index.locate(*index.search(np.array(phrase), length, length)[:2]))
            == expected
        )


@pytest.mark.parametrize("vocabulary", [2, 6, 5000])
def test_skip_search_matches_exhaustive_search_with_fewer_probes(
    vocabulary, monkeypatch
):
    rng = Random(vocabulary)
    shard = [f"w{rng.randrange(vocabulary)}" for _ in range(20_000)]

    def make_item():
        overlap = shard[rng.randrange(19_000) :][
            : rng.choice([0, 0, 0, 11, 12, 13, 14, 30])
        ]
        prefix, suffix = (
            rng.choices(shard, k=rng.randrange(min_length, 150))
            for min_length in (0, 13)
        )
        return prefix + overlap + suffix

    items = [make_item() for _ in range(200)]
    shard_windows = {tuple(shard[start : start + 13]) for start in range(len(shard))}
    item_windows = [
        (item_id, tuple(item[start : start + 13]))
        for item_id, item in enumerate(items)
        for start in range(len(item) - 12)
    ]
    words = Words.of(pa.array([" ".join(shard)]))
    probe_counts = []
    index = FMIndex(words.ids + FIRST_WORD_ID)
    monkeypatch.setattr(
        index,
        "search",
        lambda *args: probe_counts.append(len(args[1])) or FMIndex.search(index, *args),
    )
    part = BenchmarkPart.of(
        pa.table({"item_id": range(200), "text": list(map(" ".join, items))}), 13
    )
    matched_ids = part.search(index, words.vocabulary).item_ids.to_pylist()
    assert sorted(matched_ids) == [
        item_id for item_id, window in item_windows if window in shard_windows
    ]
    assert (
        sum(probe_counts) <= len(item_windows) * {2: 1, 6: 0.3, 5000: 0.15}[vocabulary]
    )


@pytest.mark.parametrize(
    "rule",
    [
        OverlapConfig(),
        OverlapConfig(shard_bytes=700, part_bytes=200, benchmark_bytes=500),
    ],
)
def test_overlap_matches_brute_force(spark, rule):
    long_text = prose("item", 30)
    other_text = prose("other", 20)
    items = [
        (10, long_text),
        (9, long_text),
        (9, long_text),
        (2, other_text),
        (3, "Two, WORDS"),
        (4, ""),
        (5, None),
        (None, "one"),
    ]
    first_half, second_half = (
        " ".join(part) for part in (other_text.split()[:10], other_text.split()[10:])
    )
    texts = [
        f"{prose(1)} {long_text} {other_text}",
        long_text.replace(" ", " -- "),
        first_half,
        second_half,
        f"{prose(2, 700)} {other_text}",
    ]
    texts += [
        "two words " + "x " * 38,
        "two words " + "x " * 39,
        " ".join(long_text.split()[3:15]),
    ]
    input_rows = with_edge_case_rows(list(enumerate(texts)))
    rows = collect_and_check_extra_columns(
        find_overlap(documents(spark, input_rows), make_benchmark(spark, items), rule)
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == reference_contamination(row.text, items)


def test_batched_benchmark_materializes_only_hits(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr("audiloom.llm.decontamination.materialize", materialize_spy)
    passage = prose("passage", 60).split()
    items = [
        (start, " ".join(passage[start : start + 20])) for start in range(0, 41, 5)
    ]
    docs = documents(
        spark,
        [
            *((doc_id, prose(doc_id)) for doc_id in range(20)),
            *[(20, " ".join(passage))] * 2,
        ],
    )
    overlap_df = find_overlap(
        docs, make_benchmark(spark, items), OverlapConfig(benchmark_bytes=600)
    ).filter("n_hit > 0")
    assert [
        (row.n_hit, len(row.spans), len(row.item_ids))
        for row in collect_and_check_extra_columns(overlap_df)
    ] == [(60, 1, 9)] * 2
    assert materialized_dfs and all(
        hits_df.columns == ["document", "found"] and hits_df.count() <= 2
        for hits_df in materialized_dfs
    )


def test_benchmark_parts_share_one_scan_and_one_index(spark, monkeypatch):
    monkeypatch.delattr("audiloom.llm.decontamination.materialize")
    benchmark_df = make_benchmark(
        spark, [(item_id, prose(item_id, 20)) for item_id in range(6)]
    )
    docs = documents(spark, [(1, " ".join(prose(item_id, 20) for item_id in range(6)))])
    overlap_df = find_overlap(docs, benchmark_df, OverlapConfig(part_bytes=300))
    assert get_query_plan(overlap_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(overlap_df)
    assert [(row.n_hit, row.item_ids) for row in overlap_df.collect()] == [
        (120, list("012345"))
    ]


def test_spans_are_merged_and_removed_by_code_point_offset(spark):
    docs = documents(
        spark, [(1, "é😀 ab: cd, ef! é ab cd"), (2, "ab cd"), (3, None), (4, "clean")]
    )
    benchmark_df = make_benchmark(spark, [(1, "ab cd"), (2, "cd ef")])
    assert [
        row.text
        for row in sorted(
            collect_and_check_extra_columns(remove_overlap(docs, benchmark_df))
        )
    ] == ["é😀 ! é ", "", None, "clean"]
    assert (
        sorted(drop_contaminated(docs, benchmark_df).collect())
        == sorted(docs.collect())[2:]
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 2
    assert (
        find_overlap(
            docs.limit(0), make_benchmark(spark, [(1, "some words")])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_reference_sql(
        benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
    )
