import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from audiloom.llm.chunk_dedup import remove_repeated_passages
from audiloom.llm.gear_chunks import SHIFT, ChunkedTexts, gear_hashes
from audiloom.llm.queries import deduplicated_passages
from audiloom.llm.tables import read_table
from audiloom.sources.scratch import materialize
from tests.builders import get_query_plan
from tests.llm.corpora import (
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)


def chunk_text(text):
    return ChunkedTexts.of(pa.array([text]), 51)


def reference_chunk_dedup(texts):
    """Yield each text with all previously seen 51-word n-grams removed, using brute force."""
    seen = set()
    for text in texts:
        removed_offsets, words = set(), list(
            re.finditer(r"[⺀-鿿]|[^\s⺀-鿿]+", text, re.ASCII)
        )
        for start in range(len(words) - 50):
            ngram = tuple(word[0] for word in words[start : start + 51])
            if ngram in seen:
                removed_offsets.update(
                    range(words[start].start(), words[start + 50].end())
                )
            seen.add(ngram)
        yield "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )


def make_short_words(seed, num_words, num_chars):
    """Generate `num_words` random words totalling exactly `num_chars` characters, including spaces."""
    rng, (word_length, remainder) = Random(seed), divmod(
        num_chars - num_words + 1, num_words
    )
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé漢😀", k=word_length + (i < remainder)))
        for i in range(num_words)
    )


def unspaced(seed, num_chars):
    return "".join(map(chr, Random(seed).choices(range(0x4E00, 0x4F00), k=num_chars)))


def run_chunk_dedup(spark, texts):
    rows = collect_and_check_extra_columns(
        remove_repeated_passages(documents(spark, list(enumerate(texts))))
    )
    return sorted(rows, key=lambda row: row.doc_id)


def test_gear_hashes_match_reference_rolling_hash():
    gears = np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    rolling_hash = 0
    expected = []
    for gear in gears.tolist():
        rolling_hash = ((rolling_hash << SHIFT) + gear) % 2**64
        expected.append(rolling_hash)
    assert gear_hashes(gears).tolist() == expected


@pytest.mark.parametrize(
    "text", [prose(2, 2000), unspaced(0, 2000)], ids=["spaced", "unspaced"]
)
def test_chunks_are_contiguous_and_each_window_contains_its_anchor(text):
    chunked = chunk_text(text)
    starts, ends = np.repeat(
        chunked.chunks, np.diff(chunked.runs, append=len(chunked.windows)), axis=1
    )
    assert len(chunked.windows) == 1950 and np.all(
        (chunked.windows <= starts) & (ends <= chunked.windows + 51)
    )
    assert np.array_equal(chunked.chunks[0, 1:], chunked.chunks[1, :-1])
    assert (
        np.diff(chunked.chunks, axis=0).max() <= 22
        and np.diff(chunked.chunks, axis=0).mean() > 9
    )


def test_insertion_changes_only_nearby_chunks():
    text = prose(4, 2000)
    before, after = (
        set(chunk_text(variant).chunk_digests())
        for variant in (text, f"{text[:700]} inserted {text[700:]}")
    )
    assert 0 < len(before - after) <= 4


def test_removes_later_occurrences_and_preserves_other_text(spark):
    passages = [prose(f"shared {i}", 55) for i in range(10)]
    texts = [
        f"{prose(i, 20 + i)} {passages[i % 10]} {prose(f'end {i}')}" for i in range(60)
    ]
    texts += [texts[3], f"{prose('own', 60)} between {prose('own', 60)}"]
    input_rows = with_edge_case_rows(list(enumerate(texts)))
    rows = collect_and_check_extra_columns(
        remove_repeated_passages(documents(spark, input_rows))
    )
    passage_rows = sorted(
        (row for row in rows if row.doc_id in range(len(texts))),
        key=lambda row: row.doc_id,
    )

    assert [row.text for row in passage_rows] == list(reference_chunk_dedup(texts))
    assert [row.removed_chars > 0 for row in passage_rows] == [False] * 10 + [True] * 52
    assert passage_rows[60].text == "" and passage_rows[60].removed_spans == [
        (0, len(texts[3]))
    ]
    assert all(
        row.n_chars == len(texts[row.doc_id]) - row.removed_chars
        for row in passage_rows
    )
    assert len(rows) == len(input_rows)
    assert {(row.doc_id, row.text) for row in rows if row not in passage_rows} == set(
        with_edge_case_rows([])
    )


def test_removes_entire_51_word_duplicate_regardless_of_word_length(spark):
    passages = [
        make_short_words(length, 51, length)
        for length in [101, 130, 170, *range(200, 281)]
    ]
    texts = [
        f"{prose(i, 30)} {passage} {prose(f'end {i}', 30)}"
        for i, passage in enumerate(passages * 2)
    ]
    rows = run_chunk_dedup(spark, texts)

    assert [row.removed_chars > 0 for row in rows] == [False] * len(passages) + [
        True
    ] * len(passages)
    assert all(
        row.removed_chars >= len(passage)
        for row, passage in zip(rows[len(passages) :], passages, strict=True)
    )
    assert [row.text for row in rows] == list(reference_chunk_dedup(texts))


def test_detects_duplicate_whose_parts_first_occur_in_other_documents(spark):
    words = make_short_words("parts", 51, 101).split()
    texts = [
        " ".join(words[:50]),
        " ".join(words[1:]),
        f"one {' '.join(words)} two",
        "\n".join(["x", *words, "y"]),
    ]
    assert [row.text for row in run_chunk_dedup(spark, texts)] == [*texts[:3], "x\n\ny"]


def test_matches_brute_force_on_spliced_and_periodic_texts(spark):
    rng = Random(0)
    word_lists = [
        prose("stock", 200).split(),
        ["so"] * 200,
        ["a", "b", "c"] * 70,
        prose("loop", 20).split() * 10,
    ]

    def sample_excerpt():
        return " ".join(
            rng.choice(word_lists)[rng.randrange(100) :][: rng.randrange(90)]
        )

    texts = ["la " * 52] + [
        " ".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(150)
    ]
    rows = run_chunk_dedup(spark, texts)
    assert [row.text for row in rows] == list(reference_chunk_dedup(texts))
    assert all(
        row.removed_chars == len(texts[row.doc_id]) - len(row.text) for row in rows
    )


@pytest.mark.parametrize("slice_rows", [1, 7])
def test_splitting_skewed_digests_does_not_change_result(spark, slice_rows):
    common_passage = prose("everywhere", 70)
    phrase = prose("phrase", 40)
    texts = [
        f"{prose(i, 30)} {phrase if i % 3 else common_passage} {prose(f'end {i}', 30)}"
        for i in range(60)
    ]
    texts += [prose("copied")] * 30 + ["la " * 200, prose("one row, many times")]
    input_rows = [
        *enumerate(texts),
        *[(len(texts) - 1, texts[-1])] * 20,
        *[(3, texts[3])] * 20,
    ]
    rows = remove_repeated_passages(
        documents(spark, input_rows), slice_rows=slice_rows
    ).collect()
    expected = list(reference_chunk_dedup(texts))
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(
        (doc_id, expected[doc_id]) for doc_id, _ in input_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_treats_each_cjk_character_as_a_word(spark):
    texts = [
        unspaced(1, 80),
        f"前{unspaced(1, 80)[:51]}後",
        f"前{unspaced(1, 80)[10:60]}後",
    ]
    assert [row.text for row in run_chunk_dedup(spark, texts)] == [
        texts[0],
        "前後",
        texts[2],
    ]


def test_shuffles_texts_only_for_bucketing_when_broadcast_is_disabled(
    spark, monkeypatch
):
    session, plans = spark.newSession(), []

    def materialize_spy(df, purpose):
        if purpose == "sliced-rows":
            plans.append(get_query_plan(df))
        return materialize(df, purpose)

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("audiloom.operators.frames.BROADCAST_BYTES", -1)
    monkeypatch.setattr("audiloom.llm.joins.materialize", materialize_spy)
    result = remove_repeated_passages(
        documents(session, [(n, f"{prose(n)} {prose('shared')}") for n in range(4)])
    )
    for plan in (plans[-1], get_query_plan(result)):
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    texts = [
        row.text
        for row in read_table(spark, sf_dir, "documents").orderBy("doc_id").collect()
    ]
    rows = sorted(deduplicated_passages(spark, sf_dir).collect())
    assert [row.text for row in rows] == list(reference_chunk_dedup(texts))
    assert [row.has_repeats for row in rows] == [
        row.text != text for row, text in zip(rows, texts)
    ]
