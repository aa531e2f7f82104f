import json
import tracemalloc
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from audiloom.llm.queries import TOKENIZER, token_counts
from audiloom.llm.token_counts import TokenCounter, count_tokens, resolve_tokenizer_path
from tests.llm.corpora import (
    collect_and_check_extra_columns,
    documents,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *"aZs19.,!$)×'\n\t\r\x0b\x1c\x85\u00a0\u2003\u0301ßİΣéǅŉКд漢😀\u1100\u1161",
    *[
        " ",
        " ",
        " ",
        "the",
        "Tion",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "<|",
        "|>",
    ],
]


def reference_token_counts(name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_adversarial_texts(name):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(4000)
    ]
    texts += [
        " ".join(chr(code_point) * 2 for code_point in range(start, start + 16))
        for start in range(0, 0x600, 16)
    ]
    counter = TokenCounter.prove(resolve_tokenizer_path(name))
    assert counter.cuts_at_words and counter.spelling
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        name, texts
    )


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges(tmp_path):
    model = {
        "type": "BPE",
        "vocab": {"a": 0, "b": 1, "c": 2, " ": 3, "ab": 4, "abc": 5},
        "merges": [["a", "b"]],
    }
    (tmp_path / "small.json").write_text(json.dumps({"version": "1.0", "model": model}))
    counter = TokenCounter.prove(tmp_path / "small.json")
    assert counter.whole_tokens == {"a", "b", "c", " ", "ab"}
    assert not counter.cuts_at_words
    assert counter.count(pa.array(["ab", "abc", "", "ab abc"])).tolist() == [1, 2, 0, 4]


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    counter = TokenCounter.prove(resolve_tokenizer_path(TOKENIZER))
    docs = documents(spark, with_edge_case_rows([]))
    rows = collect_and_check_extra_columns(
        count_tokens(docs.withColumnRenamed("lang", "n_tokens"), counter)
    )
    assert len(rows) == len(with_edge_case_rows([]))
    assert [row.n_tokens for row in rows] == reference_token_counts(
        TOKENIZER, [row.text for row in rows]
    )
    assert [row.n_bytes for row in rows] == [
        len((row.text or "").encode()) for row in rows
    ]
    assert count_tokens(docs.limit(0), counter).collect() == []


def test_token_counts_query_matches_reference_tokenizer(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    counts = zip(
        docs["doc_id"],
        docs["text"],
        reference_token_counts(TOKENIZER, docs["text"]),
        strict=True,
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in counts
    ]
    assert sorted(token_counts(spark, str(data_root / "sf0.001")).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batched_bpe_counts_match_per_word_tokenization(name):
    counter = TokenCounter.prove(resolve_tokenizer_path(name))
    rng = Random(0)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 40)))
        for alphabet in ["a", "ab.", "etaonisĠ"] * 3000
    ]
    reference = Tokenizer.from_str(counter.definition).model
    assert counter.merges.count([*words, "a漢b"]).tolist() == [
        len(reference.tokenize(word)) for word in words
    ] + [-1]


def test_counting_and_caching_many_distinct_words_uses_bounded_memory():
    counter = TokenCounter.prove(resolve_tokenizer_path(TOKENIZER))
    rng = Random(0)
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(200))
        for _ in range(1000)
    ]
    batch = pa.array(texts)
    tracemalloc.start()
    try:
        counts = counter.count(batch)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 4 * batch.nbytes and peak_bytes < 12 * batch.nbytes
    assert (
        counts.tolist()
        == counter.count(batch).tolist()
        == reference_token_counts(TOKENIZER, texts)
    )


def test_cache_distinguishes_words_with_same_prefix_and_suffix():
    counter = TokenCounter.prove(resolve_tokenizer_path(TOKENIZER))
    words = [f"internat{middle}business" for middle in ("ional", "qzxjk", "aaaaa")]
    assert len(set(reference_token_counts(TOKENIZER, words))) > 1
    for texts in ([], [""], words[:1], words[1:], ["", *words]):
        assert counter.count(
            pa.array(texts, pa.string())
        ).tolist() == reference_token_counts(TOKENIZER, texts)
