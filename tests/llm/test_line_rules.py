import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, concat_ws, lit, translate, when

from audiloom.llm.line_rules import LineRules, apply_line_rules, hash_lines
from audiloom.llm.queries import LINE_RULE_VERDICTS_SQL, line_rule_verdicts
from tests.llm.corpora import (
    assert_matches_reference_sql,
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_line_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "😀#\t", " \n"], k=length))
        for length in range(80)
    ]
    input_rows = with_edge_case_rows(list(enumerate([*texts, "so " * 30_000])))
    rows = collect_and_check_extra_columns(
        apply_line_rules(
            documents(spark, input_rows).withColumnRenamed("lang", "n_words")
        )
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        expected = reference_line_statistics(row.text or "")
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == expected
        assert row.base_failed == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert not (row.kept and row.base_failed)


def test_line_frequency_counts_distinct_documents_per_host(spark):
    unique_lines = [" ".join(prose(doc_id, 20).split()) for doc_id in range(9)]
    boilerplate = " ".join(prose("legal", 60).split())
    rows = [
        (doc_id, f"Page {doc_id} of  12\n{unique_lines[doc_id]}\n\nPAGE 7 of 9", "a")
        for doc_id in range(3)
    ]
    rows += [(3, f"Page 1 of 2\nPage 2 of 2\n{unique_lines[3]}", "b")] * 3
    rows += [
        (doc_id, f"{unique_lines[doc_id]}\n{boilerplate}", None)
        for doc_id in (4, 5, 6, 6)
    ]
    result_rows = collect_and_check_extra_columns(
        apply_line_rules(documents(spark, rows), rules=LineRules(max_documents=2))
    )
    assert sorted(
        (row.doc_id, row.removed_lines, row.removed_words, row.kept, row.clean_text)
        for row in result_rows
    ) == [
        *((doc_id, 2, 8, True, f"{unique_lines[doc_id]}\n") for doc_id in range(3)),
        *[(3, 0, 0, True, rows[3][1])] * 3,
        *((doc_id, 1, 60, False, unique_lines[doc_id]) for doc_id in (4, 5, 6, 6)),
    ]


@pytest.mark.parametrize(("size", "limit"), [(2_000, 10), (30_000, 100)])
def test_frequency_threshold_scales_with_host_size_up_to_cap(
    spark, tmp_path, size, limit
):
    id_col = col("id")
    unique_line = translate(id_col.cast("string"), "0123456789", "abcdefghij")
    frequent_line = when(
        id_col <= limit, "one two three four five six seven eight nine ten"
    )
    borderline_line = when(id_col >= size - limit, "just rare enough")
    text = concat_ws("\n", unique_line, frequent_line, borderline_line).alias("text")
    docs = spark.range(size).select(
        id_col.alias("doc_id"), text, lit("large").alias("source")
    )
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    docs.limit(0).toPandas().to_parquet(tmp_path / "benchmark.parquet")

    result_df = line_rule_verdicts(spark, str(tmp_path))
    modified_rows = (
        result_df.where("removed_lines > 0")
        .select("doc_id", "removed_words", "base_failed", "kept")
        .collect()
    )
    assert sorted(modified_rows) == [
        (doc_id, 10, False, False) for doc_id in range(limit + 1)
    ]
    assert_matches_reference_sql(result_df, LINE_RULE_VERDICTS_SQL, tmp_path)


def test_empty_table_returns_no_rows_and_plan_has_no_python_udfs(spark):
    docs = documents(spark, [])
    result_df = apply_line_rules(docs)
    assert result_df.collect() == []
    for df in (result_df, hash_lines(docs)):
        assert not re.search(
            "Python|Arrow|Pandas|in_blocks",
            df._jdf.queryExecution().analyzed().toString(),
        )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_reference_sql(
        line_rule_verdicts(spark, data_dir), LINE_RULE_VERDICTS_SQL, data_dir
    )
