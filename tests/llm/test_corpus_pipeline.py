from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

import corpus_pipeline
from audiloom.llm.tables import CORPUS_SCHEMAS, read_table
from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize
from tests.llm.corpora import (
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)


def write_corpus(spark, data_dir, rows, **tables):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    for name, table_rows in tables.items():
        create_local_df(spark, table_rows, CORPUS_SCHEMAS[name]).coalesce(
            1
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    benchmark_text = prose("question", 30)
    # The toxic words and the password are synthetic test data.
    rows = [
        (doc_id, prose(doc_id) + " zorp blarg" * 3 * (doc_id < 20), f"s{doc_id % 2}")
        for doc_id in range(160)
    ]
    rows += [
        (200, rows[50][1].replace(" ", "  ")),
        (201, f"{prose(201)} {benchmark_text}"),
        (202, "password = made-up-value"),
    ]
    labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(5, 120)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        with_edge_case_rows(rows),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = read_table(spark, data_dir, "documents")
    columns = docs.columns
    snapshots = [{row[:2] for row in with_edge_case_rows(rows)}]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), "stage")
        snapshots.append({row[:2] for row in collect_and_check_extra_columns(docs)})
    original, non_toxic, deduplicated, decontaminated, redacted, mixed = snapshots
    assert {doc_id for doc_id, _ in original ^ non_toxic} == set(range(20))
    assert {doc_id for doc_id, _ in non_toxic ^ deduplicated} == {200, 9001, 9002}
    assert {doc_id for doc_id, _ in deduplicated ^ decontaminated} == {201}
    assert decontaminated ^ redacted == {
        (202, "password = made-up-value"),
        (202, "password = [REDACTED]"),
    }
    assert mixed < redacted and len(mixed) > 40
    assert {
        row[:2]
        for row in collect_and_check_extra_columns(corpus_pipeline.run(spark, data_dir))
    } == mixed


def test_toxicity_model_trains_on_all_labelled_documents(spark, tmp_path):
    # Each synthetic toxic word appears in only two documents, and the model needs both to learn it.
    rows = [
        (
            n,
            (f" {n // 2:x}q " if n < 400 else " ").join(
                f"{n}{suffix}" for suffix in "abcd"
            ),
        )
        for n in range(40_000)
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, labels=[(n, 1, int(n < 400)) for n, _ in rows]
    )
    non_toxic_df = corpus_pipeline.remove_toxic(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert non_toxic_df.agg(count("*"), F.min("doc_id")).first() == (39_600, 400)


def test_mixing_reuses_topic_and_token_columns_and_samples_half_the_tokens(spark):
    rows = [
        (doc_id, None, "hot" if doc_id % 10 < 7 else f"s{doc_id % 10}")
        for doc_id in range(4000)
    ]
    existing_columns = {
        "topic": lit("sport"),
        "n_tokens": lit(7),
        "selected": lit("by hand"),
    }
    sample = collect_and_check_extra_columns(
        corpus_pipeline.mix_sources(
            spark, documents(spark, rows).withColumns(existing_columns), ""
        )
    )
    assert {(row.topic, row.n_tokens, row.selected) for row in sample} == {
        ("sport", 7, "by hand")
    }
    assert Counter(row.source for row in sample) == {
        "s7": 400,
        "s8": 400,
        "s9": 400,
        "hot": pytest.approx(800, abs=70),
    }


def test_mixing_fits_topic_model_on_all_documents(spark):
    docs = documents(
        spark, [(doc_id, f"pair{doc_id // 2} own{doc_id}") for doc_id in range(12_000)]
    )
    topic_counts = Counter(
        row.topic
        for row in corpus_pipeline.mix_sources(spark, docs, "")
        .select("topic")
        .collect()
    )
    assert None not in topic_counts and topic_counts.total() == pytest.approx(
        6000, abs=200
    )


def test_empty_tables_return_empty_sample(spark, tmp_path):
    sample_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], labels=[], benchmark=[])
    )
    assert sample_df.collect() == [] and {"doc_id", "text", "probability"} <= set(
        sample_df.columns
    )
