import pytest

from audiloom.llm.samples import (
    build_full_training_set,
    labelled_sample,
    deduplicate_examples,
)
from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize
from tests.builders import get_query_plan
from tests.llm.corpora import documents, prose, with_edge_case_rows


def test_id_sampling_prunes_text_column_and_excludes_ambiguous_ids(spark, monkeypatch):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_query_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr("audiloom.llm.samples.materialize", materialize_spy)
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, None),
        (4, "a"),
        (5, "unlabelled"),
        (None, "d"),
    ]
    labels = create_local_df(
        spark,
        [(1, 0), (2, 1), (3, 0), (4, 1), (6, 1), (None, 1)],
        "doc_id bigint, mark int",
    )
    sample = labelled_sample(
        materialize(documents(spark, rows), "documents"), labels, ["mark"], 10
    )
    assert sorted(sample.select("doc_id", "text", "labels").collect()) == [
        (1, "a", [1]),
        (3, "", [0]),
    ]
    assert plans and not any("text" in plan for plan in plans)


def test_removes_near_duplicates_with_matching_labels(spark):
    unrelated = [
        (doc_id, f"{prose(doc_id, 200)} {prose('footer', 6)}", [0])
        for doc_id in range(30)
    ]
    near_duplicates = [
        (doc_id, f"{prose('page', 400)} {doc_id}", [int(doc_id < 150)])
        for doc_id in range(100, 200)
    ]
    rows = [
        *unrelated,
        *near_duplicates,
        (200, "", [0]),
        (201, "one", [0]),
        (202, "other", [0]),
    ]
    sample = create_local_df(
        spark, rows, "doc_id bigint, text string, labels array<int>"
    ).coalesce(2)
    assert sorted(row.doc_id for row in deduplicate_examples(sample).collect()) == [
        *range(30),
        100,
        150,
        200,
        201,
        202,
    ]
    assert deduplicate_examples(sample.filter("doc_id = 200")).count() == 1
    assert deduplicate_examples(sample.limit(0)).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_full_training_set_matches_deduplicated_sample_of_all_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("audiloom.operators.frames.BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, prose(n % 20)) for n in range(30)] + [
        (n, f"{prose('page', 400)} {n}") for n in range(100, 120)
    ]
    docs = materialize(
        documents(spark, with_edge_case_rows(rows + rows[:5])), "documents"
    )
    label_rows = [
        (doc_id, [0, 1, None][n % 3], n % 2 or None)
        for n, (doc_id, _) in enumerate(with_edge_case_rows(rows))
    ]
    labels = create_local_df(spark, label_rows, "doc_id bigint, rude int, toxic int")
    expected = deduplicate_examples(
        materialize(labelled_sample(docs, labels, ["rude", "toxic"], 1000), "sample")
    )
    actual = (
        build_full_training_set(docs, labels, ["rude", "toxic"])
        .select(expected.columns)
        .collect()
    )
    assert len(actual) > 20 and sorted(actual) == sorted(expected.collect())
