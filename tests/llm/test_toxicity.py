import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from audiloom.llm.classifier_chain import (
    L1_PENALTY,
    L2_PENALTY,
    SparseMatrix,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from audiloom.llm.distributed_chain import fit_distributed_chain
from audiloom.llm.queries import toxicity_scores
from audiloom.llm.tables import read_table
from audiloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from audiloom.sources.literals import create_local_df
from tests.llm.corpora import (
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)

# Synthetic placeholders for abusive words.
INSULTS = ["zorp", "Blarg", "“snerk”"]
THREATS = ["krunk", "SMOOSH", "whomp!"]


def to_sparse_matrix(dense):
    columns, rows = np.nonzero(dense.T)
    return SparseMatrix(rows, columns, dense[rows, columns], *dense.shape)


def test_out_of_fold_predictions_have_no_label_leakage():
    labels = np.arange(30) % 2 * 1.0
    folds = np.arange(30) % 3
    assert set(
        predict_out_of_fold(to_sparse_matrix(5 * np.eye(30)), labels, folds)
    ) == {0.5}


def test_chain_learns_xor_where_single_linear_model_fails():
    bits = np.random.default_rng(0).integers(2, size=(600, 2))
    features = to_sparse_matrix(np.column_stack([bits, np.ones(600)]))
    folds = np.arange(600) % 3
    labels = np.column_stack([bits[:, 0] & bits[:, 1], bits[:, 0] ^ bits[:, 1]]).astype(
        float
    )
    chain_probs, linear_probs = (
        predict_chain(fit_chain(features, targets, folds), features)[-1]
        for targets in (labels, labels[:, 1:])
    )
    assert (
        np.array_equal(chain_probs > 0.5, labels[:, 1])
        and np.mean((linear_probs > 0.5) == labels[:, 1]) < 0.8
    )


def test_predicts_labelled_categories_for_unseen_and_edge_case_rows(spark):
    rng, rows, labels = Random(0), [], []
    for doc_id in range(500):
        is_insult = doc_id % 7 == 0
        is_threat = doc_id % 11 == 0
        toxic_words = rng.choices(INSULTS, k=3 * is_insult) + rng.choices(
            THREATS, k=3 * is_threat
        )
        rows.append((doc_id, " ".join([prose(doc_id, 30 + doc_id % 90), *toxic_words])))
        labels.append(
            (
                doc_id,
                None if doc_id % 50 == 1 else int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    docs = documents(spark, with_edge_case_rows(rows))
    train_labels = [*labels[:400], labels[0], (None, 1, 1, 1), (9000, 0, 0, 0)]
    labels_df = create_local_df(
        spark, train_labels, "doc_id bigint, insult int, threat int, toxic int"
    )
    model = ToxicityModel.from_json(
        fit_toxicity_model(docs, labels_df, ("insult", "threat", "toxic")).to_json()
    )

    scored = collect_and_check_extra_columns(
        score_toxicity(docs.withColumnRenamed("lang", "toxic"), model)
    )
    assert {row.doc_id for row in scored if row.category_scores.insult > 0.5} == set(
        range(0, 500, 7)
    )
    assert {row.doc_id for row in scored if row.category_scores.threat > 0.5} == set(
        range(0, 500, 11)
    )
    assert {row.doc_id for row in scored if row.toxic} == {
        row[0] for row in labels if row[3]
    }
    assert drop_toxic(docs, model).count() == len(scored) - sum(
        row[3] for row in labels
    )
    assert drop_toxic(docs.limit(0), model).columns == docs.columns
    assert (
        model.probabilities(pa.array([prose(1, 25_000) + " zorp krunk" * 200]))[-1][0]
        > 0.5
    )


def fit_model(spark, texts, toxic_flags, **options):
    labels_df = create_local_df(
        spark, enumerate(map(int, toxic_flags)), "doc_id bigint, toxic int"
    )
    return fit_toxicity_model(
        documents(spark, list(enumerate(texts))), labels_df, **options
    )


def test_detects_unseen_variants_of_toxic_words(spark):
    toxic_flags = [doc_id % 8 == 0 for doc_id in range(200)]
    texts = [
        prose(doc_id) + f" zorp{doc_id}a zorp{doc_id}b" * is_toxic
        for doc_id, is_toxic in enumerate(toxic_flags)
    ]
    unseen_texts = pa.array(
        [f"{prose('new')} Zorpish zorpers", f"{prose('new')} zor zo"]
    )
    assert (
        fit_model(spark, texts, toxic_flags).probabilities(unseen_texts)[-1] > 0.5
    ).tolist() == [True, False]


def test_near_duplicate_toxic_documents_do_not_dominate_training(spark):
    toxic_flags = [doc_id % 8 == 0 for doc_id in range(200)]
    texts = [
        prose(doc_id) + " zorp zorp" * is_toxic
        for doc_id, is_toxic in enumerate(toxic_flags)
    ]
    near_duplicates = [
        f"{prose('viral', 300)} krunk krunk {prose(f'edit {i}', 5)}" for i in range(100)
    ]
    model = fit_model(spark, texts + near_duplicates, toxic_flags + [True] * 100)
    unseen_texts = pa.array([f"{prose('new')} zorp zorp", prose("new")])
    assert (model.probabilities(unseen_texts)[-1] > 0.5).tolist() == [True, False]


def test_held_out_predictions_are_accurate_and_categories_span_languages(
    spark, data_root
):
    docs, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels_df.filter("doc_id % 5 > 0"), discover=True)
    held_out = docs.join(labels_df.filter("doc_id % 5 = 0"), "doc_id").toArrow()
    *category_probs, toxic_probs = model.probabilities(
        held_out["text"].combine_chunks()
    )
    is_toxic = held_out["toxic"].to_numpy() == 1
    assert (
        np.mean(toxic_probs[is_toxic] > 0.5) > 0.85
        and np.mean(toxic_probs[~is_toxic] > 0.5) < 0.01
    )
    assert model.categories == ["varied", "dense", "toxic"]
    assert all(
        len(held_out["lang"].filter(probs > 0.5).unique()) >= 3
        for probs in category_probs
    )


def test_category_discovery_groups_by_toxicity_kind_across_languages(spark):
    # Synthetic toxic words. The languages share no vocabulary, but words of the same kind share stems.
    stems = [
        ["zorpal", "blargo", "snerki", "fumbut"],
        ["krunko", "smoosh", "whompa", "grixel"],
    ]
    rng, rows = Random(0), []
    for doc_id in range(1200):
        lang, kind = ["xx", "yy"][doc_id % 2], doc_id // 2 % 6
        toxic_words = rng.sample(stems[kind], 3) if kind < 2 else []
        rows.append(
            (
                doc_id,
                " ".join(
                    word + lang
                    for word in [*re.findall(r"\w+", prose(doc_id, 30)), *toxic_words]
                ),
                lang,
            )
        )
    docs = create_local_df(spark, rows, "doc_id bigint, text string, lang string")
    labels_df = create_local_df(
        spark,
        [(n, int(n // 2 % 6 < 2)) for n in range(1000)],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(docs, labels_df, discover=True)
    scores = model.probabilities(pa.array([text for _, text, _ in rows[1008:]]))
    assert model.kinds == ["kind_1", "kind_2"]
    assert {frozenset(np.flatnonzero(probs > 0.5) % 12) for probs in scores[:2]} == {
        frozenset({0, 1}),
        frozenset({2, 3}),
    }


def test_large_marker_vocabulary_is_not_truncated(spark):
    # Each synthetic toxic word appears in three toxic documents.
    toxic_words = [f"{i:x}q" for i in range(256, 2756)]
    rng = Random(0)
    shuffled_words = [
        word for _ in range(3) for word in rng.sample(toxic_words, len(toxic_words))
    ]
    texts = [
        " ".join([prose(doc_id, 20), *shuffled_words[50 * doc_id : 50 * doc_id + 50]])
        for doc_id in range(900)
    ]
    assert set(toxic_words) <= set(
        fit_model(spark, texts, [doc_id < 150 for doc_id in range(900)]).markers
    )


def test_chain_matches_reference_proximal_gradient_descent(monkeypatch):
    monkeypatch.setattr("audiloom.llm.classifier_chain.TOLERANCE", 1e-13)
    rng = np.random.default_rng(0)
    folds = np.arange(90) % 3
    dense = rng.normal(size=(90, 3))
    labels = (dense[:, :2] + dense[:, 1:] + rng.normal(size=(90, 2)) > 0).astype(float)

    def predict_proba(features, weights):
        return 1 / (1 + np.exp(-features @ weights))

    def fit_logistic(features, targets):
        weights = np.zeros(features.shape[1])
        for _ in range(5000):
            weights = weights - 0.02 * (
                features.T @ (predict_proba(features, weights) - targets)
                + L2_PENALTY * weights
            )
            weights = np.sign(weights) * np.maximum(
                np.abs(weights) - 0.02 * L1_PENALTY, 0
            )
        return weights

    fold_weights = [
        fit_logistic(dense[folds != fold], labels[folds != fold, 0])
        for fold in range(3)
    ]
    oof_probs = [
        predict_proba(row, fold_weights[fold]) for row, fold in zip(dense, folds)
    ]
    first_weights = fit_logistic(dense, labels[:, 0])
    second_weights = fit_logistic(np.column_stack([dense, oof_probs]), labels[:, 1])
    expected = predict_proba(
        np.column_stack([dense, predict_proba(dense, first_weights)]), second_weights
    )
    chain = fit_chain(to_sparse_matrix(dense), labels, folds)
    assert predict_chain(chain, to_sparse_matrix(dense))[-1] == pytest.approx(
        expected, abs=1e-4
    )


def test_distributed_chain_matches_in_memory_chain(spark, monkeypatch):
    for module in ("classifier_chain", "distributed_chain"):
        monkeypatch.setattr(f"audiloom.llm.{module}.TOLERANCE", 1e-13)
    rng = np.random.default_rng(0)
    folds = np.arange(90) % 3
    dense = rng.normal(size=(90, 12)) * (rng.random((90, 12)) < 0.6)
    features = to_sparse_matrix(dense)
    labels = (dense[:, :2] + dense[:, 1:3] + rng.normal(size=(90, 2)) > 0).astype(float)
    labels[::7, 0] = labels[::11, 1] = np.nan

    def extract_examples(batch):
        in_batch = np.isin(np.arange(90), batch["id"].to_numpy())
        return features.only(in_batch), labels[in_batch], folds[in_batch]

    chain = fit_distributed_chain(
        spark.range(0, 120, numPartitions=4).filter("id < 90"),
        extract_examples,
        12,
        2,
        3,
    )
    assert np.concatenate(chain) == pytest.approx(
        np.concatenate(fit_chain(features, labels, folds)), abs=1e-3
    )


def test_distributed_category_discovery_matches_in_memory_fit(spark, monkeypatch):
    # Two kinds of synthetic toxic words. Documents with a null language mix both kinds.
    stems = [
        ["zorpal", "blargo", "snerki", "fumbut"],
        ["krunko", "smoosh", "whompa", "grixel"],
    ]
    rng, rows, labels = Random(0), [], []
    for doc_id in range(1500):
        lang, kind = ["xx", "yy", None][doc_id % 3], doc_id // 3 % 6
        toxic_words = rng.sample(
            stems[kind % 2] if lang else stems[0] + stems[1],
            rng.randint(2, 4) * (kind < 2),
        )
        words = [*re.findall(r"\w+", prose(doc_id, 30)), *toxic_words]
        rows.append((doc_id, " ".join(f"{word}{lang}" for word in words), lang))
        labels.append((doc_id, None if doc_id % 97 == 0 else int(kind < 2)))
    docs = create_local_df(spark, rows, "doc_id bigint, text string, lang string")
    labels_df = create_local_df(spark, labels, "doc_id bigint, toxic int")
    local_model = fit_toxicity_model(docs, labels_df, discover=True)
    monkeypatch.setattr("audiloom.llm.toxicity.LOCAL_ROWS", 1000)
    distributed_model = fit_toxicity_model(
        docs, labels_df, discover=True, max_rows=None
    )

    assert distributed_model.markers == local_model.markers
    assert (
        distributed_model.categories
        == local_model.categories
        == ["kind_1", "kind_2", "varied", "dense", "toxic"]
    )
    texts = pa.array([text for _, text, lang in rows if lang])
    actual, expected = (
        np.array(model.probabilities(texts)) > 0.5
        for model in (distributed_model, local_model)
    )
    assert (
        np.array_equal(actual[[0, 1, 4]], expected[[0, 1, 4]])
        and np.mean(actual == expected, axis=1).min() > 0.99
    )


def test_toxicity_query_scores_edge_case_rows_and_reports_no_discovered_kinds(
    spark, tmp_path
):
    rows = with_edge_case_rows(
        [
            (doc_id, prose(doc_id) + " zorp blarg" * (doc_id % 8 == 0))
            for doc_id in range(200)
        ]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(150)] + [
        (9000, 1),
        (None, None),
    ]
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scored = toxicity_scores(spark, str(tmp_path)).collect()
    assert len(scored) == len(rows) and {row.n_kinds for row in scored} == {0}
    assert {row.doc_id for row in scored if row.toxic} == set(range(0, 200, 8))
