import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from audiloom.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from audiloom.llm.quality_classifier import fit_quality_model, score_quality
from audiloom.llm.queries import quality_scores
from audiloom.llm.samples import labelled_sample
from audiloom.sources.literals import create_local_df
from tests.llm.corpora import (
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_pairwise_term_learns_interaction_that_main_effects_miss():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:2000], labels[:2000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert (
        np.mean(
            (main_effects_model.probabilities(features[2000:]) > 0.5) == labels[2000:]
        )
        < 0.6
    )
    assert (
        np.mean((pairwise_model.probabilities(features[2000:]) > 0.5) == labels[2000:])
        > 0.9
    )
    restored_model = AdditiveModel.from_json(pairwise_model.to_json())
    assert np.array_equal(
        restored_model.probabilities(features), pairwise_model.probabilities(features)
    )


def test_per_class_recall_on_held_out_documents(spark, data_root):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    }
    rows = quality_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) > 0.85 * len(predicted)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(40)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = [(doc_id, 1) for doc_id in range(40) if is_held_out(doc_id)]
    create_local_df(spark, held_out, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {row.score for row in quality_scores(spark, str(tmp_path)).collect()} == {
        0.5
    }


def test_fit_and_score_handle_edge_case_rows_and_labels(spark):
    texts = [
        prose(doc_id).replace(" ", " " if doc_id % 2 else "$$$ ")
        for doc_id in range(60)
    ]
    docs = documents(spark, with_edge_case_rows(list(enumerate(texts))))
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (41, None),
        (None, 0),
        (9000, 0),
        (9101, 1),
    ]
    model = fit_quality_model(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    rows = collect_and_check_extra_columns(
        score_quality(docs.withColumnRenamed("lang", "score"), model)
    )
    assert len(rows) == len(with_edge_case_rows(texts)) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in rows if row.doc_id in range(60)
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert score_quality(docs.limit(0), model).collect() == []


def test_training_sample_respects_max_rows(spark):
    docs = documents(spark, [(doc_id, prose(doc_id, 5)) for doc_id in range(500)] * 2)
    labels = create_local_df(
        spark, [(doc_id, 1) for doc_id in range(2000)], LABELS_SCHEMA
    )
    assert labelled_sample(docs, labels, ["quality"], max_rows=20).count() == 20


def test_duplicates_with_mostly_negative_labels_score_low(spark):
    docs = documents(spark, [(doc_id, prose(doc_id // 10)) for doc_id in range(300)])
    labels = create_local_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    assert (
        max(
            row.score
            for row in score_quality(docs, fit_quality_model(docs, labels)).collect()
        )
        < 0.2
    )


def test_additive_model_matches_reference_boosted_trees():
    rng = np.random.default_rng(0)
    config = BoostingConfig(pairs=0, min_evidence=0, tolerance=1e-3)
    features = rng.integers(6, size=(200, 2)).astype(float)
    labels = (
        features[:, 0] % 3 + features[:, 1] / 2 + rng.normal(size=200) > 2
    ).astype(float)

    def fit_predict_tree(values, mask, probs, depth):
        def gradient_hessian_ratio(mask, power):
            return (labels - probs)[mask].sum() ** power / (
                probs[mask] @ (1 - probs[mask]) + config.leaf_penalty
            )

        splits = [
            (mask & (values <= threshold), mask & (values > threshold))
            for threshold in np.unique(values[mask])
        ]
        best_split = max(
            splits,
            key=lambda split: gradient_hessian_ratio(split[0], 2)
            + gradient_hessian_ratio(split[1], 2),
        )
        if not depth or not best_split[1].any():
            return mask * gradient_hessian_ratio(mask, 1)
        return sum(
            fit_predict_tree(values, child_mask, probs, depth - 1)
            for child_mask in best_split
        )

    margins = np.full(200, np.log((labels.sum() + 0.5) / (200.5 - labels.sum())))
    previous_loss = np.inf
    while (
        previous_loss - (loss := np.mean(np.log1p(np.exp(margins)) - labels * margins))
        >= config.tolerance
    ):
        previous_loss = loss
        for values in features.T:
            margins += config.learning_rate * fit_predict_tree(
                values, np.ones(200, bool), 1 / (1 + np.exp(-margins)), 2
            )
    model = fit_additive_model(features, labels, config)
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))
