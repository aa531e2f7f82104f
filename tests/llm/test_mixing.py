from collections import Counter
from dataclasses import replace
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from audiloom.llm.mixing import (
    Mixture,
    Temperature,
    UnmetTargetsError,
    calibrate,
    mix,
    mixture_report,
)
from audiloom.llm.queries import balanced_sample, token_counts
from audiloom.llm.raking import rake, sum_cells
from audiloom.llm.topics import RARE_WORD_SHARE, fit_topic_model, with_topics
from audiloom.sources.literals import create_local_df
from tests.llm.corpora import (
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)


def corpus(spark, rows):
    return create_local_df(
        spark,
        rows,
        "doc_id bigint, source string, lang string, topic int, n_tokens bigint",
    )


def test_expected_and_sampled_tokens_match_all_target_marginals(spark):
    rng, rows = Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["hot", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "hot" else [1, 1])[0]
        rows.append((doc_id, source, lang, rng.choice([0, 0, 1]), rng.randint(1, 99)))
    targets = {
        "source": {"hot": 2, "books": 2, None: 1, "absent": 5},
        "lang": {"en": 0.6, "de": 0.4},
    }
    mixed_df = mix(
        corpus(spark, rows), Mixture(targets | {"topic": Temperature(0)}, budget=0.4)
    )
    shares = {
        "hot": 0.4,
        "books": 0.4,
        None: 0.2,
        "en": 0.6,
        "de": 0.4,
        "0": 0.5,
        "1": 0.5,
    }
    target_tokens = {
        value: share * 0.4 * sum(row[-1] for row in rows)
        for value, share in shares.items()
    }
    report = mixture_report(mixed_df, ["source", "lang", "topic"]).collect()
    assert {row.value: row.expected for row in report} == pytest.approx(
        target_tokens, rel=1e-4
    )
    assert {row.value: row.selected for row in report} == pytest.approx(
        target_tokens, rel=0.05
    )


def test_distributed_raking_matches_in_memory_raking(spark):
    cells = [("a", "en", 60), ("a", "de", 30), ("b", "en", 20), ("b", "de", 10)]
    docs = corpus(
        spark,
        [
            (doc_id, source, lang, 0, tokens)
            for doc_id, (source, lang, tokens) in enumerate(cells)
        ],
    )
    mixture = Mixture({"source": Temperature(0), "lang": Temperature(0)}, budget=0.2)
    for config in (mixture, replace(mixture, local_cells=0)):
        assert [
            row.probability for row in sorted(mix(docs, config).collect())
        ] == pytest.approx([0.1, 0.2, 0.3, 0.6])


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    rows = [
        ("large", 960),
        ("small", 10),
        ("unlisted", 30),
        ("hollow", None),
        ("hollow", -5),
    ]
    docs = corpus(
        spark,
        [
            (doc_id, source, "en", 0, tokens)
            for doc_id, (source, tokens) in enumerate(rows)
        ],
    )
    mixed_rows = sorted(
        mix(
            docs,
            Mixture({"source": {"large": 1, "small": 1, "hollow": 1}}, budget=0.48),
        ).collect()
    )
    assert [row.probability for row in mixed_rows] == pytest.approx(
        [470 / 960, 1, 0, 0, 0]
    )
    assert [row.selected for row in mixed_rows[1:]] == [True, False, False, False]


def test_probabilities_match_reference_raking_when_capped_at_one(spark):
    rng = Random(3)
    cells = {
        (source, lang, topic): rng.randint(1, 30) ** 2
        for source in "abc"
        for lang in "xy"
        for topic in (0, 1)
    }
    weights = dict.fromkeys(cells, 1.0)
    budget = 0.6 * sum(cells.values())
    for dimension in [0, 1, 2] * 1000:
        marginals = Counter()
        for cell, tokens in cells.items():
            marginals[cell[dimension]] += tokens * min(weights[cell], 1)
        for cell in cells:
            weights[cell] *= budget / len(marginals) / marginals[cell[dimension]]
    docs = corpus(
        spark,
        [
            (doc_id, *cell, tokens)
            for doc_id, (cell, tokens) in enumerate(cells.items())
        ],
    )
    mixed_rows = sorted(
        mix(
            docs,
            Mixture(dict.fromkeys(["source", "lang", "topic"], Temperature(0)), 0.6),
        ).collect()
    )
    assert [row.probability for row in mixed_rows] == pytest.approx(
        [min(weight, 1) for weight in weights.values()], rel=1e-4
    )
    assert max(weights.values()) > 1


def test_unused_budget_of_exhausted_sources_is_reallocated_to_dominant_source(spark):
    sources = ["hot"] * 14 + ["a", "a", "a", "b", "b", "c"]
    docs = corpus(
        spark,
        [(n, sources[n % 20], "en" if n % 7 else "de", n % 3, 10) for n in range(2100)],
    )
    mixed_df = mix(
        docs,
        Mixture(
            {
                "source": Temperature(0),
                "lang": Temperature(0.8),
                "topic": Temperature(0.8),
            }
        ),
    )
    expected_tokens = {
        row.value: row.expected
        for row in mixture_report(mixed_df, ["source"]).collect()
    }
    assert expected_tokens == pytest.approx(
        {"hot": 4200, "a": 3150, "b": 2100, "c": 1050}, rel=1e-5
    )
    assert mixed_df.select("shortfall", "misplaced").distinct().collect() == [(0, 0)]


def test_infeasible_targets_are_reported_or_raise_in_strict_mode(spark):
    docs = corpus(
        spark, [(0, "a", "en", 0, 500), (1, "b", "de", 0, 400), (2, "c", "de", 0, 100)]
    )
    assert calibrate(docs, Mixture({"source": {"c": 1}})).shortfall == pytest.approx(
        0.8
    )
    infeasible_mixture = Mixture(
        {"source": {"a": 1, "b": 1}, "lang": {"en": 9, "de": 1}}, budget=0.2
    )
    mixed_rows = sorted(mix(docs, infeasible_mixture).collect())
    assert [row.probability for row in mixed_rows] == pytest.approx(
        [0.2, 0.25, 0]
    ) and mixed_rows[0].misplaced == 0.4
    with pytest.raises(UnmetTargetsError):
        mix(docs, replace(infeasible_mixture, strict=True))


@pytest.mark.parametrize("seed", range(30))
def test_first_dimension_targets_are_met_regardless_of_other_dimensions(seed):
    rng = np.random.default_rng(seed)
    tokens = np.ceil(rng.lognormal(5, 2.5, 25))
    category_codes = [
        np.unique(rng.integers(size, size=25), return_inverse=True)[1]
        for size in (9, 4, 8)
    ]
    target_weights = [rng.random(codes.max() + 1) for codes in category_codes]
    result = rake(
        partial(sum_cells, category_codes, tokens),
        target_weights,
        tokens.sum() / 2,
        1e-6,
    )
    assert result.targets[0].sum() == pytest.approx(tokens.sum() / 2)
    assert result.expected[0] == pytest.approx(
        result.targets[0], abs=1e-6 * tokens.sum()
    )


def test_zero_weight_category_in_later_dimension_is_excluded_despite_shortfall():
    category_codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    tokens = np.array([10.0, 40, 20, 30])
    result = rake(
        partial(sum_cells, category_codes, tokens),
        [np.ones(2), np.array([1.0, 0])],
        50,
        1e-6,
    )
    assert [marginal.tolist() for marginal in result.expected] == [[10, 20], [30, 0]]


def test_edge_case_rows_preserve_columns_and_duplicate_ids_are_sampled_together(spark):
    input_rows = with_edge_case_rows([(1, "Walrus", None), (2, "the WALRUS")])
    mixture = Mixture({"source": Temperature(1)})
    docs = documents(spark, input_rows).withColumnRenamed("lang", "selected")
    rows = collect_and_check_extra_columns(mix(docs, mixture, tokens="n_chars"))
    assert Counter(row[:2] for row in rows) == Counter(row[:2] for row in input_rows)
    assert [row.probability for row in rows] == pytest.approx([0.5] * len(rows))
    assert len({row.selected for row in rows if row.doc_id == 9101}) == 1
    assert mix(docs.limit(0), mixture, tokens="n_chars").collect() == []


def make_topic_text(topic, seed, lang=""):
    """Generate text that is mostly filler shared by all topics, plus some topic-specific words."""
    topic_words = Random(seed).choices(
        [f"subject{topic}term{term}" for term in range(60)], k=20
    )
    return " ".join(lang + word for word in prose(seed, 60).split() + topic_words)


def test_recovers_true_topics_for_rows_outside_training_sample(spark):
    true_topics = {
        doc_id: [0, 0, 0, 0, 1, 1, 2, 3][doc_id % 8] for doc_id in range(1600)
    }
    rows = [
        (doc_id, make_topic_text(topic, doc_id))
        for doc_id, topic in true_topics.items()
    ]
    docs = documents(
        spark,
        with_edge_case_rows(
            rows + [(doc_id, make_topic_text(1, 4)) for doc_id in range(2000, 2800)]
        ),
    )
    predictions = {
        row.doc_id: row.topic
        for row in collect_and_check_extra_columns(
            with_topics(docs, fit_topic_model(docs, 4, max_rows=400))
        )
    }
    assert (
        len({(topic, predictions[doc_id]) for doc_id, topic in true_topics.items()})
        == len(set(map(predictions.get, true_topics)))
        == 4
    )
    assert predictions[2000] == predictions[4] and predictions[9000] is None


def test_topics_are_separated_within_each_language(spark):
    rows = [
        (doc_id, make_topic_text(doc_id % 2, doc_id, lang := "xyz"[doc_id % 3]), lang)
        for doc_id in range(600)
    ]
    docs = documents(spark, rows).withColumn("lang", col("source"))
    predictions = {
        (row.lang, row.doc_id % 2, row.topic)
        for row in with_topics(docs, fit_topic_model(docs, 6)).collect()
    }
    assert (
        len(predictions) == len({(lang, topic) for lang, _, topic in predictions}) == 6
    )


def test_idf_weights_use_all_documents_in_large_corpus(spark):
    docs = documents(spark, [(n, f"pair{n // 2} own{n}") for n in range(12_000)])
    model = fit_topic_model(docs)
    assert with_topics(docs, model).filter(col("topic").isNull()).count() == 0
    two_doc_term_weight = np.log(12_001 / 2) * 2 / (2 + RARE_WORD_SHARE * 12_000 + 2)
    assert np.median(model.rarity[model.rarity > 0]) == pytest.approx(
        two_doc_term_weight, rel=1e-3
    )


def test_topics_are_invariant_to_partitioning_broadcasts_and_duplicates(
    spark, monkeypatch
):
    rows = [(doc_id, make_topic_text(doc_id % 3, doc_id)) for doc_id in range(300)]
    docs = documents(spark, rows)
    expected = sorted(with_topics(docs, fit_topic_model(docs)).collect())
    monkeypatch.setattr("audiloom.operators.frames.BROADCAST_BYTES", -1)
    model = fit_topic_model(documents(spark, rows + rows[:3] * 200).repartition(5))
    assert sorted(with_topics(docs, model).collect()) == expected


def test_query_uses_exact_token_counts_and_meets_budget_with_edge_case_rows(
    spark, tmp_path
):
    rows = with_edge_case_rows(
        [
            (n, make_topic_text(n % 3, n), "hot" if n % 10 < 7 else f"s{n % 10}")
            for n in range(300)
        ]
    )
    documents(spark, [*rows, (500, "漢字" * 500, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mixed_rows, token_count_rows = (
        query(spark, str(tmp_path)).collect()
        for query in (balanced_sample, token_counts)
    )
    actual, expected = (
        Counter((row.doc_id, row.n_tokens) for row in result)
        for result in (mixed_rows, token_count_rows)
    )
    assert actual == expected
    budget = sum(row.n_tokens for row in mixed_rows) / 2
    assert sum(row.n_tokens * row.probability for row in mixed_rows) == pytest.approx(
        budget, rel=1e-4
    )


def test_invalid_mixtures_raise_value_error():
    for targets, budget in [
        ({}, 0.5),
        ({"source": Temperature(0)}, 0),
        ({"source": {"a": -1}}, 0.5),
    ]:
        with pytest.raises(ValueError):
            Mixture(targets, budget)
