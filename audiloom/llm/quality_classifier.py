"""Document quality scoring with an additive model over simple text features."""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from audiloom.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from audiloom.llm.columns import blockwise_udf, sanitize_text, expand_struct
from audiloom.llm.samples import labelled_sample

MAX_TRAINING_ROWS = 30_000

# Each byte class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "white_space": string.whitespace.encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "line_length",
    "repeated_lines",
    "finished_lines",
    "compressed_size",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per full text. All except `words`, `word_length` and `line_length` are ratios."""
    compressor = zstandard.ZstdCompressor(level=1)
    feature_rows = [
        _extract_text_features(text, compressor)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.reshape(feature_rows, (len(texts), len(FEATURES)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model on at most `max_rows` labelled documents to predict the binary column `label_col` of `labels`.

    Features are extracted on the executors, so no text is collected to the driver. Duplicate texts count once, with
    their labels averaged. Null labels, null ids and ids that map to multiple texts are ignored. With no training
    examples, every document scores 0.5.
    """
    sample_df = labelled_sample(docs, labels, [label_col], max_rows, avg)
    features = blockwise_udf(
        lambda texts: extract_features(texts).tolist(), "array<double>"
    )("text")
    training_df = sample_df.select(
        "doc_id", col("labels")[0].alias("label"), features.alias("features")
    )
    table = training_df.toArrow().sort_by("doc_id")
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `weakest_term`, the feature or feature pair that lowers it most.

    Reads only the text column and needs no shuffle, so identical texts get identical scores regardless of id. Null
    text is scored as an empty string, whose features are all zero.
    Empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    term_names = pa.array(
        [" & ".join(FEATURES[feature] for feature in term) for term in model.tables]
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        features = extract_features(texts)
        weakest_terms = term_names.take(model.contributions(features).argmin(axis=0))
        return pa.StructArray.from_arrays(
            [model.probabilities(features), weakest_terms], ["score", "weakest_term"]
        )

    return expand_struct(
        docs,
        blockwise_udf(score_batch, "score double, weakest_term string")(
            sanitize_text()
        ),
    )


def _extract_text_features(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    return [
        *(
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            / len(text)
        ),
        len(words),
        sum(map(len, words)) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
        len(compressor.compress(text)) / len(text),
    ]
