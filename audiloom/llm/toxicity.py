"""Toxicity detection using a classifier chain over marker words associated with toxic training documents.

There is no built-in word list. Markers are learned from the labels, in whichever languages they cover. A marker is
a word or a stem such as `idio*`; stems also match inflections and compounds that are absent from the training data.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    median,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from audiloom.llm.abuse_kinds import (
    discover_categories,
    discover_categories_distributed,
    filter_markers,
)
from audiloom.llm.arrays import split_by_size, group_into_lists, release_freed_memory
from audiloom.llm.classifier_chain import (
    SparseMatrix,
    fit_chain,
    fit_logistic,
    predict_chain,
)
from audiloom.llm.columns import (
    BLOCK_BYTES,
    blockwise_udf,
    sanitize_text,
    expand_struct,
)
from audiloom.llm.distributed_chain import Examples, fit_distributed_chain
from audiloom.llm.samples import (
    build_full_training_set,
    labelled_sample,
    deduplicate_examples,
)
from audiloom.llm.words import Words
from audiloom.sources.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 30_000
# Training sets up to this size are fitted in memory, and larger ones in Spark. Both paths use every example.
LOCAL_ROWS = 30_000
TOXICITY_THRESHOLD = 0.5
MIN_MARKER_LIFT = 4.0
# Critical value of the likelihood-ratio statistic at p = 0.05.
MIN_MARKER_G_STATISTIC = 3.84
STEM_LENGTHS = (4, 5, 6, 7)

# Non-ASCII quotation marks, dashes and other punctuation to trim from words.
_PUNCTUATION = "\u00a0¡«»¿–—‘’‚“”„…、。「」！，？"
_KIND_PREFIX = "kind_"
_MARKER_SCORES_SCHEMA = "array<struct<marker: int, surprise: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one linear model per category. The last category is the overall toxicity label.

    `markers` maps each marker to a deliberately high estimate of its occurrences per byte of non-toxic text.
    """

    markers: dict[str, float]
    categories: list[str]
    chain: list[np.ndarray]

    @property
    def kinds(self) -> list[str]:
        """The abuse categories discovered in the training data. May be empty."""
        return [name for name in self.categories if name.startswith(_KIND_PREFIX)]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        return predict_chain(
            self.chain,
            _build_feature_matrix(
                _score_markers(self.markers, texts), len(self.markers)
            ),
        )

    def to_json(self) -> str:
        chain = [weights.tolist() for weights in self.chain]
        return json.dumps(
            {"markers": self.markers, "categories": self.categories, "chain": chain}
        )

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        payload = json.loads(text)
        return cls(
            payload["markers"],
            payload["categories"],
            [np.array(weights) for weights in payload["chain"]],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    discover: bool = False,
    num_folds: int = 3,
    max_rows: int | None = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a classifier chain on up to `max_rows` labelled documents, using all discriminative words and stems.

    With `max_rows=None`, the markers, derived categories and weights are all learned from every labelled document.

    `categories` names the 0/1 columns of `labels` in chain order, with the overall toxicity label last. When that
    is the only label available, `discover` derives extra categories and prepends them to the chain; none of them is
    a proxy for the `lang` column. `kind_1`, `kind_2` and so on are separate clusters of abusive words, if any exist.
    `varied` and `dense` flag toxic documents whose number of distinct abusive words, in total and per byte
    respectively, exceeds the median for toxic documents in their language.

    A null label excludes a document from that category's model. Duplicates and near-duplicates count once, and ids
    that are null or map to multiple texts are ignored. With no toxic examples, the model flags nothing.
    """
    with scratch_scope():
        if max_rows is None:
            train_df = build_full_training_set(docs, labels, categories)
        else:
            train_df = deduplicate_examples(
                materialize(
                    labelled_sample(docs, labels, categories, max_rows),
                    "toxicity-sample",
                )
            )
        markers = _select_marker_words(train_df)
        marker_scores = blockwise_udf(
            partial(_score_markers, markers), _MARKER_SCORES_SCHEMA
        )("text").alias("described")
        fold = pmod(xxhash64("text"), lit(num_folds)).alias("fold")
        size = octet_length("text").alias("size")
        examples = train_df.select(
            "doc_id", "labels", "language", fold, size, marker_scores
        )
        num_rows = train_df.count()
        if num_rows <= LOCAL_ROWS:
            return _fit_in_memory(
                examples.toArrow().sort_by("doc_id"), markers, categories, discover
            )
        # Fitting scans the data many times, so cap the partition count to limit task startup overhead.
        num_partitions = min(
            num_rows // LOCAL_ROWS + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        return _fit_in_spark(
            materialize(examples, "described-examples"),
            markers,
            categories,
            discover,
            num_folds,
            num_partitions,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `toxicity` (the last category's probability), `toxic` (above `threshold`) and `category_scores`.

    Scoring uses only the full text and needs no shuffle, so rows with null or duplicate ids are scored like any
    other. A null text is scored as an empty text.
    Empty input gives empty output. Existing columns are preserved unless they share a name with an output column.
    """
    return expand_struct(docs, _prediction_column(model, threshold))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, leaving the schema unchanged."""
    return docs.filter(~_prediction_column(model, threshold)["toxic"])


def _prediction_column(model: ToxicityModel, threshold: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        scores = model.probabilities(texts)
        fields = [
            scores[-1],
            scores[-1] > threshold,
            pa.StructArray.from_arrays(scores, model.categories),
        ]
        return pa.StructArray.from_arrays(
            fields, ["toxicity", "toxic", "category_scores"]
        )

    category_fields = ", ".join(f"`{name}`: double" for name in model.categories)
    return blockwise_udf(
        predict,
        f"toxicity double, toxic boolean, category_scores struct<{category_fields}>",
    )(sanitize_text())


def _fit_in_memory(
    examples: pa.Table,
    markers: dict[str, float],
    categories: Sequence[str],
    discover: bool,
) -> ToxicityModel:
    features = _build_feature_matrix(
        examples["described"].combine_chunks(), len(markers)
    )
    labels = _label_matrix(examples["labels"].combine_chunks(), len(categories))
    derived = (
        _derive_categories(features, list(markers), labels[:, -1], examples)
        if discover
        else {}
    )
    targets = derived | dict(zip(categories, labels.T, strict=True))
    chain = fit_chain(
        features, np.column_stack(list(targets.values())), examples["fold"].to_numpy()
    )
    return ToxicityModel(markers, list(targets), chain)


def _fit_in_spark(
    examples: DataFrame,
    markers: dict[str, float],
    categories: Sequence[str],
    discover: bool,
    num_folds: int,
    num_partitions: int,
) -> ToxicityModel:
    def fit(df: DataFrame, label_cols: list[Column]) -> list[np.ndarray]:
        labels = array(*(label_col.cast("double") for label_col in label_cols)).alias(
            "labels"
        )
        train_df = df.select("described", labels, "fold")
        read_batch = partial(_batch_to_examples, len(markers), len(label_cols))
        return fit_distributed_chain(
            train_df.repartition(num_partitions),
            read_batch,
            len(markers) + 1,
            len(label_cols),
            num_folds,
        )

    targets = {name: col("labels")[i] for i, name in enumerate(categories)}
    if discover:
        is_toxic = targets[categories[-1]] == 1
        examples, derived = _derive_categories_in_spark(
            examples,
            is_toxic,
            *_flag_abusive_markers(list(markers), fit(examples, [is_toxic])[0]),
        )
        targets = derived | targets
    return ToxicityModel(markers, list(targets), fit(examples, list(targets.values())))


def _batch_to_examples(
    markers: int, categories: int, batch: pa.RecordBatch
) -> Examples:
    return (
        _build_feature_matrix(batch["described"], markers),
        _label_matrix(batch["labels"], categories),
        batch["fold"].to_numpy(),
    )


def _label_matrix(labels: pa.ListArray, categories: int) -> np.ndarray:
    return labels.flatten().cast(pa.float64()).to_numpy(False).reshape(-1, categories)


def _select_marker_words(train_df: DataFrame) -> dict[str, float]:
    """Select words and stems associated with any toxic category by a G-test, and return their rates in clean text."""
    labelled = train_df.select("text", (array_max("labels") == 1).alias("toxic"))
    clean_size = when(~col("toxic"), octet_length("text"))
    class_sizes = labelled.agg(
        count_if("toxic"), F.count(clean_size), F.sum(clean_size)
    )
    num_toxic, num_clean, clean_bytes = class_sizes.first()
    partial_counts = labelled.mapInArrow(
        _count_document_frequencies, "word string, toxic bigint, clean bigint"
    )
    doc_freqs = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = col("toxic") / max(num_toxic, 1) / ((col("clean") + 0.5) / (num_clean + 1))
    toxic_freq = col("toxic")
    clean_freq = col("clean")
    class_sizes = (lit(num_toxic), lit(num_clean))
    twice_log_lik = 2 * (
        _log_likelihood(toxic_freq, clean_freq)
        + _log_likelihood(class_sizes[0] - toxic_freq, class_sizes[1] - clean_freq)
    )
    is_significant = (lift >= MIN_MARKER_LIFT) & (
        twice_log_lik - 2 * _log_likelihood(*class_sizes) >= MIN_MARKER_G_STATISTIC
    )
    markers = sorted(
        doc_freqs.filter((toxic_freq > 1) & is_significant)
        .select("word", "clean")
        .collect()
    )
    return {
        word: MIN_MARKER_LIFT * (clean_count + 1) / (clean_bytes or 1)
        for word, clean_count in markers
    }


def _log_likelihood(num_toxic: Column, num_clean: Column) -> Column:
    """Return the log-likelihood of the toxic and clean document counts under their observed proportions."""
    toxic_term, clean_term = (
        when(count > 0, count * log(count / (num_toxic + num_clean))).otherwise(0)
        for count in (num_toxic, num_clean)
    )
    return toxic_term + clean_term


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of every word and stem, per block of texts."""
    for batch in batches:
        for chunk in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            words = Words.of(batch["text"][chunk])
            is_toxic = batch["toxic"][chunk].to_numpy(False)
            word_ids, word_text_indices = _distinct_pairs(words.ids, words.owners())
            for form in _iter_word_forms(words):
                encoded = form.dictionary_encode(null_encoding="encode")
                form_ids, text_indices = _distinct_pairs(
                    encoded.indices.to_numpy()[word_ids], word_text_indices
                )
                ids_by_class = (
                    form_ids[is_toxic[text_indices]],
                    form_ids[~is_toxic[text_indices]],
                )
                counts = [
                    np.bincount(ids, minlength=len(encoded.dictionary))
                    for ids in ids_by_class
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["word", "toxic", "clean"]
                ).drop_null()
        release_freed_memory()


def _distinct_pairs(
    ids: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = np.unique(ids.astype(np.int64) << 32 | text_indices, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _iter_word_forms(words: Words) -> Iterator[pa.Array]:
    """Yield the lowercased, punctuation-trimmed vocabulary, then its stems of each length (null for shorter words)."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION).cast(
        pa.string()
    )
    yield normalized
    lengths = pc.utf8_length(normalized)
    for length in STEM_LENGTHS:
        wildcard = pc.if_else(
            pc.greater_equal(lengths, length), "*", pa.scalar(None, pa.string())
        )
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), wildcard, ""
        )


def _score_markers(markers: dict[str, float], texts: pa.Array) -> pa.ListArray:
    """Score each marker in each text by how far its observed count exceeds its expected count.

    Without this baseline, any very long text would accumulate enough incidental matches to look toxic.
    """
    words = Words.of(texts)
    marker_array = pa.array(list(markers), pa.string())
    width = max(len(markers), 1)
    markers_by_word = np.stack(
        [
            pc.index_in(form, marker_array).fill_null(-1).to_numpy()
            for form in _iter_word_forms(words)
        ]
    )
    has_marker = (markers_by_word >= 0).any(axis=0)[words.ids]
    matches = markers_by_word[:, words.ids[has_marker]]
    keys, counts = np.unique(
        (words.owners()[has_marker] * width + matches)[matches >= 0], return_counts=True
    )
    (text_indices, marker_ids), text_sizes = (
        np.divmod(keys, width),
        pc.binary_length(texts).to_numpy(),
    )
    expected_counts = (
        np.fromiter(markers.values(), float)[marker_ids] * text_sizes[text_indices]
    )
    scores = np.maximum(np.log2((1 + counts) / (1 + expected_counts)), 0)
    return group_into_lists(
        pa.StructArray.from_arrays([marker_ids, scores], ["marker", "surprise"]),
        text_indices,
        len(texts),
    )


def _build_feature_matrix(marker_scores: pa.ListArray, markers: int) -> SparseMatrix:
    """Build a sparse matrix with one column per marker, followed by an intercept column."""
    columns, scores = (field.to_numpy() for field in marker_scores.flatten().flatten())
    rows = pc.list_parent_indices(marker_scores).to_numpy()
    order = np.argsort(columns, kind="stable")
    features = SparseMatrix(
        rows[order], columns[order], scores[order], len(marker_scores), markers
    )
    return features.with_column(np.ones(len(marker_scores)))


def _derive_categories(
    features: SparseMatrix,
    markers: list[str],
    toxic_labels: np.ndarray,
    examples: pa.Table,
) -> dict[str, np.ndarray]:
    """Derive abuse kind and severity labels from the markers with positive weight in an overall toxicity model."""
    is_labelled = ~np.isnan(toxic_labels)
    is_toxic = toxic_labels == 1
    is_abusive, is_word = _flag_abusive_markers(
        markers, fit_logistic(features.only(is_labelled), toxic_labels[is_labelled])
    )
    occurrences = features.only(is_toxic).scaled(is_abusive)
    occurrences = replace(occurrences, values=np.ones(len(occurrences.values)))

    languages, sizes = (
        examples[name].to_numpy()[is_toxic] for name in ("language", "size")
    )
    derived = {
        f"{_KIND_PREFIX}{n}": kind
        for n, kind in enumerate(
            discover_categories(occurrences, is_word, languages).T, 1
        )
    }
    word_counts = occurrences.times(is_word)
    for name, metric in {
        "varied": word_counts,
        "dense": word_counts / np.maximum(sizes, 1),
    }.items():
        medians = {
            language: np.median(metric[languages == language])
            for language in np.unique(languages)
        }
        derived[name] = metric > np.array([medians[language] for language in languages])
    labels = np.tile(np.where(is_labelled, 0.0, np.nan), (len(derived), 1))
    labels[:, is_toxic] = list(derived.values())
    return dict(zip(derived, labels, strict=True))


def _derive_categories_in_spark(
    examples: DataFrame, is_toxic: Column, is_abusive: np.ndarray, is_word: np.ndarray
) -> tuple[DataFrame, dict[str, Column]]:
    """Spark version of `_derive_categories`. Return `examples` with helper columns, and label expressions over them."""
    masks = {"uses": is_abusive, "words": is_abusive & is_word}
    examples = examples.withColumns(
        {name: filter_markers("described.marker", mask) for name, mask in masks.items()}
    )
    toxic_df = materialize(
        examples.filter(is_toxic).select("doc_id", "language", "size", *masks),
        "toxic-examples",
    )
    derived = {
        f"{_KIND_PREFIX}{n}": kind
        for n, kind in enumerate(
            discover_categories_distributed(toxic_df, len(is_word)), 1
        )
    }
    metrics = {
        "varied": F.size("words"),
        "dense": F.size("words") / greatest("size", lit(1)),
    }
    medians = toxic_df.groupBy("language").agg(
        *(median(metric).alias(name) for name, metric in metrics.items())
    )
    derived |= {name: metric > col(name) for name, metric in metrics.items()}
    labels = {
        name: when(is_toxic, label).otherwise(is_toxic)
        for name, label in derived.items()
    }
    return examples.join(broadcast(medians), "language", "left"), labels


def _flag_abusive_markers(
    markers: list[str], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two feature masks: abusive according to the overall toxicity `weights`, and whole word (not a stem)."""
    positive_markers = {
        marker for marker, weight in zip(markers, weights) if weight > 0
    }
    # Regularization puts the weight on either a word or one of its stems, but both are abusive.
    marker_forms = [
        {marker, *(f"{marker[:length]}*" for length in STEM_LENGTHS)}
        for marker in markers
    ]
    abusive_forms = set().union(
        *(forms for forms in marker_forms if forms & positive_markers)
    )
    is_word = np.array([not marker.endswith("*") for marker in markers] + [False])
    return np.array([marker in abusive_forms for marker in markers] + [False]), is_word
