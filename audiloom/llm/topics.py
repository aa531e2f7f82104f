"""Topic assignment using latent semantic analysis and k-means, fitted on the whole corpus.

Each text's words are weighted by per-language IDF and feature-hashed into a short signed vector (a sketch).
Sketches are centred on their language's mean so that the clusters reflect subject matter rather than language.
They are then projected onto the top principal components and clustered, and each document is assigned to the
centroid with the highest cosine similarity.

Fitting reads the texts once and materializes their word counts. Every later step is a Spark aggregation over the
materialized rows, and the driver collects only the totals, whose size does not grow with the number of documents.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    xxhash64,
)

from audiloom.llm.arrays import split_by_size, release_freed_memory
from audiloom.llm.columns import (
    BLOCK_BYTES,
    blockwise_udf,
    language_hash,
    sanitize_text,
)
from audiloom.llm.joins import lookup
from audiloom.llm.samples import NUM_SIGNATURES, bounded_sample, lot, minhash_signatures
from audiloom.llm.words import approx_word_hashes
from audiloom.operators.frames import fits_broadcast
from audiloom.sources.scratch import materialize, scratch_scope

NUM_TOPICS = 8
NUM_WORD_BUCKETS = 2**20
SKETCH_WIDTH = 1024
NUM_RESTARTS = 10
# Random hyperplanes that split the documents into LSH cells. K-means restarts are compared on the per-cell sums.
NUM_LSH_PLANES = 14
# K-means has converged when an iteration improves the total similarity to the centroids by less than this fraction.
TOLERANCE = 1e-4
# A word found in this fraction of a language's texts gets half weight. Rarer words say little about a broad topic.
RARE_WORD_SHARE = 0.02

_MIN_ROW_BYTES = 1024
_WORD_COUNTS_SCHEMA = (
    "buckets binary, counts binary, language bigint, signatures array<bigint>"
)

# Sparse word counts in coordinate format: text index, hash bucket and count.
BucketCounts = tuple[np.ndarray, np.ndarray, np.ndarray]
# An array of keys and a matrix with one row per key.
KeyedVectors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model. `rarity` holds each word bucket's IDF, and `centres` maps a sketch to topic scores.

    `baselines` holds the mean scores for each of the sorted, hashed `languages`, with the overall mean last.
    """

    rarity: np.ndarray
    centres: np.ndarray
    languages: np.ndarray
    baselines: np.ndarray

    def topics(self, texts: pa.Array, languages: pa.Array) -> pa.Array:
        """Predict each text's topic, or null if it has no word shared by the training texts of its language."""
        language_ids = languages.to_numpy()
        predictions = []
        baseline_idx = np.where(
            np.isin(language_ids, self.languages),
            np.searchsorted(self.languages, language_ids),
            -1,
        )
        for chunk in _blocks(texts, BLOCK_BYTES // 4):
            bucket_counts = _count_buckets(
                *approx_word_hashes(texts[chunk]), language_ids[chunk]
            )
            sketches = _compute_sketches(
                self.rarity, bucket_counts, len(language_ids[chunk])
            )
            scores = sketches @ self.centres - self.baselines[baseline_idx[chunk]]
            predictions.append(
                pa.array(scores.argmax(axis=1), mask=~sketches.any(axis=1))
            )
        return pa.concat_arrays(predictions)


def fit_topic_model(
    docs: DataFrame,
    num_topics: int = NUM_TOPICS,
    max_rows: int | None = None,
    seed: int = 0,
) -> TopicModel:
    """Fit up to `num_topics` topics on all full texts. For a quick trial, `max_rows` samples that many distinct texts.

    Duplicates and near-duplicates share a total weight of one, so a page that makes up a third of the corpus does
    not get its own topic. A missing `lang` column or null values in it are treated as a single language.
    Empty input gives a model with no known words.
    """
    if num_topics < 1:
        raise ValueError("there must be at least one topic")
    texts = docs.select(sanitize_text(), language_hash(docs)).toDF("text", "language")
    rng = np.random.default_rng(seed)
    with scratch_scope():
        word_counts = _with_duplicate_weights(
            _build_word_counts(
                texts if max_rows is None else _sample_texts(texts, max_rows, seed)
            )
        )
        rarity = _compute_idf(word_counts)
        languages, sums = _sum_vectors_by_key(
            word_counts, partial(_sum_by_language, rarity)
        )
        if not len(languages):
            return TopicModel(
                rarity, np.zeros((SKETCH_WIDTH, 1)), languages, np.zeros((1, 1))
            )
        sums = np.vstack([sums, sums.sum(axis=0)])
        means = sums[:, 1:] / sums[:, :1]
        _, gram = _sum_vectors_by_key(word_counts, partial(_sum_outer_products, rarity))
        # After centring, k topics span k - 1 dimensions. Any further component would be noise.
        directions = np.linalg.eigh(gram - sums[:-1, 1:].T @ means[:-1]).eigenvectors[
            :, -max(num_topics - 1, 1) :
        ]
        planes = directions.T @ rng.standard_normal((SKETCH_WIDTH, NUM_LSH_PLANES))
        project = partial(_project_points, rarity, languages, means, directions, planes)
        points = materialize(
            word_counts.mapInArrow(project, "cell bigint, point array<double>"),
            "topic-points",
        )
        centres = directions @ _fit_centroids(points, num_topics, rng).T
    return TopicModel(rarity, centres.astype(np.float32), languages, means @ centres)


def with_topics(docs: DataFrame, model: TopicModel) -> DataFrame:
    """Add `topic` to every row, based on its full text and without a shuffle. Null and empty texts get a null topic.

    Ties go to the lowest topic number. Ids are not read, other columns pass through, and empty input stays empty.
    """
    return docs.withColumn(
        "topic",
        blockwise_udf(model.topics, "int")(sanitize_text(), language_hash(docs)),
    )


def _sample_texts(texts: DataFrame, max_rows: int, seed: int) -> DataFrame:
    hashed = texts.withColumn("hash", xxhash64("text"))
    hashes = materialize(hashed.select("hash").distinct(), "text-hashes")
    return hashed.join(
        broadcast(bounded_sample(hashes, lot("hash", lit(seed)), max_rows)), "hash"
    ).drop("hash")


def _blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split texts into slices that bound the memory used by both the texts and their sketches."""
    return split_by_size(
        np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES), block_bytes
    )


def _count_buckets(
    hashes: np.ndarray, lengths: np.ndarray, languages: np.ndarray
) -> BucketCounts:
    text_language_keys = (
        np.arange(len(lengths)) * NUM_WORD_BUCKETS + languages % NUM_WORD_BUCKETS
    )
    keys = (
        np.repeat(text_language_keys, lengths)
        ^ hashes.view(np.int64) & NUM_WORD_BUCKETS - 1
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys // NUM_WORD_BUCKETS, keys & NUM_WORD_BUCKETS - 1, counts


def _build_word_counts(texts: DataFrame) -> DataFrame:
    """Materialize a `_WORD_COUNTS_SCHEMA` row for each text with words. Buckets and counts are packed as int32."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[chunk] for batch in batches for chunk in _blocks(batch["text"])
        ):
            hashes, lengths = approx_word_hashes(block["text"])
            text_indices, *buckets_and_counts = _count_buckets(
                hashes, lengths, block["language"].to_numpy()
            )
            offsets = pa.py_buffer(
                4
                * np.searchsorted(text_indices, np.arange(len(block) + 1)).astype(
                    np.int32
                )
            )
            column_buffers = (
                [None, offsets, pa.py_buffer(values.astype("<i4"))]
                for values in buckets_and_counts
            )
            packed = [
                pa.Array.from_buffers(pa.binary(), len(block), buffers)
                for buffers in column_buffers
            ]
            columns = [
                *packed,
                block["language"],
                _matrix_to_list_array(minhash_signatures(hashes, lengths)),
            ]
            yield pa.record_batch(
                columns, ["buckets", "counts", "language", "signatures"]
            ).filter(lengths > 0)

    return materialize(
        texts.mapInArrow(count_words, _WORD_COUNTS_SCHEMA), "word-counts"
    )


def _unpack_bucket_counts(block: pa.RecordBatch) -> BucketCounts:
    text_indices = np.repeat(
        np.arange(len(block)), pc.binary_length(block["buckets"]).to_numpy() // 4
    )
    packed = (
        b"".join(block[name].to_numpy(zero_copy_only=False))
        for name in ("buckets", "counts")
    )
    return text_indices, *(np.frombuffer(buffer, "<i4") for buffer in packed)


def _iter_word_count_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word-count blocks, which are smaller than text blocks because their sketches are summed as float64."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _blocks(batch["buckets"], BLOCK_BYTES // 2)
    )


def _with_duplicate_weights(word_counts: DataFrame) -> DataFrame:
    """Replace each row's signatures with a `vote` weight: 1 / the size of its near-duplicate group in its language.

    A single signature can match on just a common line, so the second-highest match count is used as the group size.
    """
    with_ids = word_counts.withColumn(
        "place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    join_keys = array(
        *(
            xxhash64("language", lit(i), col("signatures")[i])
            for i in range(NUM_SIGNATURES)
        )
    )
    exploded = with_ids.select("place", explode(join_keys).alias("mark"))
    matches = lookup(
        exploded,
        exploded.groupBy("mark").count().filter(col("count") > 1),
        ["mark"],
        "place",
        "inner",
    )
    group_size = get(sort_array(collect_list("count"), asc=False), 1).alias("copies")
    duplicates = materialize(
        matches.groupBy("place").agg(group_size).dropna(), "copied-texts"
    )
    if fits_broadcast(duplicates):
        joined = with_ids.join(broadcast(duplicates), "place", "left")
    else:
        joined = materialize(
            with_ids.drop("signatures").join(
                duplicates.hint("shuffle_hash"), "place", "left"
            ),
            "voters",
        )
    return joined.select(
        "buckets", "counts", "language", (1 / coalesce("copies", lit(1))).alias("vote")
    )


def _sum_vectors_by_key(
    df: DataFrame, map_fn: Callable[[Iterable[pa.RecordBatch]], Iterable[KeyedVectors]]
) -> KeyedVectors:
    """Sum the vectors that `map_fn` emits by key, and return the sorted keys with their sums.

    Each task emits one vector per key regardless of its row count, so the input is coalesced to one task per core.
    """

    def sum_by_key(parts: Iterable[KeyedVectors]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for keys, vectors in parts:
            for key, vector in zip(keys.tolist(), vectors, strict=True):
                sums[key] += vector
        release_freed_memory()
        if sums:
            yield pa.record_batch(
                [
                    pa.array(list(sums)),
                    _matrix_to_list_array(np.stack(list(sums.values()))),
                ],
                ["key", "total"],
            )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_by_key(
            (batch["key"].to_numpy(), _list_array_to_matrix(batch["total"]))
            for batch in batches
        )

    schema = "key bigint, total array<double>"
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partial_sums = df.coalesce(num_cores).mapInArrow(
        lambda batches: sum_by_key(map_fn(batches)), schema
    )
    table = (
        partial_sums.repartition("key")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("key")
    )
    return table["key"].to_numpy(), _list_array_to_matrix(
        table["total"].combine_chunks()
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 0)


def _compute_idf(word_counts: DataFrame) -> np.ndarray:
    """Compute each bucket's inverse document frequency within its language, damped for rare buckets."""
    language_sizes = dict(word_counts.groupBy("language").sum("vote").collect())
    idf = np.zeros(NUM_WORD_BUCKETS, np.float16)
    if not language_sizes:
        return idf

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[KeyedVectors]:
        doc_freqs, relative_freqs = totals = np.zeros((2, NUM_WORD_BUCKETS))
        for block in _iter_word_count_blocks(batches):
            (text_indices, buckets, _), weights = (
                _unpack_bucket_counts(block),
                block["vote"].to_numpy(),
            )
            num_docs = np.array(
                [
                    language_sizes[language]
                    for language in block["language"].to_numpy().tolist()
                ]
            )
            np.add.at(doc_freqs, buckets, weights[text_indices])
            np.add.at(relative_freqs, buckets, (weights / num_docs)[text_indices])
        yield np.arange(totals.size // SKETCH_WIDTH), totals.reshape(-1, SKETCH_WIDTH)

    doc_freqs, relative_freqs = _sum_vectors_by_key(word_counts, count_doc_freqs)[
        1
    ].reshape(2, NUM_WORD_BUCKETS)
    is_shared = doc_freqs.round(6) > 1
    # If words from several languages collide in a bucket, `num_docs` is the harmonic mean of those languages' sizes.
    doc_freqs, num_docs = (
        doc_freqs[is_shared],
        doc_freqs[is_shared] / relative_freqs[is_shared],
    )
    idf[is_shared] = (
        np.log((num_docs + 1) / doc_freqs).clip(0)
        * doc_freqs
        / (doc_freqs + RARE_WORD_SHARE * num_docs + 2)
    )
    return idf


def _compute_sketches(
    rarity: np.ndarray, bucket_counts: BucketCounts, num_texts: int
) -> np.ndarray:
    text_indices, buckets, counts = bucket_counts
    weights = np.sqrt(counts) * rarity[buckets] * (1 - 2 * (buckets & 1))
    sums = np.bincount(
        text_indices * SKETCH_WIDTH + (buckets >> 1 & SKETCH_WIDTH - 1),
        weights,
        num_texts * SKETCH_WIDTH,
    )
    return _l2_normalize(sums.reshape(-1, SKETCH_WIDTH).astype(np.float32))


def _iter_sketch_blocks(
    rarity: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the languages, weights and sketches of each block, skipping texts with no known words."""
    for block in _iter_word_count_blocks(batches):
        sketches = _compute_sketches(rarity, _unpack_bucket_counts(block), len(block))
        has_words = sketches.any(axis=1)
        yield block["language"].to_numpy()[has_words], block["vote"].to_numpy()[
            has_words
        ], sketches[has_words]


def _sum_by_language(
    rarity: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[KeyedVectors]:
    """Yield per-language vectors holding the total weight followed by the weighted sum of the sketches."""
    for languages, weights, sketches in _iter_sketch_blocks(rarity, batches):
        unique_languages = np.unique(languages)
        weight_matrix = (unique_languages[:, None] == languages) * weights
        yield unique_languages, np.column_stack(
            [weight_matrix.sum(axis=1), weight_matrix @ sketches]
        )


def _sum_outer_products(
    rarity: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[KeyedVectors]:
    """Yield each block's weighted Gram matrix (the sum of its sketches' outer products), keyed by matrix row."""
    for _, weights, sketches in _iter_sketch_blocks(rarity, batches):
        weighted = sketches * np.sqrt(weights)[:, None]
        yield np.arange(SKETCH_WIDTH), weighted.T @ weighted


def _project_points(
    rarity: np.ndarray,
    languages: np.ndarray,
    means: np.ndarray,
    directions: np.ndarray,
    planes: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's LSH cell and projection, centred on its language mean and with its weight as its norm."""
    projected_means = means @ directions
    for text_languages, weights, sketches in _iter_sketch_blocks(rarity, batches):
        # Round so that a text equal to its language mean gives a zero vector, not normalized floating-point noise.
        points = _l2_normalize(
            (
                sketches @ directions
                - projected_means[np.searchsorted(languages, text_languages)]
            ).round(9)
        )
        cells = (points @ planes > 0) @ (1 << np.arange(NUM_LSH_PLANES))
        yield pa.record_batch(
            [cells, _matrix_to_list_array(points * weights[:, None])], ["cell", "point"]
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit_centroids(
    points: DataFrame, num_topics: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit one centroid per topic with k-means over all points, seeded by the best restart on the LSH cell sums."""

    def key_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[KeyedVectors]:
        return (
            (batch["cell"].to_numpy(), _list_array_to_matrix(batch["point"]))
            for batch in batches
        )

    def sum_by_centre(
        centres: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[KeyedVectors]:
        return (
            (
                np.arange(len(centres)),
                _sum_by_cluster(_list_array_to_matrix(batch["point"]), centres),
            )
            for batch in batches
        )

    _, cell_sums = _sum_vectors_by_key(points, key_by_cell)
    restarts = (
        _run_spherical_k_means(
            partial(_sum_by_cluster, cell_sums),
            _init_centroids(cell_sums, num_topics, rng),
        )
        for _ in range(NUM_RESTARTS)
    )
    initial_centres, _ = max(restarts, key=lambda result: round(result[1], 6))
    return _run_spherical_k_means(
        lambda centres: _sum_vectors_by_key(points, partial(sum_by_centre, centres))[1],
        initial_centres,
    )[0]


def _init_centroids(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Choose up to `k` initial centroids with k-means++, weighting each point by its norm."""
    norms = np.linalg.norm(points, axis=1)
    centres = []
    distances = norms
    while len(centres) < k and distances.sum() > 1e-3:
        centres.append(
            points[idx := rng.choice(len(points), p=distances / distances.sum())]
            / norms[idx]
        )
        distances = (norms - (points @ np.transpose(centres)).max(axis=1)).clip(0)
    return np.array(centres or [np.zeros(points.shape[1])])


def _sum_by_cluster(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.eye(len(centres))[(points @ centres.T).argmax(axis=1)].T @ points


def _run_spherical_k_means(
    sum_clusters: Callable[[np.ndarray], np.ndarray], centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run spherical k-means to convergence. Return the centroids and the points' total similarity to them."""
    similarity = 0.0
    while True:
        sums = sum_clusters(centres)
        centres = _l2_normalize(sums)
        prev_similarity = similarity
        similarity = np.linalg.norm(sums, axis=1).sum()
        if similarity - prev_similarity <= TOLERANCE * similarity:
            return centres, similarity
