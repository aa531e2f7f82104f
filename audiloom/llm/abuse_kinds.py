"""Unsupervised discovery of abuse categories from documents labelled only as toxic.

Abusive words are clustered by co-occurrence. Words from different languages never co-occur, which is uninformative,
so each language is clustered separately, and a split is accepted only if held-out documents confirm it. Clusters are
then merged across languages if they share words or stems. A corpus may yield no categories at all.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, size, when, xxhash64

from audiloom.llm.classifier_chain import SparseMatrix

# A split is accepted if the number of documents with words from both sides is below MAX_MIXING_RATIO times the
# number expected by chance, and more than MIN_Z_SCORE standard deviations below that expectation.
MAX_MIXING_RATIO = 0.4
MIN_Z_SCORE = 3.5
MIN_SIMILARITY = 0.2


def discover_categories(
    marker_matrix: SparseMatrix, is_word: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    """Return one-hot category labels for toxic documents, with NaN for documents that have no category.

    `marker_matrix` flags the abusive markers in each document. Splits use only whole words, since a word always
    co-occurs with its own stem. Languages that form a single cluster have no categories.
    """
    word_matrix = marker_matrix.scaled(is_word)
    centroids = []
    categories = np.full(marker_matrix.height, -1)
    for language in np.unique(languages):
        mask = (languages == language) & (
            word_matrix.times(np.ones(word_matrix.width)) > 0
        )
        clusters = list(_split_clusters(word_matrix, mask))
        if len(clusters) > 1:
            for cluster, category in zip(
                clusters,
                _assign_categories(map(marker_matrix.column_sums, clusters), centroids),
                strict=True,
            ):
                categories[cluster] = category
    return np.where(
        categories[:, None] < 0,
        np.nan,
        categories[:, None] == np.arange(len(centroids)),
    )


def discover_categories_distributed(
    toxic_df: DataFrame, num_markers: int
) -> list[Column]:
    """Distributed version of `discover_categories` that returns one nullable boolean column per category.

    Uses aggregated counts, so `toxic_df` can be a materialised table of any size. It must have `doc_id`, `language`,
    `uses` (abusive marker IDs below `num_markers`) and `words` (the subset of `uses` that are whole words).
    """
    has_words, centroids, category_col = size("words") > 0, [], lit(None)
    for (language,) in sorted(
        toxic_df.filter(has_words).select("language").distinct().collect()
    ):
        predicate = has_words & (col("language") == language)
        clusters = list(_split_clusters_distributed(toxic_df, predicate, num_markers))
        if len(clusters) > 1:
            cluster_doc_freqs = (
                _document_frequencies(toxic_df.filter(cluster), "uses", num_markers)
                for cluster in clusters
            )
            for cluster, category in zip(
                clusters, _assign_categories(cluster_doc_freqs, centroids), strict=True
            ):
                category_col = when(cluster, category).otherwise(category_col)
    return [category_col == category for category in range(len(centroids))]


def filter_markers(column: str, mask: np.ndarray) -> Column:
    """Filter an array column to the marker IDs for which `mask` is true."""
    marker_ids_sql = ", ".join(map(str, [-1, *np.flatnonzero(mask)]))
    return expr(f"filter({column}, marker -> marker IN ({marker_ids_sql}))")


def _assign_categories(
    cluster_doc_freqs: Iterable[np.ndarray], centroids: list[np.ndarray]
) -> Iterator[int]:
    """Yield a distinct category for each cluster of one language, updating `centroids` in place.

    Clusters are matched to centroids by the cosine similarity of their marker document frequencies.
    """
    assigned = set()
    for doc_freqs in cluster_doc_freqs:
        centroid = doc_freqs / np.linalg.norm(doc_freqs)
        similarities = {
            category: centroid @ other / np.linalg.norm(other)
            for category, other in enumerate(centroids)
        }
        candidates = [
            category
            for category in similarities
            if similarities[category] >= MIN_SIMILARITY and category not in assigned
        ]
        category = max(candidates, key=similarities.get, default=len(centroids))
        centroids[category : category + 1] = [
            centroid + sum(centroids[category : category + 1])
        ]
        assigned.add(category)
        yield category


def _split_clusters(
    word_matrix: SparseMatrix, mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect the documents in `mask` and yield one mask per cluster.

    Splitting continues as long as a held-out half confirms the split fitted on the other half.
    """
    holdout_mask = mask & (np.random.default_rng(0).random(len(mask)) < 0.5)
    if not _is_significant_split(
        word_matrix.only(holdout_mask),
        _bipartition_words(word_matrix.only(mask & ~holdout_mask)),
    ):
        yield mask
        return
    left_mask = mask & (
        word_matrix.times(_bipartition_words(word_matrix.only(mask))) > 0
    )
    if 0 < left_mask.sum() < mask.sum():
        yield from _split_clusters(word_matrix, left_mask)
        yield from _split_clusters(word_matrix, mask & ~left_mask)
    else:
        yield mask


def _split_clusters_distributed(
    toxic_df: DataFrame, predicate: Column, num_markers: int
) -> Iterator[Column]:
    """Distributed version of `_split_clusters` that yields one row predicate per cluster."""
    cluster_df = toxic_df.filter(predicate)
    is_holdout = xxhash64("doc_id") % 2 == 0
    holdout_counts = (
        cluster_df.filter(is_holdout)
        .groupBy(*_count_words_by_side(cluster_df.filter(~is_holdout), num_markers))
        .count()
        .toArrow()
    )
    if not _has_low_cooccurrence(
        *(column.to_numpy() for column in holdout_counts.columns)
    ):
        yield predicate
        return
    left_count, right_count = _count_words_by_side(cluster_df, num_markers)
    is_left = left_count > right_count
    if 0 < cluster_df.filter(is_left).count() < cluster_df.count():
        yield from _split_clusters_distributed(
            toxic_df, predicate & is_left, num_markers
        )
        yield from _split_clusters_distributed(
            toxic_df, predicate & ~is_left, num_markers
        )
    else:
        yield predicate


def _document_frequencies(df: DataFrame, column: str, num_markers: int) -> np.ndarray:
    marker_ids, counts = (
        df.select(explode(column)).groupBy("col").count().toArrow().columns
    )
    return np.bincount(marker_ids.to_numpy(), counts.to_numpy(), num_markers)


def _count_words_by_side(df: DataFrame, num_markers: int) -> list[Column]:
    """Return two columns counting a document's words on each side of a bipartition fitted on `df`.

    The bipartition is that of `_bipartition_words`, computed from one co-occurrence total per word pair.
    """
    pairs_df = df.select(explode("words").alias("word"), "words").withColumn(
        "other", explode("words")
    )
    pair_totals = (
        pairs_df.groupBy("word", "other")
        .agg(F.sum(1 / size("words")))
        .toArrow()
        .sort_by("other")
    )
    cooccurrence = SparseMatrix(
        *(column.to_numpy() for column in pair_totals.columns), num_markers, num_markers
    )
    signs = _first_axis_signs(
        cooccurrence.times(np.ones(num_markers)).round(), cooccurrence.times
    )
    return [
        size(filter_markers("words", side_mask)) for side_mask in (signs > 0, signs < 0)
    ]


def _bipartition_words(word_matrix: SparseMatrix) -> np.ndarray:
    """Return each word's sign (1, -1 or 0) on the first correspondence analysis axis, using reciprocal averaging."""
    doc_freqs = word_matrix.column_sums(np.ones(word_matrix.height))
    doc_lengths = np.maximum(word_matrix.times(np.ones(word_matrix.width)), 1)
    return _first_axis_signs(
        doc_freqs,
        lambda axis: word_matrix.column_sums(word_matrix.times(axis) / doc_lengths),
    )


def _first_axis_signs(
    doc_freqs: np.ndarray, matvec: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the signs for `_bipartition_words` by power iteration.

    Given an axis, `matvec` returns for each word the sum of the mean coordinates of the documents containing it.
    """
    axis = np.random.default_rng(0).normal(size=len(doc_freqs)) * (doc_freqs > 0)
    eigenvalue = -1.0
    while True:
        axis = (axis - axis @ doc_freqs / max(doc_freqs.sum(), 1)) * (doc_freqs > 0)
        axis /= np.sqrt(axis**2 @ doc_freqs) or 1
        product = matvec(axis)
        if axis @ product - eigenvalue < 1e-7:
            return np.sign(axis)
        axis, eigenvalue = product / np.maximum(doc_freqs, 1), axis @ product


def _is_significant_split(word_matrix: SparseMatrix, signs: np.ndarray) -> bool:
    """Check whether significantly fewer documents contain words from both sides than expected by chance."""
    return _has_low_cooccurrence(
        word_matrix.times(signs > 0),
        word_matrix.times(signs < 0),
        np.ones(word_matrix.height),
    )


def _has_low_cooccurrence(
    left_counts: np.ndarray, right_counts: np.ndarray, doc_counts: np.ndarray
) -> bool:
    """Run the test for `_is_significant_split` on aggregated counts.

    Entry i represents `doc_counts[i]` documents with `left_counts[i]` and `right_counts[i]` words on the two sides.
    """
    word_counts = left_counts + right_counts
    left_share = doc_counts @ left_counts / max(doc_counts @ word_counts, 1)
    mixing_probs = (1 - left_share**word_counts - (1 - left_share) ** word_counts) * (
        word_counts > 0
    )
    observed = doc_counts @ (left_counts * right_counts > 0)
    expected = doc_counts @ mixing_probs
    stddev = np.sqrt(max(doc_counts @ (mixing_probs * (1 - mixing_probs)), 1))
    return observed < min(MAX_MIXING_RATIO * expected, expected - MIN_Z_SCORE * stddev)
