"""Build training sets from all labelled documents or from bounded, deterministic samples."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exists,
    min_by,
    posexplode,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from audiloom.llm.columns import blockwise_udf, language_hash, sanitize_text
from audiloom.llm.words import Words
from audiloom.operators.frames import fits_broadcast
from audiloom.sources.scratch import materialize

NUM_SIGNATURES = 6
# Multiplying by an odd number permutes 64-bit hashes. Each signature combines the minima of two such permutations.
_MINHASH_PERMUTATIONS = np.random.default_rng(0).integers(
    2**64, size=(NUM_SIGNATURES, 2), dtype=np.uint64
) | np.uint64(1)


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1), so sampling is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `sample_key` (see `lot`), prefiltering to minimise the shuffle."""
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    agg_fn: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Sample up to `max_rows` documents as (doc_id, text, labels, language), with the 0/1 `label_cols` in `labels`.

    Duplicate texts become one example, with labels aggregated by `agg_fn`. Rows with no id or no labels are dropped,
    as are ids that map to several different texts, since the label applies to only one of them. `language` is a hash
    of `lang`, if present. Sampling needs only the ids, so the corpus text is scanned once.
    """
    doc_labels = _aggregate_labels(labels, label_cols, agg_fn)
    eligible_df = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labelled-ids",
    )
    texts = docs.select("doc_id", "text", language_hash(docs).alias("language"))
    sampled_df = texts.join(
        broadcast(bounded_sample(eligible_df, lot("doc_id"), max_rows)), "doc_id"
    )
    has_single_text = (F.min(xxhash64("text")) == F.max(xxhash64("text"))).alias(
        "one_text"
    )
    language = F.min("language").alias("language")
    by_id_df = sampled_df.groupBy("doc_id", "labels").agg(
        F.min(sanitize_text()).alias("text"), has_single_text, language
    )
    merged_labels = array(
        *(agg_fn(col("labels")[i]) for i in range(len(label_cols)))
    ).alias("labels")
    return (
        by_id_df.filter("one_text")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), merged_labels, language)
    )


def deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Drop near duplicates of earlier rows with the same labels from a materialized `labelled_sample`.

    Otherwise a model would overfit to the words of a page that was copied many times with small edits.
    Only ids from the sample are broadcast, so the sample's size limit also bounds the broadcast.
    """
    signatures = blockwise_udf(_compute_signatures, "array<bigint>")("text").alias(
        "signatures"
    )
    retained_ids = _first_occurrence_ids(
        sample_df.select("doc_id", "labels", signatures)
    )
    return sample_df.join(
        broadcast(materialize(retained_ids, "varied-ids")), "doc_id", "left_semi"
    )


def build_full_training_set(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Materialize all labelled documents, deduplicated as in `deduplicate_examples`, with no size limit.

    Duplicates are detected by digest and MinHash signature. Texts are shuffled only if the retained ids are too large
    to broadcast.
    """
    keys_df = docs.select(
        "doc_id",
        xxhash64("text").alias("hash"),
        unhex(sha2(sanitize_text(), 256)).alias("digest"),
        language_hash(docs).alias("language"),
        blockwise_udf(_compute_signatures, "array<bigint>")(sanitize_text()).alias(
            "signatures"
        ),
    )
    labelled_df = materialize(keys_df, "text-keys").join(
        _aggregate_labels(labels, label_cols, F.max), "doc_id"
    )
    common_aggs = [F.min(name).alias(name) for name in ("language", "signatures")]
    has_single_text = (F.min("hash") == F.max("hash")).alias("one_text")
    has_duplicates = (count("*") > 1).alias("repeated")
    by_id_df = labelled_df.groupBy("doc_id", "labels").agg(
        F.min("digest").alias("digest"), has_single_text, has_duplicates, *common_aggs
    )
    merged_labels = array(
        *(F.max(col("labels")[i]) for i in range(len(label_cols)))
    ).alias("labels")
    first_doc_aggs = F.min("doc_id").alias("doc_id"), min_by(
        "repeated", "doc_id"
    ).alias("repeated")
    distinct_df = materialize(
        by_id_df.filter("one_text")
        .groupBy("digest")
        .agg(*first_doc_aggs, merged_labels, *common_aggs),
        "distinct-texts",
    )
    retained_df = materialize(
        distinct_df.drop("digest", "signatures").join(
            _first_occurrence_ids(distinct_df), "doc_id"
        ),
        "varied-ids",
    )

    def join_texts(ids_df: DataFrame) -> DataFrame:
        build_side = ids_df.drop("repeated").hint(
            "broadcast" if fits_broadcast(ids_df) else "shuffle_hash"
        )
        return docs.select("doc_id", sanitize_text().alias("text")).join(
            build_side, "doc_id"
        )

    unique_df = join_texts(retained_df.filter(~col("repeated")))
    duplicated_df = join_texts(retained_df.filter("repeated"))
    return materialize(
        unique_df.unionByName(duplicated_df.dropDuplicates(["doc_id"])), "examples"
    )


def _aggregate_labels(
    labels: DataFrame, label_cols: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    flags = array(
        *(agg_fn((col(name).cast("int") > 0).cast("int")) for name in label_cols)
    )
    return (
        labels.groupBy("doc_id")
        .agg(flags.alias("labels"))
        .filter(exists("labels", lambda flag: flag.isNotNull()))
    )


def _first_occurrence_ids(signatures_df: DataFrame) -> DataFrame:
    """Return the ids that are the minimum in all of their signature buckets, among rows with the same `labels`."""
    buckets_df = signatures_df.select("doc_id", "labels", posexplode("signatures"))
    min_ids = buckets_df.groupBy("labels", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        min_ids.groupBy("doc_id")
        .count()
        .filter(col("count") == NUM_SIGNATURES)
        .select("doc_id")
    )


def minhash_signatures(word_hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures over each text's three-word shingles.

    Two texts share a given signature with probability equal to the squared Jaccard similarity of their shingles.
    `word_hashes` holds the concatenated word hashes of all texts, and `word_counts` the number of words per text.
    """
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    shingles = word_hashes.copy()
    for offset, multiplier in enumerate(_MINHASH_PERMUTATIONS[0], 1):
        shingles[:-offset] += (
            word_hashes[offset:]
            * multiplier
            * (text_indices[:-offset] == text_indices[offset:])
        )
    signatures = np.zeros((len(word_counts), NUM_SIGNATURES), np.uint64)
    has_words = word_counts > 0
    starts = (np.cumsum(word_counts) - word_counts)[has_words]
    for (signature_idx, _), permutation in np.ndenumerate(_MINHASH_PERMUTATIONS):
        signatures[has_words, signature_idx] += np.minimum.reduceat(
            shingles * permutation, starts
        )
    return signatures.view(np.int64)


def _compute_signatures(texts: pa.Array) -> list[list[int]]:
    words = Words.of(texts)
    return minhash_signatures(
        words.vocabulary_hashes().astype(np.uint64)[words.ids], words.counts
    ).tolist()
