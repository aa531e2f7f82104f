"""Passage-level deduplication using content-defined chunking.

Every passage of `min_words` words contains a complete gear chunk, so only chunks with a duplicate digest can be part
of a repeated passage. These candidates are extended to exactly the repeated words. Each chunk also carries a digest of
its context (`surroundings`): all the windows it anchors. If that matches an earlier chunk's, the whole context is a
duplicate. This leaves the chunks at passage boundaries; only their context is reread and compared window by window.

Chunks are shuffled once, by digest. Skewed digests are salted into slices, and chunks that cannot be resolved within
their slice also fall back to window comparison, so salting affects the amount of work but never the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    rank,
    sort_array,
    struct,
)

from audiloom.llm.arrays import group_into_lists
from audiloom.llm.columns import blockwise_udf, sanitize_text
from audiloom.llm.gear_chunks import MIN_WIDTH, ChunkedTexts
from audiloom.llm.joins import AnnotatedTexts, document_key, materialize_with_salt
from audiloom.llm.spans import replace_spans
from audiloom.sources.scratch import materialize

MIN_WORDS = 51
SLICE_ROWS = 100_000

_CHUNKS_SCHEMA = (
    "array<struct<start: int, end: int, digest: bigint, surroundings: bigint>>"
)
_WINDOWS_SCHEMA = "array<struct<start: int, end: int, digest: bigint>>"
_LOCATION_COLUMNS = ["doc_id", "checksum", "start", "end"]


def chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return (doc_id, checksum, start, end, digest, surroundings) per chunk. The span covers the chunk's context."""
    if min_words < MIN_WIDTH:
        raise ValueError(f"a repeat needs at least {MIN_WIDTH} words")
    return _explode_spans(
        docs,
        blockwise_udf(partial(_compute_chunks, min_words), _CHUNKS_SCHEMA)(
            sanitize_text()
        ),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Remove repeated passages from `text`, adding `removed_spans` and their total length, `removed_chars`.

    The first occurrence of a passage, ordered by `doc_id` (nulls first) and position, is kept. Later occurrences,
    including those in the same text, are removed in full if they have at least `min_words` words; nothing else is
    removed. Words are delimited by ASCII whitespace, whose type and amount are ignored; in scripts without spaces,
    each character is a word. Digests are 64-bit.
    Rows with the same id and text count as one document and get the same result; different texts with the same id are
    separate documents. All rows are returned, with null and empty texts unchanged. Texts are shuffled at most once.
    Empty input gives empty output. Other columns pass through unless they share a name with an output column.
    """
    texts = AnnotatedTexts(docs)
    duplicates = materialize(
        _find_duplicate_chunks(chunks(docs, min_words), slice_rows), "duplicate-chunks"
    )

    annotated, boundaries_col = texts.with_facts(
        duplicates.filter("NOT repeats")
        .groupBy(_document_struct())
        .agg(collect_set("start"))
    )
    window_spans = blockwise_udf(
        partial(_compute_chunk_windows, min_words), _WINDOWS_SCHEMA
    )(sanitize_text(), col(boundaries_col))
    windows = _explode_spans(
        annotated.filter(col(boundaries_col).isNotNull()), window_spans
    )

    repeats = (
        duplicates.filter("repeats")
        .select(*_LOCATION_COLUMNS)
        .unionByName(_find_duplicate_windows(windows, slice_rows))
    )
    annotated, spans_col = texts.with_facts(_merged(repeats))
    removed_spans = coalesce(col(spans_col), array())
    removed_chars = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    deduplicated = replace_spans(annotated, col(spans_col))
    return deduplicated.withColumns(
        {"removed_spans": removed_spans, "removed_chars": removed_chars}
    ).drop(spans_col)


def _document_struct() -> Column:
    return struct("doc_id", "checksum").alias("document")


def _explode_spans(docs: DataFrame, spans: Column) -> DataFrame:
    return docs.select(document_key().alias("document"), spans.alias("all")).select(
        "document.*", inline("all")
    )


def _has_earlier_occurrence(*keys: str) -> Column:
    """Check whether an earlier location has the same keys. Duplicate rows tie in rank, so neither counts as earlier."""
    return rank().over(Window.partitionBy(*keys).orderBy(*_LOCATION_COLUMNS)) > 1


def _find_duplicate_chunks(all_chunks: DataFrame, slice_rows: int) -> DataFrame:
    """Return the locations of candidate duplicate chunks, with `repeats` set if the whole context is a duplicate."""
    window_spec = Window.partitionBy("digest", "slice").orderBy(
        "surroundings", *_LOCATION_COLUMNS
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_may_vary = col("crowded") | (
        F.min("surroundings").over(full_frame) != F.max("surroundings").over(full_frame)
    )
    salted = materialize_with_salt(all_chunks, "digest", slice_rows)
    candidates = salted.withColumns(
        {"varies": context_may_vary, "copies": count("*").over(full_frame)}
    ).filter("varies OR copies > 1")
    flagged = candidates.withColumn(
        "repeats", _has_earlier_occurrence("digest", "slice", "surroundings")
    )
    return flagged.filter("varies OR repeats").select(*_LOCATION_COLUMNS, "repeats")


def _find_duplicate_windows(windows: DataFrame, slice_rows: int) -> DataFrame:
    """Return the locations of all but the first window per digest. Only each slice's first is ranked across slices."""
    salted = materialize_with_salt(windows, "digest", slice_rows).withColumn(
        "repeats", _has_earlier_occurrence("digest", "slice")
    )
    slice_flagged = materialize(salted.filter("repeats OR crowded"), "judged-windows")
    first_per_slice = (
        slice_flagged.filter("NOT repeats")
        .select("digest", *_LOCATION_COLUMNS)
        .distinct()
    )
    global_flagged = first_per_slice.withColumn(
        "repeats", _has_earlier_occurrence("digest")
    )
    return (
        slice_flagged.select(*global_flagged.columns)
        .unionByName(global_flagged)
        .filter("repeats")
        .select(*_LOCATION_COLUMNS)
    )


def _merged(repeats: DataFrame) -> DataFrame:
    """Merge overlapping spans and return (document, spans). A document has at most two spans per word."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_spans = repeats.groupBy(_document_struct()).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    flagged = distinct_spans.select("document", inline("spans")).withColumn(
        "opens", col("start") > prev_max_end
    )
    numbered = flagged.withColumn("number", count_if("opens").over(window_spec))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = numbered.groupBy("document", "number").agg(span.alias("span"))
    return merged.groupBy("document").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _compute_chunks(width: int, texts: pa.Array) -> pa.Array:
    chunked = ChunkedTexts.of(texts, width)
    last_windows = np.append(chunked.runs, len(chunked.windows))[1:] - 1
    digests = {
        "digest": chunked.chunk_digests(),
        "surroundings": np.add.reduceat(chunked.window_digests(), chunked.runs),
    }
    return _to_span_lists(chunked, chunked.runs, last_windows, digests, len(texts))


def _compute_chunk_windows(
    width: int, texts: pa.Array, chunk_starts: pa.Array
) -> pa.Array:
    chunked = ChunkedTexts.of(texts, width)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(chunk_starts).to_numpy()
    )
    chunk_keys = (
        chunked.owners[chunked.runs] << 32
        | chunked.starts[chunked.windows[chunked.runs]]
    )
    is_requested = np.isin(
        chunk_keys, text_indices << 32 | chunk_starts.flatten().to_numpy()
    )
    selected = np.flatnonzero(
        np.repeat(is_requested, np.diff(chunked.runs, append=len(chunked.windows)))
    )
    return _to_span_lists(
        chunked,
        selected,
        selected,
        {"digest": chunked.window_digests()[selected]},
        len(texts),
    )


def _to_span_lists(
    chunked: ChunkedTexts,
    first_windows: np.ndarray,
    last_windows: np.ndarray,
    digests: dict,
    num_texts: int,
) -> pa.Array:
    fields = [
        *chunked.spans(first_windows, last_windows),
        *(digest.view(np.int64) for digest in digests.values()),
    ]
    return group_into_lists(
        pa.StructArray.from_arrays(fields, ["start", "end", *digests]),
        chunked.owners[first_windows],
        num_texts,
    )
