"""Text span replacement. A span has a `start` and an exclusive `end`, both zero-based code point offsets."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, when

from audiloom.llm.columns import blockwise_udf, sanitize_text


def replace_spans(docs: DataFrame, spans: Column, replacement: str = "") -> DataFrame:
    """Replace the spans in each `text` with `replacement`, and update `n_chars` if that column exists.

    Spans must be sorted by start. Overlapping spans are merged. Rows without spans are unchanged.
    """

    def replace_in_text(text: str, text_spans: list[dict]) -> str:
        segments, offset = [], 0
        for span in text_spans:
            if span["start"] >= offset:
                segments.append(text[offset : span["start"]])
            offset = max(offset, span["end"])
        return replacement.join([*segments, text[offset:]])

    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> list[str | None]:
        return [
            replace_in_text(*row) if row[1] else None
            for row in zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        ]

    has_spans = size(spans) > 0
    rewritten = blockwise_udf(replace_in_batch, "string")(
        when(has_spans, sanitize_text()), spans
    )
    docs = docs.withColumn("text", coalesce(rewritten, col("text")))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", when(has_spans, length).otherwise(col("n_chars")))
