"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

Every piece carries its byte offsets in the original text, so span annotations, such as secrets or benchmark passages,
can be mapped to tokens.

All three operators read only their input column, so null ids, duplicate ids and duplicate rows do not affect results.
Empty input gives empty output. Columns in `keep` (default: all) pass through unless an output column has the same name.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, zip_with

from audiloom.llm.columns import map_blocks, named, sanitize_text
from audiloom.llm.piece_model import PieceModel

_SPANS_SCHEMA = "starts array<int>, ends array<int>"


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    begin_and_end: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenise each full text, adding the piece `ids` and their UTF-8 byte offsets, `starts` and exclusive `ends`.

    Null and empty texts get only BOS and EOS ids. Invalid UTF-8 is repaired first; offsets refer to the repaired text.
    """
    encode = partial(model.encode, begin_and_end=begin_and_end)
    return map_blocks(
        docs, sanitize_text(), encode, f"ids array<int>, {_SPANS_SCHEMA}", keep
    )


def decode_ids(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `decoded` text. Null and empty lists give empty text, and null or out-of-range ids decode as unknown."""
    return map_blocks(
        df,
        named(ids_col),
        lambda id_lists: [model.decode(id_lists)],
        "decoded string",
        keep,
    )


def round_trip(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one pass, to write training shards and inspect the decoded text.

    Ids are returned as `packed_ids`: little-endian unsigned 32-bit integers, the format data loaders expect.
    """
    schema = f"packed_ids binary, {_SPANS_SCHEMA}, decoded string"
    return map_blocks(
        docs, sanitize_text(), partial(_encode_and_decode, model), schema, keep
    )


def piece_overlap_mask(start: Column, end: Column) -> Column:
    """Return a mask of the pieces in each encoded row that overlap bytes [`start`, `end`), e.g. for loss masking.

    A piece with an empty span belongs to the character that follows it.
    """
    return zip_with(
        "starts",
        "ends",
        lambda piece_start, piece_end: (piece_start < end)
        & (greatest(piece_end, piece_start + 1) > start),
    )


def _encode_and_decode(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
    ids, starts, ends = model.encode(texts)
    buffers = [
        4 * ids.offsets.to_numpy(),
        ids.values.to_numpy().astype(np.dtype("<u4")),
    ]
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
    return [packed_ids, starts, ends, model.decode(ids)]
