"""A SentencePiece model that tracks each piece's byte offsets in the original text.

Texts are normalised here so that their alignment can be recorded. For BPE with byte fallback, they are then split
between characters that are never adjacent in any piece. No merge can cross such a boundary, so the library encodes each
distinct chunk only once. Other models encode each text whole: unigram segmentation depends on the rounding of all
preceding scores, and without byte fallback a run of unknown characters is a single piece.
"""

from collections import defaultdict
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from audiloom.llm.arrays import from_utf8_buffer
from audiloom.llm.character_map import SPACE_MARK, Aligned, CharacterMap, Normalizer

# Protobuf field numbers of the model, trainer and normaliser messages in a model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_SPELLING, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_UNIGRAM, _BPE = 1, 2
# Appending this to a model file overrides its normaliser: no character map, leading space or whitespace collapsing.
_DISABLED_NORMALIZER_SPEC = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _LEADING_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
)
_NO_NORMALIZER = (
    bytes([_NORMALIZER << 3 | 2, len(_DISABLED_NORMALIZER_SPEC)])
    + _DISABLED_NORMALIZER_SPEC
)


class EncodedTexts(NamedTuple):
    """Per-text lists of piece ids and their start and end UTF-8 byte offsets."""

    ids: pa.ListArray
    starts: pa.ListArray
    ends: pa.ListArray


class PieceModel:
    """A BPE or unigram model loaded from a serialised protobuf. Other model types raise `ValueError`."""

    def __init__(self, model_proto: bytes):
        model = _fields(model_proto)
        trainer_spec, normalizer_spec = (
            _parse_settings(model[field]) for field in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if not model[_PIECES] or model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only BPE and unigram models are supported")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        rules = normalizer_spec.get(_CHARACTER_MAP, b"")
        add_leading_space, collapse_spaces = (
            bool(normalizer_spec.get(field, True))
            for field in (_LEADING_SPACE, _SQUEEZE_SPACES)
        )
        pieces = map(_fields, model[_PIECES])
        user_defined_pieces = [
            piece[_SPELLING][-1]
            for piece in pieces
            if _USER_DEFINED in piece[_PIECE_TYPE]
        ]
        if any(b" " in piece for piece in user_defined_pieces):
            raise ValueError(f"user-defined pieces must spell a space as {SPACE_MARK}")
        self._definition = model_proto
        self._by_stretches = model_type == _BPE and bool(
            trainer_spec.get(_BYTE_FALLBACK)
        )
        self.normalizer = Normalizer(
            CharacterMap(rules, user_defined_pieces), add_leading_space, collapse_spaces
        )

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def __getstate__(self) -> dict:
        return {
            "_definition": self._definition,
            "_by_stretches": self._by_stretches,
            "normalizer": self.normalizer,
        }

    def encode(self, texts: pa.Array, begin_and_end: bool = True) -> EncodedTexts:
        """Encode texts to the same ids as SentencePiece, with contiguous byte spans.

        If one character or normalisation rule yields several pieces, the last gets the whole span and the rest get
        empty spans. BOS and EOS ids get empty spans at either end of the text; each is omitted if the model lacks it.
        """
        normalized = self.normalizer.normalize(texts)
        ids, lengths = (
            self._merge(normalized) if self._by_stretches else self._segment(normalized)
        )
        piece_offsets = np.append(0, np.cumsum(lengths))
        list_offsets = np.searchsorted(piece_offsets, normalized.bounds)
        piece_counts = np.diff(list_offsets)
        text_lengths = pc.binary_length(texts).to_numpy()
        text_offsets = (np.cumsum(text_lengths) - text_lengths).astype(np.int32)
        starts = normalized.origins[piece_offsets[:-1]] - np.repeat(
            text_offsets, piece_counts
        )
        ends = np.roll(starts, -1)
        ends[list_offsets[1:][piece_counts > 0] - 1] = (
            normalized.limits - text_offsets
        )[piece_counts > 0]
        if begin_and_end:
            special_ids = np.array([self._library.bos_id(), self._library.eos_id()])
            insert_at = np.column_stack([list_offsets[:-1], list_offsets[1:]])[
                :, special_ids >= 0
            ].ravel()
            special_offsets = np.column_stack([0 * text_lengths, text_lengths])[
                :, special_ids >= 0
            ].ravel()
            ids = np.insert(
                ids, insert_at, np.tile(special_ids[special_ids >= 0], len(texts))
            )
            starts, ends = np.insert(starts, insert_at, special_offsets), np.insert(
                ends, insert_at, special_offsets
            )
            list_offsets += np.count_nonzero(special_ids >= 0) * np.arange(
                len(list_offsets)
            )
        return EncodedTexts(
            *(
                pa.ListArray.from_arrays(list_offsets.astype(np.int32), values)
                for values in (ids, starts, ends)
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list. Null lists decode to empty text, and null or out-of-range ids to the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._library)),
            flat_ids,
            self._library.unk_id(),
        ).astype(np.int32)
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        return pa.array(
            [
                self._library.decode(flat_ids[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    def _merge(self, normalized: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Encode deduplicated chunks, returning the flattened ids of all texts and their normalised byte lengths."""
        data = normalized.data
        is_boundary = np.zeros(len(normalized.data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[normalized.bounds] = True
        chunks = from_utf8_buffer(data, np.flatnonzero(is_boundary)).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_chunks = (
            self._merger.encode(distinct_chunks, num_threads=1)
            if distinct_chunks
            else []
        )
        ids = (
            pa.array(encoded_chunks, pa.list_(pa.int32()))
            .take(chunks.indices)
            .flatten()
            .to_numpy()
        )
        return ids, self._piece_bytes[ids]

    def _segment(self, normalized: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Like `_merge`, but for whole texts. Encodes to piece strings to recover the lengths of unknown pieces."""
        texts = from_utf8_buffer(normalized.data, normalized.bounds).to_pylist()
        pieces_per_text = (
            pa.array(self._merger.encode(text, out_type=str), pa.string())
            for text in texts
        )
        pieces = (
            pa.chunked_array(pieces_per_text, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = np.array(
            [
                self._library.piece_to_id(piece)
                for piece in pieces.dictionary.to_pylist()
            ],
            np.int32,
        )
        surface_lengths = pc.binary_length(
            pc.replace_substring(pieces.dictionary, SPACE_MARK, " ")
        ).to_numpy()
        lengths = np.where(
            ids == self._library.unk_id(), surface_lengths, self._piece_bytes[ids]
        )
        indices = pieces.indices.to_numpy()
        return ids[indices], lengths[indices]

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition + _NO_NORMALIZER)

    @cached_property
    def _surfaces(self) -> list[bytes]:
        """The normalised bytes of each piece, with a one-byte placeholder for byte-fallback pieces."""
        processor = self._library
        ids = list(range(len(self._library)))
        pieces = zip(processor.id_to_piece(ids), processor.is_byte(ids), strict=True)
        return [
            b"\0" if is_byte else piece.replace(SPACE_MARK, " ").encode()
            for piece, is_byte in pieces
        ]

    @cached_property
    def _piece_bytes(self) -> np.ndarray:
        return np.fromiter(map(len, self._surfaces), np.int32)

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        """Lookup table by 16-bit byte pair: true if the second byte starts a character and no piece has the pair."""
        can_split = np.tile(np.arange(256) >> 6 != 2, (256, 1))
        for pair in set(chain.from_iterable(map(pairwise, self._surfaces))):
            can_split[pair] = False
        return can_split.ravel()


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints and bytes for other wire types."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        elif wire_type in (1, 2, 5):
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
        else:
            raise ValueError("this is not a SentencePiece model")
    return fields


def _parse_settings(messages: list[bytes]) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _fields(b"".join(messages)).items()
    }
