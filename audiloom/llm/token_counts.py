"""Exact BPE token counting that skips the merge step for most pre-tokens.

Before any text is read, every vocabulary string is encoded on its own. Those that encode to a single token are
recorded as whole tokens, and a matching pre-token counts as one. BPE merges run only on the remaining pre-tokens.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from audiloom.llm.arrays import split_by_size, to_utf8_buffer, from_utf8_buffer
from audiloom.llm.columns import blockwise_udf, sanitize_text
from audiloom.llm.merges import MergeTable
from audiloom.llm.words import approx_span_hashes

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 48
# Batch merging takes one iteration per character, so longer pre-tokens go to the tokenizer individually.
MAX_BATCH_MERGE_LENGTH = 48
# Splitting and merging use many times their input size in memory, so both run in size-limited batches.
_SPLIT_BATCH_BYTES = 512 * 1024
_MERGE_BATCH_BYTES = 64 * 1024
# One character of each class that pre-tokenizers treat differently.
_PROBE_CHARACTERS = "sé1.' \n\u00a0\u0301"
_PUNCTUATION = ".,;:!?)#$%&*"
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_LATIN_LEAD_BYTE = "é".encode()[0]
# The letters of the Latin, Greek and Cyrillic scripts, no two of which combine under normalisation.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class _PieceCountCache:
    """Cache of token counts for short pieces, backed by flat arrays.

    Every worker holds a cache, and a dictionary of Python strings would take several times the memory.
    Lookups also compare the stored piece, so a hash collision cannot return the wrong count.
    """

    def __init__(self):
        # The sorted index packs a hash (high bits) with an entry id (low bits). Entry 0 is a sentinel that sorts first.
        self._index = np.zeros(1, np.uint64)
        self._counts = np.full(1, -1, np.int32)
        self._bytes = np.zeros(0, np.uint8)
        self._bounds = np.zeros(2, np.int32)

    def get(
        self, pieces: pa.Array, count_fn: Callable[[Sequence[str]], np.ndarray]
    ) -> np.ndarray:
        """Return the token count of each piece, calling `count_fn` for cache misses. `pieces` must be distinct."""
        data, offsets = to_utf8_buffer(pieces)
        hashes = approx_span_hashes(data.tobytes(), offsets[:-1], offsets[1:]) << 32
        order = np.argsort(hashes)
        candidates = np.empty_like(hashes)
        candidates[order] = self._index[
            np.searchsorted(self._index, hashes[order] | 0xFFFFFFFF) - 1
        ]
        entry_ids = candidates & 0xFFFFFFFF
        is_equal = pc.equal(
            from_utf8_buffer(self._bytes, self._bounds).take(entry_ids), pieces
        ).to_numpy(False)
        counts = np.where(is_equal, self._counts[entry_ids], -1)
        misses = np.flatnonzero(counts < 0)
        for chunk in split_by_size(np.diff(offsets)[misses], _MERGE_BATCH_BYTES):
            counts[misses[chunk]] = count_fn(pieces.take(misses[chunk]).to_numpy(False))
        if len(self._index) <= MAX_CACHED_PIECES:
            cacheable = (candidates - entry_ids != hashes) & (
                pc.utf8_length(pieces).to_numpy() <= MAX_CACHED_PIECE_LENGTH
            )
            self._add(pieces.filter(cacheable), hashes[cacheable], counts[cacheable])
        return counts

    def _add(self, pieces: pa.Array, hashes: np.ndarray, counts: np.ndarray) -> None:
        data, offsets = to_utf8_buffer(pieces)
        index_entries = hashes | len(self._index) + np.arange(
            len(hashes), dtype=np.uint64
        )
        self._index, self._counts = np.append(self._index, index_entries), np.append(
            self._counts, counts
        )
        self._index.sort(kind="stable")
        self._bounds = np.append(
            self._bounds, len(self._bytes) + offsets[1:].astype(np.int32)
        )
        self._bytes = np.append(self._bytes, data)


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer definition with precomputed lookups for fast token counting.

    `cuts_at_words` is true if a text can safely be counted word by word. In that case, `spelling` maps each letter
    of a plain word, and a leading space, to its representation in the word's pre-token.
    """

    definition: str
    whole_tokens: frozenset[str] = frozenset()
    cuts_at_words: bool = False
    spelling: dict[int, str] = field(default_factory=dict)
    merges: MergeTable | None = None
    _piece_counts: _PieceCountCache = field(
        default_factory=_PieceCountCache, init=False, repr=False, compare=False
    )

    @classmethod
    def prove(cls, path: str | Path) -> "TokenCounter":
        """Load a BPE tokenizer in the `tokenizers` JSON format and find the strings that encode to a single token.

        Vocabulary membership is not enough, since the merges may never produce that entry.
        """
        base = cls(Path(path).read_text(encoding="utf-8"))
        model = json.loads(base.definition)["model"]
        if model.get("type") != "BPE" or model.get("dropout"):
            raise ValueError(f"{path} is not a BPE tokenizer without dropout")
        suffix = model.get("end_of_word_suffix") or ""
        candidates = {
            entry.removesuffix(suffix)
            for entry in model["vocab"]
            if entry.endswith(suffix)
        }
        whole_tokens = frozenset(
            candidate for candidate in candidates if len(base._merge(candidate)) == 1
        )
        can_split = base._survives_cuts()
        char_map = base._spell() if can_split else {}
        merges = (
            None
            if model.get("continuing_subword_prefix") or model.get("ignore_merges")
            else MergeTable(model)
        )
        return replace(
            base,
            whole_tokens=whole_tokens,
            cuts_at_words=can_split,
            spelling=char_map,
            merges=merges,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Working memory does not grow with the number of texts."""
        counts = np.zeros(len(texts), np.int64)
        for chunk in split_by_size(
            np.diff(to_utf8_buffer(texts)[1]), _SPLIT_BATCH_BYTES
        ):
            counts[chunk] = self._count_run(texts[chunk])
        return counts

    def _count_run(self, texts: pa.Array) -> np.ndarray:
        """Count tokens for one batch of texts, processing each distinct piece only once."""
        pieces, offsets = (
            _split_at_word_boundaries(texts)
            if self.cuts_at_words
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = pieces.dictionary_encode()
        piece_counts = self._piece_counts.get(encoded.dictionary, self._count_pieces)
        return np.diff(
            np.append(0, np.cumsum(piece_counts[encoded.indices.to_numpy()]))[offsets]
        )

    def _count_pieces(self, pieces: Sequence[str]) -> np.ndarray:
        """Count tokens per piece. Whole tokens count as one; other pre-tokens are batch-merged where possible."""
        counts = [0] * len(pieces)
        piece_indices = []
        to_merge = []
        for piece_idx, piece in enumerate(pieces):
            if self._plain_word.fullmatch(piece):
                pre_tokens = [piece.translate(self.spelling)]
            else:
                normalized = self._normalize(piece)
                if any(
                    token in piece or token in normalized
                    for token in self._added_strings
                ):
                    counts[piece_idx] = len(
                        self._tokenizer.encode(piece, add_special_tokens=False)
                    )
                    continue
                pre_tokens = self._pre_tokens(normalized)
            for pre_token in pre_tokens:
                if pre_token in self.whole_tokens:
                    counts[piece_idx] += 1
                elif self.merges and 0 < len(pre_token) <= MAX_BATCH_MERGE_LENGTH:
                    piece_indices.append(piece_idx)
                    to_merge.append(pre_token)
                else:
                    counts[piece_idx] += len(self._merge(pre_token))
        merged_counts = self.merges.count(to_merge) if to_merge else np.empty(0)
        for i in np.flatnonzero(merged_counts < 0):
            merged_counts[i] = len(self._merge(to_merge[i]))
        return counts + np.bincount(
            np.array(piece_indices, np.int64), merged_counts, len(pieces)
        )

    def _normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _pre_tokens(self, normalized: str) -> list[str]:
        splitter = self._tokenizer.pre_tokenizer
        return (
            [normalized]
            if splitter is None
            else [token for token, _ in splitter.pre_tokenize_str(normalized)]
        )

    def _survives_cuts(self) -> bool:
        """Check that splitting at word boundaries preserves pre-tokens for every sequence of four character classes."""
        for token in self._tokenizer.get_added_tokens_decoder().values():
            has_delimiter = re.search(rf"[\s{_PUNCTUATION}]", token.content)
            if token.lstrip or token.rstrip or token.content.isalpha() or has_delimiter:
                return False
        probes = [
            "".join(characters) for characters in product(_PROBE_CHARACTERS, repeat=4)
        ]
        pieces, offsets = _split_at_word_boundaries(pa.array(probes))
        pre_tokenized = [
            self._pre_tokens(self._normalize(piece)) for piece in pieces.to_pylist()
        ]
        rejoined = [
            [token for part in pre_tokenized[start:end] for token in part]
            for start, end in pairwise(offsets)
        ]
        return rejoined == [
            self._pre_tokens(self._normalize(probe)) for probe in probes
        ]

    def _spell(self) -> dict[int, str]:
        """Build a translation table for letters whose pre-token form does not depend on their position in a word."""
        char_map = {}
        for letter in _LETTERS:
            mapped = "".join(self._pre_tokens(self._normalize(letter)))
            if mapped and self._pre_tokens(self._normalize(f"{letter}s{letter}")) == [
                f"{mapped}s{mapped}"
            ]:
                char_map[ord(letter)] = mapped
        space_probe = self._pre_tokens(self._normalize(" s"))
        return (
            char_map | {ord(" "): space_probe[0][:-1]}
            if char_map and len(space_probe) == 1
            else {}
        )

    @cached_property
    def _plain_word(self) -> re.Pattern:
        letters = "".join(map(chr, self.spelling)).strip()
        return re.compile(f" ?[{letters}]+" if letters else "(?!)")

    @cached_property
    def _merge(self) -> Callable[[str], list]:
        return self._tokenizer.model.tokenize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_strings(self) -> set[str]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return {
            self._normalize(token.content) if token.normalized else token.content
            for token in added_tokens
        }


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to every row, without a shuffle.

    Counts match the tokenizer's own, without truncation, padding or BOS/EOS tokens. A special token that appears
    in a text counts as one token. Null and empty texts have zero tokens. Ids are not read, so rows with null or
    duplicate ids are counted like any other.
    Empty input gives empty output. Existing columns are preserved unless they share a name with an output column.
    """
    n_tokens = blockwise_udf(counter.count, "bigint")(sanitize_text())
    return docs.withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
            "n_tokens": n_tokens,
        }
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces. Return the pieces and the offset of each text's first piece, followed by the total.

    A piece starts at a space or line feed after visible ASCII, at a space before visible ASCII or an accented
    letter in the same text, and at punctuation after a lowercase letter. A lone line feed is its own piece.
    """
    data, offsets = to_utf8_buffer(texts)
    is_visible = (data > 32) & (data < 127)
    is_space = data == 32
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space | (data == 10))[1:] & is_visible[:-1]
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    is_boundary[1:-1] |= (
        is_punctuation[1:] & ((data >= ord("a")) & (data <= ord("z")))[:-1]
    )
    can_start_word = is_visible | (data == _LATIN_LEAD_BYTE)
    can_start_word[offsets[offsets < len(data)]] = False
    is_boundary[:-2] |= is_space[:-1] & can_start_word[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data == 10)[1:-1] & can_start_word[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, boundaries), np.searchsorted(boundaries, offsets)
