"""Vectorized word tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from audiloom.llm.arrays import splitmix64, to_utf8_buffer, from_utf8_buffer

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to a zero byte (the delimiter).
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Same as above, but digits are also delimiters.
LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, concatenated in input order.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `ids` index into
    `vocabulary`. `counts` is the word count per text. `starts` and `ends` are byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = LETTERS_AND_DIGITS
    ) -> "Words":
        normalized, starts, ends, counts = _split_words(texts, translation_table)
        word_bytes = np.frombuffer(normalized.translate(None, b"\0"), np.uint8)
        encoded = from_utf8_buffer(
            word_bytes, np.append(0, np.cumsum(ends - starts))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts, starts, ends)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct_uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word ID and term frequency for each distinct (text, word) pair."""
        pairs, counts = np.unique(self.owners() << 32 | self.ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each vocabulary word, deterministic across processes."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.int64)


def approx_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word and the word count per text, without the cost of building a vocabulary.

    Equal-length words with the same first and last eight bytes collide, so use this for features, not exact matching.
    """
    normalized, starts, ends, counts = _split_words(texts, LETTERS_AND_DIGITS)
    return approx_span_hashes(normalized, starts, ends), counts


def approx_span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `data` using its length and its first and last eight bytes."""
    byte_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = (ends - starts).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefixes = byte_windows[starts] << excess_bits
    suffixes = byte_windows[np.maximum(ends - 8, starts)] << excess_bits
    return splitmix64(splitmix64(prefixes + lengths) + suffixes)


def _split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized byte buffer, word start and end offsets, and the word count per text."""
    data, text_offsets = to_utf8_buffer(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(b"\0" + normalized + b"\0", np.uint8) != 0
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return normalized, starts, ends, np.diff(np.searchsorted(starts, text_offsets))
