"""Word-level content-defined chunking with a gear hash. Every window of a given width contains a complete chunk.

The rolling hash is `hash = (hash << SHIFT) + gear(word)`, so it depends only on the last `HASH_WINDOW` words.
A chunk boundary is placed at the minimum hash of every sliding half-window. Unlike a test for zero bits, this bounds
the chunk size without forced boundaries, which an insertion would shift. A window's anchor is the first chunk
determined entirely by the window's own content, so identical windows have identical anchors regardless of position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from audiloom.llm.arrays import (
    ranges,
    splitmix64,
    sliding_reduce,
    to_utf8_buffer,
    from_utf8_buffer,
)

SHIFT = 8
HASH_WINDOW = 64 // SHIFT
MIN_WIDTH = HASH_WINDOW + 3

# Code point ranges of scripts without spaces, in which every character counts as a word: Thai and Lao, Tibetan and
# Burmese, Khmer, and the Chinese and Japanese blocks. Upper bounds are exclusive.
_UNSPACED_SCRIPT_BOUNDS = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA000])
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ChunkedTexts:
    """The concatenated words of a batch of texts, with their sliding windows of `width` words and anchor chunks.

    `starts` and `ends` are each word's code point offsets within its text. `windows` holds the index of each
    window's first word. Consecutive windows with the same anchor form a run; `runs` holds the index of each run's
    first window, and `chunks` holds the half-open word range of its anchor.
    """

    width: int
    starts: np.ndarray
    ends: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    runs: np.ndarray
    chunks: np.ndarray
    gears: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ChunkedTexts":
        gears, starts, ends, word_bounds = _words(texts)
        window_counts = np.maximum(np.diff(word_bounds) - width + 1, 0)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        windows = ranges(word_bounds[:-1], window_counts)
        min_positions = _sliding_argmin(
            gear_hashes(gears)[HASH_WINDOW - 1 :], (width - HASH_WINDOW + 1) // 2
        )
        cut_points = min_positions[windows]
        runs = np.flatnonzero(np.diff(cut_points, prepend=-1))
        next_cut_points = min_positions[
            np.searchsorted(min_positions, cut_points[runs], side="right")
        ]
        return cls(
            width,
            starts,
            ends,
            windows,
            text_indices,
            runs,
            np.stack([cut_points[runs], next_cut_points]) + HASH_WINDOW,
            gears,
        )

    def chunk_digests(self) -> np.ndarray:
        """Return a digest of each run's anchor chunk and the preceding `HASH_WINDOW` words that determine its start."""
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(sliding_reduce(_combine_hashes, self.gears, HASH_WINDOW + 1)),
        )
        return (
            prefix_sums[self.chunks[1] - HASH_WINDOW]
            - prefix_sums[self.chunks[0] - HASH_WINDOW]
        )

    def window_digests(self) -> np.ndarray:
        return sliding_reduce(_combine_hashes, self.gears, self.width)[self.windows]

    def spans(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start offsets of `first_windows` and the end offsets of `last_windows`, in code points."""
        return [
            self.starts[self.windows[first_windows]],
            self.ends[self.windows[last_windows] + self.width - 1],
        ]


def gear_hashes(gears: np.ndarray) -> np.ndarray:
    """Return the rolling hash after each word. Older words are shifted out, so a few vectorized additions suffice."""
    hashes, span = gears.copy(), 1
    while span < HASH_WINDOW:
        hashes[span:] += hashes[:-span] << np.uint64(SHIFT * span)
        span *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes."""
    indices = np.arange(len(hashes), dtype=np.int32)
    span = 1
    while span < width:
        step = min(span, width - span)
        indices = np.where(
            hashes[step:] < hashes[:-step], indices[step:], indices[:-step]
        )
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return indices


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return (gear values, start offsets, end offsets, word bounds).

    Offsets are in code points. Word bounds hold the index of each text's first word, followed by the total word count.
    """
    data, text_bounds = to_utf8_buffer(texts)
    is_word_byte = np.pad((data != 32) & ((data < 9) | (data > 13)), 1)
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    three_byte_starts = np.flatnonzero(data >> 4 == 0xE)
    high, middle, low = (
        data[three_byte_starts + offset].astype(np.int32) for offset in range(3)
    )
    unspaced_starts = three_byte_starts[
        np.searchsorted(
            _UNSPACED_SCRIPT_BOUNDS,
            (high & 15) << 12 | (middle & 63) << 6 | low & 63,
            side="right",
        )
        % 2
        == 1
    ]
    continues_word[
        np.concatenate([text_bounds, unspaced_starts, unspaced_starts + 3])
    ] = False
    starts, ends = np.flatnonzero(is_word_byte[1:] & ~continues_word), np.flatnonzero(
        is_word_byte[:-1] & ~continues_word
    )
    words = from_utf8_buffer(
        data[is_word_byte[1:-1]], np.append(0, np.cumsum(ends - starts))
    ).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    gears = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]

    word_bounds = np.searchsorted(starts, text_bounds)
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    starts, ends, text_bounds = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (starts, ends, text_bounds)
    )
    text_starts = np.repeat(text_bounds[:-1], np.diff(word_bounds))
    return (
        gears,
        (starts - text_starts).astype(np.int32),
        (ends - text_starts).astype(np.int32),
        word_bounds,
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left * np.uint64(_HASH_MULTIPLIER) + right)
