"""Match sliding word windows of benchmark items against an FM-index without searching for every window.

A failed backward search identifies a phrase, usually two or three words long, that is absent from the shard. All
other windows containing that phrase can be skipped, so only about one in ten is searched, with no false negatives.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from audiloom.llm.arrays import ranges
from audiloom.llm.fm_index import FMIndex
from audiloom.llm.words import Words

# Symbol ID of the first word in a shard's vocabulary. 0 is the index terminator and 1 is the document separator.
FIRST_WORD_ID = 2


class MatchedWindows(NamedTuple):
    """Windows found in a shard, each with its first FM-index row, occurrence count, length and item ID."""

    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array


@dataclass(frozen=True)
class BenchmarkPart:
    """A batch of tokenised benchmark items with a shared vocabulary.

    Stores each item's first window end offset, window count and window length.
    """

    vocabulary: pa.Array
    word_ids: np.ndarray
    first_ends: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "BenchmarkPart":
        words = Words.of(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window_size)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        first_ends = np.cumsum(words.counts) - words.counts + lengths
        return cls(
            words.vocabulary,
            words.ids,
            first_ends,
            counts,
            lengths,
            items["item_id"].combine_chunks(),
        )

    def search(self, index: FMIndex, shard_vocabulary: pa.Array) -> MatchedWindows:
        """Find the windows that occur in a shard, probing runs of unresolved windows at decreasing strides."""
        symbols = (
            pc.index_in(self.vocabulary, shard_vocabulary)
            .fill_null(-FIRST_WORD_ID)
            .to_numpy()
            + FIRST_WORD_ID
        )
        symbols = symbols.take(self.word_ids)
        max_length = int(self.lengths.max(initial=1))
        ends = self.first_ends
        counts = self.counts
        item_indices = np.arange(len(self.counts))
        matches = []
        for stride in (max(max_length - 2, 1), max(max_length // 3, 1), 1):
            ends, counts, item_indices = _split_runs(ends, counts, item_indices, stride)
            lengths = self.lengths[item_indices]
            rows, occurrences, matched_lengths = index.search(symbols, ends, lengths)
            matches.append(
                np.stack([rows, occurrences, lengths, item_indices])[:, occurrences > 0]
            )
            num_resolved = np.minimum(np.maximum(lengths - matched_lengths, 1), counts)
            ends = ends + num_resolved
            counts = counts - num_resolved
        *match_fields, item_indices = np.hstack(matches)
        return MatchedWindows(*match_fields, self.item_ids.take(item_indices))


def _split_runs(
    ends: np.ndarray, counts: np.ndarray, item_indices: np.ndarray, stride: int
) -> tuple[np.ndarray, ...]:
    """Split runs of windows, each given by its first end offset and count, into chunks of at most `stride`."""
    num_chunks = -(-counts // stride)
    run_indices = np.repeat(np.arange(len(ends)), num_chunks)
    offsets = stride * ranges(np.zeros_like(num_chunks), num_chunks)
    return (
        ends[run_indices] + offsets,
        np.minimum(counts[run_indices] - offsets, stride),
        item_indices[run_indices],
    )
