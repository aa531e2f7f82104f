"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000), with batched phrase queries."""

import numpy as np

from audiloom.llm.arrays import ranges

SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only zero.

    Uses prefix doubling: sort by as many symbols as fit in one integer, then double the prefix length for suffixes
    that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        suffixes = order[tied][sort_indices]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padding = np.zeros(64 - len(bits) % 64, bool)
        self._words = np.packbits(np.append(bits, padding), bitorder="little").view(
            "<u8"
        )
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree, stored without pointers as one bit vector per level.

    Each level partitions the sequence by the next bit, least significant first, so the leaves are sorted by symbol.
    Traversing from position p along the path of symbol c therefore yields the number of symbols smaller than c plus
    the number of occurrences of c before p.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map `positions` to leaf positions along the paths of `symbols` (default: the symbols at those positions)."""
        for level, bits in enumerate(self._levels):
            go_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                go_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An index of positive integers that stores their Burrows-Wheeler transform and every `sample_rate`-th position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._first_rows = np.append(0, np.cumsum(np.bincount(symbols)))
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for the phrases `symbols[end - length : end]`.

        Returns three rows: each phrase's first row in the index, its occurrence count, and the length of its longest
        matching suffix.
        """
        results = np.zeros((3, len(ends)), np.int64)
        active = np.flatnonzero(lengths)
        for step in range(1, lengths.max(initial=0) + 1):
            query_symbols = symbols[ends[active] - step]
            in_alphabet = (query_symbols > 0) & (
                query_symbols < len(self._first_rows) - 1
            )
            active = active[in_alphabet]
            query_symbols = query_symbols[in_alphabet]
            if not len(active):
                break
            if step == 1:
                bounds = self._first_rows[np.stack([query_symbols, query_symbols + 1])]
            else:
                bounds = self._preceding.sorted_rank(
                    bounds[:, in_alphabet], query_symbols
                )
            has_match = bounds[0] < bounds[1]
            is_complete = lengths[active] == step
            results[2, active[has_match]] = step
            results[:2, active[is_complete]] = (
                bounds[0, is_complete],
                (bounds[1] - bounds[0])[is_complete],
            )
            active = active[has_match & ~is_complete]
            bounds = bounds[:, has_match & ~is_complete]
        return results

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the positions of all occurrences, grouped by phrase, by LF-mapping each back to a sampled suffix."""
        rows = ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
