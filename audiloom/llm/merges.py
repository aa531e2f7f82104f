"""Vectorized byte-pair merges for many short words: in each round, every active word merges its lowest-rank pair."""

from collections.abc import Sequence

import numpy as np

_NO_MERGE = 2**30
_PLACE_BITS = 32


class MergeTable:
    """The merge table of a BPE model in the `tokenizers` JSON format. Assumes no continuing-subword prefix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._size = max(vocab.values()) + 1
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        ranks = {
            vocab[left] * self._size + vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs, self._ranks = np.array(
            [*sorted(ranks.items()), (self._size**2, _NO_MERGE)]
        ).T.copy()
        characters = {
            token for token in vocab if len(token) == 1 and token + suffix in vocab
        }
        # Map each code point to its word-internal and word-final token ids. The last row covers all higher code points.
        self._characters = np.full((max(map(ord, characters), default=0) + 2, 2), -1)
        for character in characters:
            self._characters[ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )

    def count(self, words: Sequence[str]) -> np.ndarray:
        """Return the token count of each non-empty word, or -1 if it contains an out-of-vocabulary character."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).clip(
            max=len(self._characters) - 1
        )
        symbols = self._characters[code_points, 0]
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._characters[code_points[last_positions], 1]
        oov_words = np.searchsorted(last_positions, np.flatnonzero(symbols < 0))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[last_positions] = _NO_MERGE

        counts = lengths.copy()
        active_words = np.arange(len(words))
        while len(active_words):
            lengths = counts[active_words]
            starts = np.cumsum(lengths) - lengths
            # Pack the position into the low bits, so the minimum is each word's lowest-rank pair, leftmost on ties.
            best = np.minimum.reduceat(
                ranks << _PLACE_BITS | np.arange(len(ranks)), starts
            )
            can_merge = best >> _PLACE_BITS < _NO_MERGE
            best, starts, ends = (
                best[can_merge],
                starts[can_merge],
                (starts + lengths)[can_merge],
            )
            positions = best & 2**_PLACE_BITS - 1
            active_words = active_words[can_merge]
            symbols[positions], ranks[positions] = (
                self._merged[best >> _PLACE_BITS],
                _NO_MERGE,
            )
            with_prev = positions[positions > starts]
            with_next = positions[positions + 2 < ends]
            ranks[with_prev - 1] = self._rank(
                symbols[with_prev - 1], symbols[with_prev]
            )
            ranks[with_next] = self._rank(symbols[with_next], symbols[with_next + 2])
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols.compress(keep_mask)
            ranks = ranks.compress(keep_mask)
            counts[active_words] -= 1
        counts[oov_words] = -1
        return counts

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids * self._size + right_ids
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )
