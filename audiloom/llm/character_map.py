"""SentencePiece text normalisation that tracks the source offset of every output byte.

A model's rules are compiled into a character map: a double-array trie over UTF-8 (Aoe, 1989) whose leaves point to
replacements. The longest matching rule applies at each position. Trie traversal is vectorised over a block of texts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from audiloom.llm.arrays import ranges, to_utf8_buffer

SPACE = ord(" ")
# Represents a space in pieces. A literal occurrence in the input is indistinguishable from a space once normalised.
SPACE_MARK = "▁"

# Bit layout of a trie unit: the label in the low byte, then these flags, then the offset of its children.
_LABEL_MASK = 1 << 31 | 0xFF
_HAS_LEAF = 1 << 8
_LONG_OFFSET = 1 << 9
_OFFSET_SHIFT = 10
_VALUE_MASK = 2**31 - 1


@dataclass(frozen=True)
class Aligned:
    """Texts concatenated in `data` and delimited by `bounds`, aligned with their source. `origins` holds the source
    offset of each byte and `limits` the source end offset of each text, both within the concatenated source bytes.
    """

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Aligned":
        """Wrap unmodified texts, mapping every byte of a character to the offset of its first byte."""
        data, bounds = to_utf8_buffer(texts)
        origins = np.arange(len(data), dtype=np.int32)
        continuations = np.flatnonzero(data >> 6 == 2)
        for _ in range(3):
            origins[continuations] = origins[continuations - 1]
        return cls(data, bounds, origins, bounds[1:])

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return the texts with the bytes at `positions` removed. Positions must be in ascending order."""
        if not len(positions):
            return self
        bounds = self.bounds - np.searchsorted(positions, self.bounds)
        return Aligned(
            np.delete(self.data, positions),
            bounds,
            np.delete(self.origins, positions),
            self.limits,
        )


class CharacterMap:
    """A compiled character map, serialised as the trie size, the trie, and the null-terminated replacements.

    The `protected` strings (a model's user-defined pieces) map to themselves and take precedence over all rules.
    """

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        replacements = [
            compiled[4 + trie_size :],
            *(string + b"\0" for string in protected),
        ]
        self._protected = dict(zip(protected, accumulate(map(len, replacements))))
        self._replacements = np.frombuffer(b"".join(replacements), np.uint8)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: Aligned) -> tuple[Aligned, np.ndarray]:
        """Apply the rules left to right. Return the result and a mask of the input bytes that map to a single space.

        Every byte of a replacement is aligned with the start of its match.
        """
        is_space = texts.data == SPACE
        if not len(self._units) and not self._protected:
            return texts, is_space
        starts, lengths, values = self._matches(texts)
        selected = _select_leftmost_matches(starts, starts + lengths)
        starts = starts[selected]
        lengths = lengths[selected]
        values = values[selected]
        sizes = (
            self._replacement_ends[np.searchsorted(self._replacement_ends, values)]
            - values
        )
        widths = np.ones(len(texts.data), np.int32)
        widths[ranges(starts, lengths)] = 0
        widths[starts] = sizes
        offsets = np.append(0, np.cumsum(widths))
        data = np.repeat(texts.data, widths)
        data[ranges(offsets[starts], sizes)] = self._replacements[ranges(values, sizes)]
        is_space[ranges(starts, lengths)] = np.repeat(
            (sizes == 1) & (self._replacements[values] == SPACE), lengths
        )
        return (
            Aligned(
                data,
                offsets[texts.bounds],
                np.repeat(texts.origins, widths),
                texts.limits,
            ),
            is_space,
        )

    def _matches(self, texts: Aligned) -> Sequence[np.ndarray]:
        """Like `_longest_matches`, but the longest protected string starting at a position takes precedence."""
        if not self._protected:
            return self._longest_matches(texts)
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._protected, key=len, reverse=True)))
        )
        data, protected_matches = texts.data.tobytes(), []
        for position, end in pairwise(texts.bounds.tolist()):
            while match := pattern.search(data, position, end):
                protected_matches.append(
                    (match.start(), len(match[0]), self._protected[match[0]])
                )
                position = match.start() + 1
        matches = np.array(protected_matches, np.int64).reshape(-1, 3).T
        if len(self._units):
            matches = np.hstack([matches, self._longest_matches(texts)])
        return matches[:, np.unique(matches[0], return_index=True)[1]]

    def _longest_matches(
        self, texts: Aligned
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and replacement offset of the longest match at each position that has one."""
        root = self._children(np.zeros(1, np.int64))
        starts = np.flatnonzero(self._step(root, np.arange(256))[1][texts.data])
        text_ends = texts.bounds[np.searchsorted(texts.bounds, starts, side="right")]
        lengths, values = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        children = np.repeat(root, len(starts))
        depth = 0
        while len(active):
            nodes, exists = self._step(children, texts.data[starts[active] + depth])
            active = active[exists]
            nodes = nodes[exists]
            depth = depth + 1
            children = self._children(nodes)
            has_leaf = self._units[nodes] & _HAS_LEAF > 0
            lengths[active[has_leaf]] = depth
            values[active[has_leaf]] = self._units[children[has_leaf]] & _VALUE_MASK
            in_bounds = starts[active] + depth < text_ends[active]
            active = active[in_bounds]
            children = children[in_bounds]
        return starts[lengths > 0], lengths[lengths > 0], values[lengths > 0]

    def _step(
        self, children: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = children ^ labels
        return nodes, (self._units[nodes] & _LABEL_MASK == labels) & (labels > 0)

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        units = self._units[nodes]
        return nodes ^ units >> _OFFSET_SHIFT << np.where(units & _LONG_OFFSET, 8, 0)


@dataclass(frozen=True)
class Normalizer:
    """Normalises text using a model's character map and whitespace settings."""

    character_map: CharacterMap
    leading_space: bool = True
    squeeze_spaces: bool = True

    def normalize(self, texts: pa.Array) -> Aligned:
        """Return the normalised model input, with a plain space in place of each `SPACE_MARK`."""
        source = Aligned.of(texts)
        normalized, is_space = self.character_map.apply(source)
        if self.squeeze_spaces:
            normalized = _strip_trailing_spaces(
                _replace_space_marks(_collapse_spaces(normalized))
            )
            non_empty = np.diff(normalized.bounds) > 0
            non_space_offsets = np.flatnonzero(~is_space)
            origins = non_space_offsets[
                np.searchsorted(non_space_offsets, source.bounds[:-1][non_empty])
            ]
        else:
            normalized = _replace_space_marks(normalized)
            non_empty = np.diff(source.bounds) > 0
            origins = source.bounds[:-1][non_empty]
        if not self.leading_space:
            return normalized
        starts = normalized.bounds[:-1][non_empty]
        bounds = normalized.bounds + np.append(0, np.cumsum(non_empty))
        data = np.insert(normalized.data, starts, SPACE)
        origins = np.insert(normalized.origins, starts, origins)
        return Aligned(data, bounds, origins, normalized.limits)


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping matches. Only matches that start inside another need checking."""
    selected = np.ones(len(starts), bool)
    covered_until = ends.copy()
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        if starts[i] < covered_until[i - 1]:
            selected[i], covered_until[i] = False, covered_until[i - 1]
    return selected


def _collapse_spaces(texts: Aligned) -> Aligned:
    """Remove leading spaces and collapse consecutive spaces into one."""
    is_space = texts.data == SPACE
    after_space = np.append(False, is_space)
    after_space[texts.bounds] = True
    return texts.without(np.flatnonzero(is_space & after_space[:-1]))


def _replace_space_marks(texts: Aligned) -> Aligned:
    first, second, third = SPACE_MARK.encode()
    marks = np.flatnonzero(texts.data == first)
    marks = marks[(texts.data[marks + 1] == second) & (texts.data[marks + 2] == third)]
    result = texts.without((marks[:, None] + [1, 2]).ravel())
    if len(marks):
        result.data[marks - 2 * np.arange(len(marks))] = SPACE
    return result


def _strip_trailing_spaces(texts: Aligned) -> Aligned:
    non_space_ends = np.append(0, np.flatnonzero(texts.data != SPACE) + 1)
    starts, ends = texts.bounds[:-1], texts.bounds[1:]
    new_ends = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, ends, side="right") - 1], starts
    )
    limits = np.where(
        new_ends < ends, np.append(texts.origins, 0)[new_ends], texts.limits
    )
    return Aligned(texts.data, texts.bounds, texts.origins, limits).without(
        ranges(new_ends, ends - new_ends)
    )
