"""Small NumPy and Arrow helpers for code that runs inside tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs whose sizes, without the last item's, add up to less than `limit`."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(before // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Every `width` consecutive values combined, such as to their minimum. The parts combined may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits well mixed, by the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def group_into_lists(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """One list for each of `count` owners, from values that are sorted by owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts, followed by the total."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The strings between consecutive bounds in `data`, which is not copied."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The probabilities for log-odds, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def release_freed_memory() -> None:
    """Give the system back what this process has freed.

    Arrow and the C library each keep their own freed memory, so a worker would hold the sum of their peaks for good.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
