"""Sharded minimal perfect hashing of strings, using cascades of bit vectors (Limasset et al., 2017).

Each key hashes to one bit of a level. The bit is set if there is no collision; colliding keys move to the next level.
A key's slot is the rank of its bit, i.e. the number of set bits before it. An unknown key may also hash to a set bit,
so keys are stored in slot order and every lookup is verified against them. Shards are built independently and queried
together.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from audiloom.llm.arrays import splitmix64
from audiloom.llm.fm_index import RankBitVector

BITS_PER_KEY = 2

_SPARK_SEED = 42
# Rehash with a new seed after this many levels, so that even full 64-bit hash collisions are resolved.
_LEVELS_PER_SEED = 8


def shard_id(key: str, num_shards: int) -> Column:
    """Return the shard that `PerfectHash` probes for each value of the string column `key`."""
    return pmod(xxhash64(key), lit(max(num_shards, 1))).cast("int")


def build_shard(keys: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Build a shard from distinct keys, returning the key indices in slot order and each level's packed bits."""
    if pc.count_distinct(keys).as_py() < len(keys):
        raise ValueError("a perfect hash needs distinct keys, none of them null")
    slot_order = [np.empty(0, np.int64)]
    levels = []
    pending = np.arange(len(keys))
    hashes = None
    while len(pending):
        if len(levels) % _LEVELS_PER_SEED == 0:
            hashes = _hashes(keys.take(pending), len(levels))
        width = -(-BITS_PER_KEY * len(pending) // 8) * 8
        positions = _bit_positions(hashes, len(levels), width)
        bits = np.bincount(positions, minlength=width) == 1
        collision_free = bits[positions]
        slot_order.append(
            pending[collision_free][np.argsort(positions[collision_free])]
        )
        levels.append(np.packbits(bits).tobytes())
        pending = pending[~collision_free]
        hashes = hashes[~collision_free]
    return np.concatenate(slot_order), levels


class PerfectHash:
    """Key-to-slot lookup from all shards' `levels` and slot-ordered `keys`. Slots are contiguous across shards."""

    def __init__(self, levels: list[list[bytes]], keys: pa.Array):
        self._keys = keys.cast(pa.string())
        self._widths = np.zeros(
            (max(len(levels), 1), max(map(len, levels), default=0) + 1), np.int64
        )
        for shard, shard_levels in enumerate(levels):
            self._widths[shard, : len(shard_levels)] = [
                8 * len(level) for level in shard_levels
            ]
        self._offsets = (
            np.cumsum(self._widths).reshape(self._widths.shape) - self._widths
        )
        packed = np.frombuffer(
            b"".join(level for shard_levels in levels for level in shard_levels),
            np.uint8,
        )
        self._bits = RankBitVector(np.unpackbits(packed).view(bool))
        self.first_slots = self._bits.rank(self._offsets[:, 0])

    def __len__(self) -> int:
        return len(self._keys)

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key, or -1 if it is not in the set."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        hashes = _hashes(keys, 0)
        shards = hashes.view(np.int64) % len(self._widths)
        for level, (widths, offsets) in enumerate(
            zip(self._widths.T, self._offsets.T, strict=True)
        ):
            pending = pending[widths[shards[pending]] > 0]
            if not len(pending):
                break
            if level and level % _LEVELS_PER_SEED == 0:
                hashes[pending] = _hashes(keys.take(pending), level)
            positions = offsets[shards[pending]] + _bit_positions(
                hashes[pending], level, widths[shards[pending]]
            )
            is_hit = self._bits.at(positions)
            slots[pending[is_hit]] = self._bits.rank(positions[is_hit])
            pending = pending[~is_hit]
        stored_keys = self._keys.take(pa.array(slots, mask=slots < 0))
        return np.where(
            pc.equal(stored_keys, keys).fill_null(False).to_numpy(zero_copy_only=False),
            slots,
            -1,
        )


def _hashes(keys: pa.Array, level: int) -> np.ndarray:
    encoded = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_SEED + level)),
        np.uint64,
        len(keys),
    )


def _bit_positions(
    hashes: np.ndarray, level: int, widths: np.ndarray | int
) -> np.ndarray:
    return (splitmix64(hashes + np.uint64(level)) >> 33).view(np.int64) * widths >> 31
