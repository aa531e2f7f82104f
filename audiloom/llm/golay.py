"""Fuzzy join keys for 64-bit fingerprints: any two within Hamming distance 3 share a key.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096 codewords.
A word and its one-bit neighbours decode to at most six codewords, whose indices are the word's nearby indices.
Two words within distance 2 share a neighbour, and therefore a nearby index.

Each fingerprint is split into three segments. By the pigeonhole principle, three bit errors leave two cases:

- One segment has no errors, and the next has at most two. Keys for this case concatenate the exact bits of one
  segment with each nearby index of the next.
- Every segment has exactly one error. Keys for this case concatenate one index from each segment. Of two words at
  distance 1, one has even weight; it only needs to emit its own index, which is among the other's nearby indices.

This yields about 47 keys of at least 33 bits, so unrelated fingerprints collide about once in 30 million pairs.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_LENGTH = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MOST_NEARBY = 6
# Generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder after polynomial division by the generator."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to the XOR masks for each nearby codeword, nearest first, padded with -1."""
    bit_masks = [1 << bit for bit in range(_LENGTH)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = error_patterns[np.argsort(_syndromes(error_patterns))]
    flip_masks = np.array([0, *bit_masks])
    corrections = (
        flip_masks
        ^ error_by_syndrome[
            np.arange(len(error_by_syndrome))[:, None] ^ _syndromes(flip_masks)
        ]
    )
    return np.array(
        [
            [*dict.fromkeys(row), *[-1] * _MOST_NEARBY][:_MOST_NEARBY]
            for row in corrections.tolist()
        ]
    )


_CORRECTIONS = _build_correction_table()


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word: its own, then those of its neighbours, padded with -1."""
    corrections = _CORRECTIONS[_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys for the signed 64-bit `fingerprints`, and the index of the fingerprint each key belongs to."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    nearby_indices = [nearby_codeword_indices(segment) for segment in segments]
    # Missing indices are -1, so any key built from one is negative and is filtered out below.
    exact_keys = [
        segment[:, None] << _INDEX_BITS | nearby_indices[(i + 1) % 3]
        for i, segment in enumerate(segments)
    ]

    # One error in each segment flips all three parities, so their XORs are unchanged and can be part of the key.
    parities = [np.bitwise_count(segment).astype(np.int64) & 1 for segment in segments]
    combined_keys = ((parities[0] ^ parities[1]) << 1 | parities[0] ^ parities[2])[
        :, None
    ]
    for indices, parity in zip(nearby_indices, parities, strict=True):
        emitted_indices = np.where(
            (parity[:, None] == 1) | (np.arange(_MOST_NEARBY) == 0), indices, -1
        )
        combined_keys = np.hstack(
            [
                combined_keys << _INDEX_BITS | column[:, None]
                for column in emitted_indices.T
            ]
        )

    keys = np.hstack(
        [
            family << 2 | family_id
            for family_id, family in enumerate([*exact_keys, combined_keys])
        ]
    )
    fingerprint_indices, key_indices = np.nonzero(keys >= 0)
    return keys[fingerprint_indices, key_indices], fingerprint_indices
