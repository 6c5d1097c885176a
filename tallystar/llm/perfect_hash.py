"""A minimal perfect hash function for a set of 256-bit digests, using about three bits per key.

The construction is from Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Keys
are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed at the next level. A
key's slot is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from tallystar.llm.arrays import mix64, hash_to_range


def _bit_index(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        hashes = mix64(hashes) ^ word
    return hash_to_range(mix64(hashes), n_bits)


def build_levels(digests: np.ndarray) -> list[bytes]:
    """Build one bit array per level from distinct digests, each given as a row of four 64-bit words."""
    levels = []
    while len(digests):
        n_bits = -(-len(digests) // 64) * 64
        bit_indices = _bit_index(digests, len(levels), n_bits)
        is_unique = np.bincount(bit_indices, minlength=n_bits) == 1
        levels.append(np.packbits(is_unique).tobytes())
        digests = digests[~is_unique[bit_indices]]
    return levels


def lookup_slots(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """Return a unique slot in ``range(n)`` for each of the n keys. Unknown digests get -1 or an arbitrary key's slot."""
    slots = np.full(len(digests), -1)
    pending, rank_offset = np.arange(len(digests)), 0
    for level, packed in enumerate(levels):
        is_set = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
        ranks = np.cumsum(is_set)
        bit_indices = _bit_index(digests[pending], level, len(is_set))
        found = is_set[bit_indices]
        slots[pending[found]] = rank_offset + ranks[bit_indices[found]] - 1
        pending = pending[~found]
        rank_offset = rank_offset + ranks[-1]
    return slots
