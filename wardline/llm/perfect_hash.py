"""A minimal perfect hash function over distinct digests (BBHash; Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with about two bits per key. A key with no collision sets its bit; colliding keys
are rehashed at the next, smaller level. A key's slot is the rank of its bit (the number of set bits before it),
so n keys map to exactly the slots 0 to n - 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardline.llm.bits import BitVector
from wardline.llm.hashing import mix64


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function whose keys are the rows of a uint64 matrix."""

    level_sizes: tuple[int, ...]
    bits: BitVector

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function. The keys must be distinct."""
        levels = []
        while len(keys):
            size = 2 * len(keys) + 32
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError(
                    "The keys of a perfect hash function must be distinct."
                )
            keys = keys[~levels[-1][positions]]
        return cls(
            tuple(map(len, levels)),
            BitVector.of(np.concatenate([np.zeros(0, bool), *levels])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_positions(keys[pending], level, size)
            hit = self.bits[positions]
            slots[pending[hit]] = self.bits.rank(positions[hit])
            pending = pending[~hit]
            level_offset = level_offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level, np.uint64))
    for column in keys.T:
        hashes = mix64(hashes ^ column)
    return (hashes % size).astype(np.int64)
