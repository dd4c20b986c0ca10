"""A minimal perfect hash: numbers n distinct keys from 0 to n - 1 without storing them.

Every level hashes the keys that are left into a row of bits. A key alone at its bit is placed there,
the others go on to the next level. A key's number is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from fadewatch.llm.words import mix

ROOM = 2  # bits for each key that a level gets


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    seed = (level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    return mix(keys.astype(np.uint64) ^ np.uint64(seed)) % np.uint64(bits)


class PerfectHash:
    """Numbers for distinct whole keys below 2**64; a key that was not given gets an arbitrary number."""

    def __init__(self, keys: np.ndarray):
        self.size, self.levels, rows = len(keys), [], []
        while len(keys):
            bits = 64 * (ROOM * len(keys) // 64 + 1)
            place = _places(keys, len(self.levels), bits)
            alone = np.bincount(place.astype(np.int64), minlength=bits) == 1
            rows.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.levels.append((sum(map(len, rows[:-1])), bits))
            keys = keys[~alone[place]]
        self.words = np.concatenate(rows) if rows else np.zeros(0, "<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (first, bits) in enumerate(self.levels):
            place = _places(keys[left], level, bits)
            word, bit = first + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            alone = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[alone]] = (self.before[word] + np.bitwise_count(below))[alone]
            left = left[~alone]
        return found
