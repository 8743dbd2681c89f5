"""Minimal perfect hashing of 64-bit keys with numpy: n distinct keys get the numbers 0 to n - 1.

Each level is a bit array of twice as many bits as there are keys left.  Keys
that are alone at their place get its bit, the others go on to the next level;
a key's number is how many bits are set before its own.  That takes about five
bits per key.
"""

from __future__ import annotations

import numpy as np

from lendscore.llm.hashing import mix


def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(64 * words)


class PerfectHash:
    """The levels' bits in one array of 64-bit words, and how many words each level has."""

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of keys that are all different."""
        sizes, bits = [], []
        while len(keys):
            words = len(keys) // 32 + 1
            places = _places(keys, len(sizes), words)
            found = np.bincount(places.astype(np.int64), minlength=64 * words)
            bits.append(np.packbits(found == 1, bitorder="little").view("<u8"))
            sizes.append(words)
            keys = keys[found[places] > 1]
        return cls(sizes, np.concatenate(bits) if bits else np.empty(0, "<u8"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or that of another key, for keys it was not made of."""
        out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.sizes):
            places = _places(keys[left], level, words)
            at, bit = start + (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63))
            hit = self.words[at] & bit != 0
            at, bit = at[hit], bit[hit]
            out[left[hit]] = self._before[at] + np.bitwise_count(self.words[at] & (bit - np.uint64(1)))
            left, start = left[~hit], start + words
        return out
