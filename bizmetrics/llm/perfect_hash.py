"""A minimal perfect hash over integer keys.

Level by level, each key hashes to a bit; keys that hit a bit alone keep it and
the others go on to the next level.  A key's slot is the number of set bits
before its own, so ``n`` keys get the slots 0 to ``n - 1``.
"""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys evenly (the finalizer of SplitMix64)."""
    x = keys.astype(np.int64).view(np.uint64) + np.array([(seed + 1) * 0x9E3779B97F4A7C15 % 2**64], np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Slots of distinct keys; ``sizes`` has the bits of each level, ``bits`` all of them."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.r_[0, np.cumsum(bits)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            at = (mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            hits = np.bincount(at, minlength=size)
            sizes.append(size)
            levels.append(hits == 1)
            keys = keys[hits[at] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; a key that was not built in gets any slot, or -1."""
        out, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            here = self.bits[at]
            out[left[here]] = self.before[at[here]]
            left, start = left[~here], start + size
        return out
