"""A minimal perfect hash: a few bits for each key map n known keys to the slots 0 to n - 1."""

from __future__ import annotations

import numpy as np

from retention.llm.text import mix


class PerfectHash:
    """Keys that land alone in a level's bit array keep that bit; the others go on to the next level.

    A key's slot is the number of bits set before its own. A value that is no key gets some slot or none
    (-1), so callers keep a fingerprint of the key in each slot to tell the two apart.
    """

    def __init__(self, keys: np.ndarray, room: int = 2) -> None:
        self._levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        keys, placed = np.unique(keys), 0
        while len(keys):
            size = -(-room * len(keys) // 64) * 64
            spots = mix(keys, len(self._levels) + 1) % np.uint64(size)
            alone = np.bincount(spots.astype(np.int64), minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            self._levels.append((size, words, placed + np.cumsum(counts) - counts))
            placed += int(counts.sum())
            keys = keys[~alone[spots]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self._levels, 1):
            spots = mix(keys[left], level) % np.uint64(size)
            at, bit = spots >> np.uint64(6), spots & np.uint64(63)
            here = (words[at] >> bit) & np.uint64(1) == 1
            lower = words[at] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[at] + np.bitwise_count(lower))[here]
            left = left[~here]
        return found
