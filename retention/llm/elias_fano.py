"""Elias-Fano sequences: sorted numbers in little more than their low bits, searchable as they lie.

The high bits are kept as a bit string: a one for each number and a zero after each value of the high part, so
that a zero's place tells how many numbers come before it.
"""

from __future__ import annotations

import tempfile

import numpy as np


def on_disk(values: np.ndarray) -> np.ndarray:
    """The array as a memory-mapped temporary file, which goes when the array does."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.data)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A rising sequence of 64-bit numbers, `low_bits` (1 to 63) of each kept as they are."""

    def __init__(self, values: np.ndarray, low_bits: int) -> None:
        self._shift = np.uint64(low_bits)
        high = (values >> self._shift).astype(np.int64)
        kind = next(kind for kind in (np.uint8, np.uint16, np.uint32, np.uint64) if low_bits <= 8 * kind().itemsize)
        self._low = on_disk((values & self._mask()).astype(kind))
        self._highs = int(high[-1]) + 1 if len(high) else 0
        bits = np.zeros(-(-(len(high) + self._highs + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(len(high))] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.bitwise_count(~words).astype(np.int64)
        self._high = on_disk(words)
        self._zeros = np.cumsum(zeros) - zeros  # before each word of the bit string

    def _mask(self) -> np.uint64:
        return (np.uint64(1) << self._shift) - np.uint64(1)

    def below(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part than each of `high`: where that part's numbers begin."""
        zero = np.maximum(high, 1) - 1
        word = np.searchsorted(self._zeros, zero, side="right") - 1
        left, bits, place = zero - self._zeros[word], ~self._high[word], np.zeros(len(high), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count((bits >> place) & np.uint64((1 << width) - 1)).astype(np.int64)
            past = left >= here
            left = np.where(past, left - here, left)
            place = np.where(past, place + np.uint64(width), place)
        return np.where(high > 0, word * 64 + place.astype(np.int64) - zero, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1: the successor among numbers of its high part is tested."""
        found = np.full(len(values), -1, np.int64)
        high = values >> self._shift
        inside = np.flatnonzero(high < np.uint64(self._highs))
        high, low = high[inside].astype(np.int64), (values[inside] & self._mask()).astype(self._low.dtype)
        start, stop = self.below(high), self.below(high + 1)
        end = stop.copy()
        while (open_ := start < stop).any():
            middle = (start + stop) // 2
            less = open_.copy()
            less[open_] = self._low[middle[open_]] < low[open_]
            start, stop = np.where(less, middle + 1, start), np.where(open_ & ~less, middle, stop)
        hit = start < end
        hit[hit] = self._low[start[hit]] == low[hit]
        found[inside[hit]] = start[hit]
        return found
