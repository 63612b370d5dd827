"""Words and their hashes, as the tasks of the text operators see them: UTF-8 bytes and numpy arrays."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(column) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive word hashes, built from runs of half the length."""
    if len(words) < length:
        return words[:0]
    if length == 1:
        return words
    half = length // 2
    left, right = windows(words, half), windows(words, length - half)
    count = len(words) - length + 1
    return left[:count] * _power(length - half) + right[half : half + count]


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), exponent, 1 << 64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Values spread evenly over 64 bits, another way for each seed."""
    values = (values ^ np.uint64(seed * 0xD6E8FEB86659FD93 & (1 << 64) - 1)) * _STEP
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))
