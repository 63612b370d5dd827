"""A bit filter of fixed size over a set of any size, small enough to send to every task.

It answers "surely not in the set" or "maybe". The maybes are always checked exactly afterwards, so a
filter that fills up costs time, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.text import as_bytes, mix

_SEGMENTS = 64
_SALTS = 64  # merges of one segment that run side by side


class BitFilter:
    """Bits for the values that were added once or more, and for those added twice or more."""

    def __init__(self, once: np.ndarray, twice: np.ndarray) -> None:
        self._bits = {1: once, 2: twice}
        self._size = 8 * len(once)

    def holds(self, values: np.ndarray, times: int = 1) -> np.ndarray:
        bits, maybe = self._bits[times], np.ones(len(values), bool)
        for spots in _spots(values, self._size):
            maybe &= (bits[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return maybe


def _spots(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return mix(values, 1) % np.uint64(size), mix(values, 2) % np.uint64(size)


def build(texts: DataFrame, values: Callable[[list[bytes]], np.ndarray], size: int) -> BitFilter:
    """The filter over what `values` finds in the texts (the only column); `size` bits, a multiple of 512.

    Each task marks its own bits. These are merged by segment in two steps, one after another, so no task holds more
    than one segment, however many tasks there are.
    """
    part = size // _SEGMENTS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((2, size // 8), np.uint8)
        for batch in batches:
            for spots in _spots(values(as_bytes(batch.column(0))), size):
                spots, times = np.unique(spots, return_counts=True)
                place, bit = (spots >> np.uint64(3)).astype(np.int64), np.uint8(1) << (spots & np.uint64(7)).astype(np.uint8)
                again = (times > 1) | (bits[0, place] & bit > 0)
                np.bitwise_or.at(bits[0], place, bit)
                np.bitwise_or.at(bits[1], place[again], bit[again])
        task = TaskContext.get().partitionId()
        for k in range(_SEGMENTS):
            yield _packed(k, task, bits[:, k * part // 8 : (k + 1) * part // 8])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, bits = None, None
        for batch in batches:
            for segment, task, packed in zip(*(batch[name].to_pylist() for name in ("segment", "task", "bits")), strict=True):
                if bits is not None and segment != at[0]:
                    yield _packed(*at, bits)
                    bits = None
                if bits is None:
                    at, bits = (segment, task), np.zeros((2, part // 8), np.uint8)
                once, twice = _unpacked(packed, part)
                bits[1] |= twice | (bits[0] & once)  # what both have once, the union has twice
                bits[0] |= once
        if bits is not None:
            yield _packed(*at, bits)

    schema = "segment long, task long, bits binary"
    marked = texts.mapInArrow(mark, schema)
    for salts in (_SALTS, 1):
        marked = marked.repartition("segment", F.col("task") % salts).sortWithinPartitions("segment").mapInArrow(merge, schema)
    whole = np.zeros((2, _SEGMENTS, part // 8), np.uint8)
    for row in marked.collect():  # one row for each segment
        whole[:, row["segment"]] = _unpacked(row["bits"], part)
    return BitFilter(*whole.reshape(2, -1))


def _unpacked(packed: bytes, part: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 2 * part // 8, "zstd", asbytes=True), np.uint8).reshape(2, -1)


def _packed(segment: int, task: int, bits: np.ndarray) -> pa.RecordBatch:
    packed = pa.compress(np.ascontiguousarray(bits).tobytes(), "zstd", asbytes=True)
    return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int64()), "task": pa.array([task], pa.int64()), "bits": pa.array([packed], pa.binary())})
