"""Training sequences without padding: each document is cut into pieces whose lengths are powers of two.

A piece is a sequence of its own, so no sequence holds two documents, and a batch takes sequences of one length.
A document of 3000 tokens gives pieces of 2048, 512, 256, 128, 32, 16 and 8.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retention.llm.encoding import encoder, text_slices

_AT_ONCE = 8 << 20  # bytes of text
_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """One row for each piece of each document of `docs` (doc_id, text; other columns are left out).

    A document is its token ids by the .json file of the tokenizers library, then `end_id`, so a null or empty text
    is one piece of that id alone. `start` and `length` say which of the document's `doc_tokens` ids the piece holds;
    `ids` holds them, four little-endian bytes each (`numpy.frombuffer(ids, "<u4")`). `longest` is a power of two.

    `sequence_id` is different for every piece, also when a doc_id occurs twice, and ascends with the length:
    sorted by it, sequences of one length stand together. Equal input partitions give equal ids. `offset` is the
    piece's place in its sequence, always 0. An empty table gives no pieces.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(model.value), TaskContext.get().partitionId()
        made = np.zeros(32, np.int64)  # sequences of each length so far
        for batch in batches:
            texts = batch["text"]
            for part in text_slices(texts, _AT_ONCE):
                ids, ends = encode(texts[part])
                sizes = np.diff(ends, prepend=0) + 1
                which, start, length = _pieces(sizes, longest)
                kind = np.log2(length).astype(np.int64)
                place = _running(kind, made)
                cuts = np.append(0, np.cumsum(length)).astype(np.int32)
                held = pa.py_buffer(np.insert(ids, ends, end_id).astype("<u4"))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][part].take(pa.array(which)), pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(cuts * 4), held]),
                    pa.array(sizes[which]), pa.array((kind << 58) + (task << 32) + place), pa.array(np.zeros_like(start))], schema=_PIECES)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of every piece: as many of the longest as fit, then one for each bit of the rest."""
    powers = longest >> np.arange(int(math.log2(longest)) + 1)
    times = np.column_stack([sizes // longest, (sizes[:, None] & powers[1:]) > 0])
    which, kind = (np.repeat(found, times.ravel()) for found in np.indices(times.shape).reshape(2, -1))
    length = powers[kind]
    before = np.cumsum(length) - length
    return which, before - (np.cumsum(sizes) - sizes)[which], length


def _running(kind: np.ndarray, made: np.ndarray) -> np.ndarray:
    """How many pieces of its kind stand before each; adds them all to `made`."""
    order = np.argsort(kind, kind="stable")
    counts = np.bincount(kind, minlength=len(made))
    place = np.empty_like(kind)
    place[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
    place += made[kind]
    made += counts
    return place
