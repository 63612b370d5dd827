"""Benchmark decontamination: documents that hold passages of test items.

Texts are winnowed: of the hashes of all k-word runs, the smallest in each sliding window is a fingerprint. Two
texts that share a window of words pick the same fingerprint in it, so joining the fingerprints of documents
and items finds every shared passage that is long enough. Each hit is then extended over the words around it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import bit_filter
from retention.llm.text import as_bytes, hashes, mix, windows
from retention.sources.tables import checkpoint_root

#: ASCII letters lower-cased, digits and everything beyond ASCII kept, the rest made space.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
_MARKS = "array<struct<length:int,gram:bigint,at:int,around:array<string>>>"


def item_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, filter_bits: int = 1 << 26) -> DataFrame:
    """doc_id, text_key, n_words, n_hit, items and contaminated of each row of `docs` (doc_id, text).

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z is lower-cased. `window`
    consecutive words of an item (item_id, text), or all words of a shorter one, are a window; every word of a
    document inside an occurrence of one is hit. `items` lists the ids of items with windows that occur, as
    sorted strings. A document is contaminated if at least one in `one_in` of its words is hit.

    A null or empty text has no words and is never hit. Items without words match nothing; those without an id
    hit words but are not listed. `text_key` tells rows that share a doc_id apart. An empty table on either
    side gives no hits. `filter_bits` (a multiple of 512) bounds the filter that keeps most fingerprints of
    documents from being shuffled; it changes no result.
    """
    checkpoint_root(docs.sparkSession)
    count = F.arrow_udf(lambda texts: pa.array([min(len(item_words(text)), window) for text in as_bytes(texts)], pa.int64()), "long")
    lengths = sorted(row[0] for row in benchmark.select(count(F.col("text"))).distinct().collect() if row[0])
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.explode(_marks("~", window, lengths)(F.col("text"))).alias("theirs"))
    known = docs.sparkSession.sparkContext.broadcast(
        bit_filter.build(benchmark.select("text"), partial(_grams, window, lengths), filter_bits))
    size = F.arrow_udf(lambda texts: pa.array([len(item_words(text)) for text in as_bytes(texts)], pa.int64()), "long")
    marked = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), size(F.col("text")).alias("n_words"),
        _marks("", window, lengths, known)(F.col("text")).alias("marks")).checkpoint()

    # Of the windows around a fingerprint that both sides hold, those whose words are all equal occur.
    mark = marked.where(F.size("marks") > 0).select("doc_id", "text_key", F.explode("marks").alias("ours"))
    span = F.col("ours.length")
    late = span - F.expr("ours.length div 2 + 1")
    same = F.filter(F.sequence(F.lit(0), late), lambda k: F.slice("ours.around", k + 1, span) == F.slice("theirs.around", k + 1, span))
    hits = mark.join(items, (F.col("ours.length") == F.col("theirs.length")) & (F.col("ours.gram") == F.col("theirs.gram"))).select(
        "doc_id", "text_key", "item_id", span.alias("length"), F.explode(F.transform(same, lambda k: F.col("ours.at") - late + k)).alias("start"))
    found = hits.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1))))
    found = found.select("id", "key", F.size(covered).cast("long").alias("n_hit"), "items")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return marked.join(found, marked["doc_id"].eqNullSafe(found["id"]) & (marked["text_key"] == found["key"]), "left").select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` that `find_items` does not call contaminated."""
    found = find_items(docs.select("doc_id", "text"), benchmark, **settings).where("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_text"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    bad = rows["doc_id"].eqNullSafe(found["bad_id"]) & (rows["text_key"] == found["bad_text"])
    return rows.join(found, bad, "left_anti").select("row.*")


def _winnow(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints that any `length` consecutive words are sure to hold one of."""
    run = length // 2 + 1
    grams = mix(windows(words, run), length)
    if len(words) < length:
        return np.zeros(0, np.int64), grams[:0]
    views = np.lib.stride_tricks.sliding_window_view(grams, length - run + 1)
    at = np.unique(np.argmin(views, axis=1) + np.arange(len(views)))
    return at, grams[at]


def _fits(words: list[bytes], length: int, window: int, item: bool) -> bool:
    return len(words) == length or len(words) > length and (length == window or not item)


def _grams(window: int, lengths: list[int], texts: list[bytes]) -> np.ndarray:
    found = [np.zeros(0, np.uint64)]
    for words in map(item_words, texts):
        found += [_winnow(hashes(words), length)[1] for length in lengths if _fits(words, length, window, True)]
    return np.concatenate(found)


def _marks(edge: str, window: int, lengths: list[int], known=None):
    """A function of texts that gives their fingerprints with the words around them, for documents those in `known`.

    `edge` stands for words beyond either end of a text; it differs between items and documents, and is no word.
    """

    @F.arrow_udf(_MARKS)
    def marks(texts: pa.Array) -> pa.Array:
        rows = []
        for words in map(item_words, as_bytes(texts)):
            own, found = hashes(words), []
            for length in lengths:
                if not _fits(words, length, window, known is None):
                    continue
                at, grams = _winnow(own, length)
                if known is not None:
                    maybe = known.value.holds(grams)
                    at, grams = at[maybe], grams[maybe]
                before = length - (length // 2 + 1)
                for k, gram in zip(at.tolist(), grams.view(np.int64).tolist(), strict=True):
                    around = [words[j].decode(errors="replace") if 0 <= j < len(words) else edge for j in range(k - before, k + length)]
                    found.append({"length": length, "gram": gram, "at": k, "around": around})
            rows.append(found)
        kind = pa.list_(pa.struct([("length", pa.int32()), ("gram", pa.int64()), ("at", pa.int32()), ("around", pa.list_(pa.string()))]))
        return pa.array(rows, kind)

    return marks
