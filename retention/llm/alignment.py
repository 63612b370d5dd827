"""Which tokens of two tokenizers stand for the same bytes, and which pairs do so most often in a corpus.

Each tokenizer's tokens form a sparse matrix of tokens by bytes. The product of one with the other's transpose has an
entry for every pair of tokens that share bytes: the links. Where tokens of both end at the same byte, the text falls
into groups; in the same way, products of the groups' matrices say which tokens share a group.

Link counts cover the whole corpus. Documents are dealt to bundles; a bundle sends each of its pairs once, with the
number of documents that hold it, and gets back the pair's total. The table of totals has at most one row for each pair
of the two vocabularies, but is still joined by key, not sent to every task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.encoding import text_slices
from retention.llm.exchange import pieces

_AT_ONCE = 2 << 20  # bytes of text
_BLOCK = 1 << 20  # bytes that a product covers
_BUNDLE = 32 << 20  # bytes of text
#: How a byte-level tokenizer parts a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


class Sparse(NamedTuple):
    """A sparse matrix by rows: row i has entries in columns[starts[i] : starts[i + 1]]. All entries are 1."""

    starts: np.ndarray
    columns: np.ndarray


def spans(sizes: np.ndarray) -> Sparse:
    """The matrix whose row i covers the next sizes[i] columns."""
    starts = np.append(0, np.cumsum(sizes))
    return Sparse(starts, np.arange(starts[-1]))


def transposed_spans(sizes: np.ndarray) -> Sparse:
    """The transpose of `spans(sizes)`: each column belongs to one row, so each row here has one entry."""
    return Sparse(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


def product(left: Sparse, right: Sparse) -> Sparse:
    """Where the product of two matrices isn't zero, row by row: row i gathers the rows of `right` that row i of
    `left` names, and names each column once."""
    first = right.starts[left.columns]
    terms = right.starts[left.columns + 1] - first
    before = np.cumsum(terms) - terms
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), terms)
    columns = right.columns[np.arange(len(rows)) + np.repeat(first - before, terms)]
    order = np.lexsort((columns, rows)) if (np.diff(columns)[np.diff(rows) == 0] < 0).any() else slice(None)
    rows, columns = rows[order], columns[order]
    new = np.append(True, (np.diff(rows) != 0) | (np.diff(columns) != 0))[: len(rows)]
    return Sparse(np.searchsorted(rows[new], np.arange(len(left.starts))), columns[new])


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How the tokens of each text of `docs` (doc_id, text; other columns are left out) align.

    `a_file` is a byte-level .json file of the tokenizers library, which gets a space before the text, `b_file` a
    .model file of sentencepiece that adds one itself. No special tokens are added; their strings in a text are text.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that share bytes), groups (a text of token
    ids, `a1,a2|b1;a3|b2,b3`) and, for `with_corpus_counts`, pairs and times: the different pairs of ids, each as
    a * 2^32 + b, and how many links have them, as arrays of 8 and 4 bytes an entry. A text that is
    null or empty, or that either tokenizer changes, has no tokens: zeros and an empty text. Rows are kept, also those
    of repeated ids; an empty table gives an empty table.
    """
    files = []
    for path in (a_file, b_file):
        with open(path, "rb") as file:
            files.append(file.read())
    models = docs.sparkSession.sparkContext.broadcast(files)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _byte_level(models.value[0]), _piece_model(models.value[1])
        for batch in batches:
            for part in text_slices(batch["text"], _AT_ONCE):
                yield _align(batch["doc_id"][part], batch["text"][part], a, b)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(aligned, _ALIGNED)


def with_corpus_counts(aligned: DataFrame, docs: DataFrame) -> DataFrame:
    """`aligned`, less pairs and times, with n_best and count_sum.

    A pair's count is the number of rows that hold it. count_sum adds up the counts of a document's links; n_best
    says how many links have the highest count of all pairs with their a token. `docs` are the documents that
    `aligned` comes from; their size decides how many bundles are made.
    """
    bundles = pieces(docs, _BUNDLE)
    others = [name for name in aligned.columns if name not in ("pairs", "times")]
    # Both readers below take all columns, so that Spark encodes and deals out the documents once and uses that twice.
    dealt = aligned.select(F.struct(*others).alias("row"), "pairs", "times", F.pmod(F.xxhash64("doc_id"), F.lit(bundles)).alias("bundle"))

    def distinct(table: pa.Table) -> pa.Table:
        pairs, held = np.unique(_numbers(table["pairs"], np.int64)[0], return_counts=True)
        return pa.table({"bundle": pa.array(np.full(len(pairs), table["bundle"][0].as_py())), "pair": pairs, "held": held})

    def summed(table: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"])
        known, count, best = (np.asarray(counts[name])[order] for name in ("pair", "count", "best"))
        pairs, ends = _numbers(table["pairs"], np.int64)
        place, times = np.searchsorted(known, pairs), _numbers(table["times"], np.int32)[0]
        total = lambda values: np.diff(np.append(0, np.cumsum(values * times))[ends], prepend=0)
        return pa.table({"row": table["row"], "n_best": total(best[place]), "count_sum": total(count[place])})

    own = dealt.groupBy("bundle").applyInArrow(distinct, "bundle long, pair long, held long")
    same_pair, same_token = Window.partitionBy("pair"), Window.partitionBy(F.shiftright("pair", 32))
    counted = own.select("bundle", "pair", F.sum("held").over(same_pair).alias("count"), F.min("bundle").over(same_pair).alias("first"))
    # One row for each pair, so that a common token has no more rows than the other vocabulary has tokens.
    totals = counted.where("bundle = first").withColumn("highest", F.max("count").over(same_token))
    best = totals.where("count = highest").select("pair", F.lit(1).cast("long").alias("best"))
    answers = counted.join(best, "pair", "left").select("bundle", "pair", "count", F.coalesce("best", F.lit(0)).alias("best"))
    done = dealt.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(
        summed, dealt.select("row").schema.add("n_best", "long").add("count_sum", "long"))
    return done.select("row.*", "n_best", "count_sum")


def _numbers(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that a column of binary values holds, and where each value's end."""
    sizes = np.asarray(pc.binary_length(column), np.int64) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), np.cumsum(sizes)


class _Tokenizer(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    spelled: pa.Array  # the bytes of each id


@lru_cache(maxsize=1)
def _byte_level(model: bytes) -> _Tokenizer:
    """A byte-level tokenizer of the tokenizers library, run by tiktoken, which gives the same ids in a third of the time."""
    from tiktoken import Encoding

    saved = json.loads(model)
    shown = _shown_bytes()
    special = {token["content"] for token in saved["added_tokens"]}
    ranks = {bytes(map(shown.__getitem__, entry)): place for entry, place in saved["model"]["vocab"].items() if entry not in special}
    tokenizer = Encoding("byte level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    spelled = [b""] * (max(ranks.values()) + 1)
    for entry, place in ranks.items():
        spelled[place] = entry
    return _Tokenizer(lambda texts: [tokenizer.encode_ordinary(" " + text) for text in texts], pa.array(spelled, pa.large_binary()))


def _shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: its own where that is visible, or else the
    next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + place): byte for place, byte in enumerate(hidden)}


@lru_cache(maxsize=1)
def _piece_model(model: bytes) -> _Tokenizer:
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    spelled = [
        bytes([int(piece[3:-1], 16)]) if tokenizer.is_byte(place) else piece.replace("\u2581", " ").encode()
        for place, piece in enumerate(map(tokenizer.id_to_piece, range(tokenizer.vocab_size())))]
    return _Tokenizer(lambda texts: tokenizer.encode(texts, num_threads=1), pa.array(spelled, pa.large_binary()))


class _Tokens(NamedTuple):
    """The tokens of several texts in a row."""

    ids: np.ndarray
    sizes: np.ndarray  # bytes of each token
    numbers: np.ndarray  # tokens of each text


def _only(tokens: _Tokens, usable: np.ndarray) -> _Tokens:
    """The same texts, but those that aren't usable have no tokens."""
    kept = np.repeat(usable, tokens.numbers)
    return _Tokens(tokens.ids[kept], tokens.sizes[kept], tokens.numbers * usable)


def _tokens(tokenizer: _Tokenizer, texts: list[str], found: list[list[int]]) -> tuple[_Tokens, np.ndarray]:
    """The tokens, and for each text whether they spell it with a space before it."""
    numbers = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int64, numbers.sum())
    spelled = tokenizer.spelled.take(pa.array(ids))
    ends = np.frombuffer(spelled.buffers()[1], np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
    joined = memoryview(spelled.buffers()[2] or b"").cast("B")
    cuts = ends[np.append(0, np.cumsum(numbers))].tolist()
    same = [joined[start:end] == f" {text}".encode() for text, start, end in zip(texts, cuts, cuts[1:], strict=False)]
    return _Tokens(ids, np.diff(ends), numbers), np.array(same, bool)


def _align(doc_ids: pa.Array, column: pa.Array, a: _Tokenizer, b: _Tokenizer) -> pa.RecordBatch:
    texts = [text or "" for text in column.to_pylist()]
    (left, same_a), (right, same_b) = (_tokens(tokenizer, texts, tokenizer.encode(texts)) for tokenizer in (a, b))
    usable = np.array([text != "" for text in texts]) & same_a & same_b
    left, right = _only(left, usable), _only(right, usable)

    # Texts that both tokenizers spell alike begin at the same byte in both, so all are aligned as if they were one.
    ends_a, ends_b = np.cumsum(left.sizes), np.cumsum(right.sizes)
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    groups = [np.searchsorted(ends, cuts, "right") for ends in (ends_a, ends_b)]
    links = [_links(left.sizes[i:j], right.sizes[k:m]) + [[i], [k]] for i, j, k, m in _blocks(cuts, *groups)]
    token_a, token_b = np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1)

    texts_of = lambda tokens: np.repeat(np.arange(len(texts)), tokens.numbers)
    doc = texts_of(left)[token_a]
    group_doc = texts_of(left)[groups[0] - 1]
    pair = left.ids[token_a] << 32 | right.ids[token_b]
    order = np.lexsort((pair, doc))
    doc, pair = doc[order], pair[order]
    new = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(pair) != 0))[: len(doc)])
    times = np.diff(np.append(new, len(doc))).astype(np.int32)
    count = lambda which: np.bincount(which, minlength=len(texts)).astype(np.int64)
    different = count(doc[new])
    return pa.RecordBatch.from_arrays([
        doc_ids, pa.array(left.numbers), pa.array(right.numbers), pa.array(count(group_doc)), pa.array(count(doc)),
        _group_texts(left.ids, right.ids, groups, count(group_doc)),
        _binaries(pair[new], different), _binaries(times, different)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _blocks(cuts: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of a and b tokens that cover whole groups of about `_BLOCK` bytes, since no link leaves its group."""
    last = np.flatnonzero(np.diff(cuts // _BLOCK, append=-1))
    ends_a, ends_b = groups_a[last].tolist(), groups_b[last].tolist()
    return zip([0, *ends_a], ends_a, [0, *ends_b], ends_b, strict=False)


def _links(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The pairs of tokens that share bytes."""
    shared = product(spans(sizes_a), transposed_spans(sizes_b))
    return np.stack([np.repeat(np.arange(len(sizes_a)), np.diff(shared.starts)), shared.columns])


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, groups: list[np.ndarray], numbers: np.ndarray) -> pa.Array:
    """Each text's groups, written as `a1,a2|b1;a3|b2,b3`.

    All a tokens of a group link to the same b tokens, so the product of the groups' matrices is taken for the first
    a token of each only.
    """
    firsts = np.append(0, groups[0])[:-1]
    of_token = transposed_spans(np.diff(groups[0], prepend=0))
    first_tokens = Sparse(np.arange(len(firsts) + 1), of_token.columns[firsts])
    sides = ((ids_a, spans(np.diff(groups[0], prepend=0))), (ids_b, product(first_tokens, spans(np.diff(groups[1], prepend=0)))))
    sides = [pc.binary_join(_lists(pa.array(ids[group.columns]).cast(pa.string()), group.starts), ",") for ids, group in sides]
    return pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), np.append(0, np.cumsum(numbers))), ";")


def _lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def _binaries(values: np.ndarray, numbers: np.ndarray) -> pa.Array:
    """One binary value for each number, holding so many of the values."""
    starts = np.append(0, np.cumsum(numbers)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(values)])
