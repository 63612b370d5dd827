"""Substring dedup: passages that already stand earlier in the corpus are cut.

Half-length blocks, taken one after another from every document, are the anchors: a repeated passage is
long enough to cover a whole block of the other text, wherever it starts. Every rolling window of a
document probes the anchors through a bit filter. Hits are extended to full windows, and only those
travel, as hashes, to the shards that know which document has each window first. Neighbouring repeated
windows then make up the maximal repeats that are cut.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from retention.llm import bit_filter
from retention.llm.exchange import through_shards
from retention.llm.text import hashes, windows

_NO_ID = (1 << 63) - 1


def drop_repeated_passages(docs: DataFrame, window: int = 20, filter_bits: int = 1 << 28) -> DataFrame:
    """`docs` without the words of any `window` consecutive words that also start earlier in the corpus.

    Words are runs of anything but ASCII white space. Earlier means in a document with a smaller doc_id, or
    further up in the same one. Windows are judged on the texts as given, not on what is left of them.
    `text` holds the words that stay, joined by single spaces; `n_words` and `n_removed` count the words
    before and those cut. `filter_bits` (a multiple of 512) bounds the filter each task holds; a small one
    sends more windows to the exact check and changes no result.

    Null ids come last. Rows that share an id are one document after another, in the order of their texts.
    A null or empty text has no words. Windows are told apart by 64-bit hashes.
    """
    anchors = docs.sparkSession.sparkContext.broadcast(
        bit_filter.build(docs.select("text"), partial(_blocks, window // 2), filter_bits))
    return through_shards(
        docs, partial(_ask, anchors, window), _judge, partial(_cut, anchors, window),
        {"text": "string", "n_words": "long", "n_removed": "long"})


def _blocks(length: int, texts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(windows(hashes(text.split()), length)[::length] for text in texts)])


def _suspects(anchors, window: int, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start that hold another document's block or a block repeated here, and their hashes."""
    length = window // 2
    known = hashes(words)
    if len(known) < window:
        return np.zeros(0, np.int64), known[:0]
    rolling = windows(known, length)
    hit = anchors.value.holds(rolling)
    hit[::length] = anchors.value.holds(rolling[::length], times=2)  # each block is in the index itself
    hits = np.r_[0, np.cumsum(hit)]
    reach = window - length + 1
    starts = np.flatnonzero(hits[reach:] > hits[:-reach])
    return starts, windows(known, window)[starts]


def _first_here(anchors, window: int, texts: list[list[bytes]]):
    """Of the bundle's suspect windows in reading order: document, start, hash, and which are the first of their kind."""
    found = [_suspects(anchors, window, words) for words in texts]
    doc = np.repeat(np.arange(len(found)), [len(starts) for starts, _ in found])
    start = np.concatenate([np.zeros(0, np.int64), *(starts for starts, _ in found)])
    kind = np.concatenate([np.zeros(0, np.uint64), *(kinds for _, kinds in found)])
    first = np.sort(np.unique(kind, return_index=True)[1])
    return doc, start, kind, first


def _ask(anchors, window: int, ids: list, texts: list[bytes], shards: int):
    doc, _, kind, first = _first_here(anchors, window, [text.split() for text in texts])
    owners = np.array([_NO_ID if x is None else x for x in ids], np.int64)
    for shard, chosen in _by_shard(kind, first, shards):
        docs, counts = np.unique(doc[chosen], return_counts=True)
        yield shard, [owners[docs], counts.astype(np.uint32), kind[chosen]]


def _by_shard(kind: np.ndarray, first: np.ndarray, shards: int):
    shard = (kind[first] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(ends)).tolist():
        yield k, first[order[ends[k] : ends[k + 1]]]


def _judge(packets: list[list[bytes]]) -> list[list[np.ndarray]]:
    """For each window a bundle asked about, whether a document with a smaller id has it too."""
    owners = [np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.uint32)) for ids, counts, _ in packets]
    kinds = [np.frombuffer(kind, np.uint64) for _, _, kind in packets]
    owner, (_, place) = np.concatenate(owners), np.unique(np.concatenate(kinds), return_inverse=True)
    earliest = np.full(place.max() + 1, _NO_ID)
    np.minimum.at(earliest, place, owner)
    later = np.split(owner > earliest[place], np.cumsum([len(x) for x in kinds])[:-1])
    return [[np.packbits(x)] for x in later]


def _cut(anchors, window: int, ids: list, texts: list[bytes], replies: dict[int, list[bytes]], shards: int) -> dict[str, list]:
    words = [text.split() for text in texts]
    doc, start, kind, first = _first_here(anchors, window, words)
    repeated = np.ones(len(kind), bool)
    repeated[first] = False
    for shard, chosen in _by_shard(kind, first, shards):
        repeated[chosen] = np.unpackbits(np.frombuffer(replies[shard][0], np.uint8), count=len(chosen)).astype(bool)
    doc, start = doc[repeated], start[repeated]
    ends = np.searchsorted(doc, np.arange(len(texts) + 1))
    made: dict[str, list] = {"text": [], "n_words": [], "n_removed": []}
    for own, a, b in zip(words, ends, ends[1:]):
        if b > a:
            cover = np.zeros(len(own) + 1, np.int64)
            cover[start[a:b]] += 1
            cover[start[a:b] + window] -= 1
            stay = [*compress(own, np.cumsum(cover[:-1]) == 0)]
        else:
            stay = own
        made["text"].append(b" ".join(stay))
        made["n_words"].append(len(own))
        made["n_removed"].append(len(own) - len(stay))
    return made
