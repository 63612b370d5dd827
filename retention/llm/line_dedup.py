"""Line dedup: lines that many documents share stay in one of them only.

Every bundle of documents reports the hashes of its long lines to the shards of a line index. A shard
adds up in how many documents each line stands and keeps the repeated ones as a minimal perfect hash
over three compact arrays: the line's fingerprint, its document count and the document that keeps it.
Documents probe these arrays; lines are never joined with lines.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from retention.llm.exchange import through_shards
from retention.llm.perfect_hash import PerfectHash

_NO_ID = -(1 << 63)
_SEEN = np.dtype([("slot", ">u8"), ("print", ">u8"), ("docs", "<i8"), ("last", "<i8")])
_KEPT = np.dtype([("slot", ">u8"), ("print", ">u8"), ("last", "<i8")])


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """`docs` without the lines that `least_docs` or more documents share, but for the largest doc_id's copy.

    Lines end at \\n. They count as equal when they are after ASCII white space is cut from both ends
    and A-Z is lower-cased; those with fewer than `least_chars` code points left always stay. `text`
    holds the lines that stay; `n_lines` and `n_dropped` count the lines before and the lines that went.

    Each row is a document. Rows that repeat the largest id all keep their lines. A null id is smaller
    than any other. A null or empty text is one empty line. An empty table gives an empty table.
    """
    return through_shards(
        docs, partial(_report, least_chars), partial(_look_up, least_docs), partial(_cut, least_chars),
        {"text": "string", "n_lines": "long", "n_dropped": "long"})


def _digests(text: bytes, least_chars: int) -> list[bytes | None]:
    """For each line its key's 128-bit hash, or None for a line too short to be dropped."""
    keys = (line.strip().lower() for line in text.split(b"\n"))
    return [xxhash.xxh3_128_digest(key) if len(key.decode(errors="replace")) >= least_chars else None for key in keys]


def _report(least_chars: int, ids: list, texts: list[bytes], shards: int):
    seen: dict[bytes, tuple[int, int]] = {}
    for doc_id, text in zip(ids, texts, strict=True):
        own = _NO_ID if doc_id is None else doc_id
        for digest in {*_digests(text, least_chars)} - {None}:
            docs, last = seen.get(digest, (0, _NO_ID))
            seen[digest] = docs + 1, max(last, own)
    rows = np.empty(len(seen), _SEEN)
    keys = np.frombuffer(b"".join(seen), ">u8").reshape(-1, 2)
    rows["slot"], rows["print"] = keys[:, 0], keys[:, 1]
    counts = np.array([*seen.values()], np.int64).reshape(-1, 2)
    rows["docs"], rows["last"] = counts[:, 0], counts[:, 1]
    shard = rows["slot"] % shards
    for k in np.unique(shard).tolist():
        yield k, [rows[shard == k]]


def _look_up(least_docs: int, packets: list[list[bytes]]) -> list[list[np.ndarray]]:
    asked = [np.frombuffer(packet[0], _SEEN) for packet in packets]
    rows = np.concatenate(asked)
    rows = rows[np.lexsort((rows["print"], rows["slot"]))]
    first = np.flatnonzero(np.r_[True, (rows["slot"][1:] != rows["slot"][:-1]) | (rows["print"][1:] != rows["print"][:-1])])
    docs, last = np.add.reduceat(rows["docs"], first), np.maximum.reduceat(rows["last"], first)
    shared = docs >= least_docs
    slots, prints = rows["slot"][first[shared]].astype(np.uint64), rows["print"][first[shared]].astype(np.uint64)

    index = PerfectHash(slots ^ prints)
    at = index.slots(slots ^ prints)
    fingerprints, counts, keepers = np.empty(len(at), np.uint64), np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    fingerprints[at], counts[at], keepers[at] = prints, docs[shared], last[shared]

    replies = []
    for rows in asked:
        at = index.slots(rows["slot"].astype(np.uint64) ^ rows["print"])
        hit = at >= 0
        hit[hit] = (fingerprints[at[hit]] == rows["print"][hit]) & (counts[at[hit]] >= least_docs)
        found = np.empty(int(hit.sum()), _KEPT)
        found["slot"], found["print"], found["last"] = rows["slot"][hit], rows["print"][hit], keepers[at[hit]]
        replies.append([found])
    return replies


def _cut(least_chars: int, ids: list, texts: list[bytes], replies: dict[int, list[bytes]], shards: int) -> dict[str, list]:
    keeper = {}
    for (reply,) in replies.values():
        rows = np.frombuffer(reply, _KEPT)
        keys = rows[["slot", "print"]].tolist()
        keeper |= {a.to_bytes(8) + b.to_bytes(8): last for (a, b), last in zip(keys, rows["last"].tolist(), strict=True)}
    made: dict[str, list] = {"text": [], "n_lines": [], "n_dropped": []}
    for doc_id, text in zip(ids, texts, strict=True):
        own = _NO_ID if doc_id is None else doc_id
        lines = text.split(b"\n")
        stay = [line for line, digest in zip(lines, _digests(text, least_chars), strict=True) if keeper.get(digest, own) == own]
        made["text"].append(b"\n".join(stay))
        made["n_lines"].append(len(lines))
        made["n_dropped"].append(len(lines) - len(stay))
    return made
