"""SimHash near-dedup: documents whose 64-bit fingerprints differ in a few bits are near copies.

Fingerprints that differ in `radius` bits agree on at least two of radius + 2 blocks of bits. For each choice
of two blocks, equal blocks bring fingerprints into the same tile group. Inside a group, tiles sorted by
population count are compared exactly, by exclusive-or and bit counts over whole tiles; tile pairs whose
population counts differ by more than the radius cannot match and are skipped.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.components import connected_components
from retention.llm.text import as_bytes
from retention.sources.tables import checkpoint_root

_TILE = 1024
_MOST = 8 * _TILE  # fingerprints in one comparison task; fuller groups are split into pairs of parts


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's `shingle`-word runs: each bit is set if more than half of their hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [b" ".join(words)] if len(words) <= shingle else map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    found = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for part in np.split(found, range(1 << 16, len(found), 1 << 16)):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(found), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`docs` with a `simhash` column. A null or empty text has the fingerprint 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle) for text in as_bytes(texts)], pa.int64())

    # Spark copies a deterministic function into the filters it derives from joins, and runs it again for them.
    return docs.withColumn("simhash", simhash.asNondeterministic()(F.col("text").cast("string")))


def near_copies(prints: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct fingerprint of `prints` (doc_id, simhash): simhash, component_id, keeper.

    Fingerprints link at `radius` or fewer differing bits. `component_id` is the smallest doc_id that links
    lead to, null if all ids there are null. `keeper` is the fingerprint of the document that stands for the
    component: the one with that id (the smallest fingerprint, if rows share the id).
    """
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(_links(firsts, radius))
    placed = firsts.join(roots, firsts["simhash"] == roots["node"], "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    heads = placed.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "simhash")).alias("head"))
    return placed.join(heads, "root").select(
        "simhash", F.col("head.first_id").alias("component_id"), F.col("head.simhash").alias("keeper"))


def _links(firsts: DataFrame, radius: int) -> DataFrame:
    """(a, b): enough links between fingerprints to connect all that are within the radius."""
    cuts = [64 * k // (radius + 2) for k in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    groups = max(1, firsts.count() // _TILE)
    masked = firsts.select("simhash", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask"))
    grouped = masked.select(
        "simhash", (F.col("choice") * groups + F.pmod(F.xxhash64(F.col("simhash").bitwiseAND(F.col("mask"))), F.lit(groups))).cast("long").alias("tiles"))
    full = grouped.groupBy("tiles").count().where(F.col("count") > _MOST).select(
        "tiles", F.ceil(F.col("count") * 2 / _MOST).cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("simhash"), F.coalesce("parts", F.lit(1)))
    paired = grouped.join(full, "tiles", "left").select(
        "simhash", "tiles", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
    return paired.groupBy("tiles", F.least("part", "other"), F.greatest("part", "other")).applyInArrow(
        lambda table: _compare(table["simhash"].to_numpy().view(np.uint64), radius), "a long, b long")


def _compare(prints: np.ndarray, radius: int) -> pa.Table:
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int64)
    heads = np.arange(len(prints))  # for each fingerprint the first one of its component so far
    starts = range(0, len(prints), _TILE)
    for i in starts:
        tile, most = prints[i : i + _TILE, None], counts[min(i + _TILE, len(prints)) - 1]
        for j in range(i, len(prints), _TILE):
            if counts[j] - most > radius:
                break
            a, b = np.nonzero(np.bitwise_count(tile ^ prints[None, j : j + _TILE]) <= radius)
            _connect(heads, a + i, b + j)
    linked = heads != np.arange(len(prints))
    return pa.table({"a": prints[linked].view(np.int64), "b": prints[heads[linked]].view(np.int64)})


def _connect(heads: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while True:
        x, y = heads[a], heads[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(heads, np.maximum(x, y), np.minimum(x, y))
        while (heads != heads[heads]).any():
            heads[:] = heads[heads]


def components(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, simhash and component_id of each row of `docs`; an empty table gives an empty table."""
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "simhash").checkpoint()
    return prints.join(near_copies(prints, radius), "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """`docs` with one document of each component: that with the smallest id, one row of it if rows repeat it."""
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprint(docs.select(F.struct("*").alias("row"), "doc_id", "text"), shingle)
    prints = rows.select("doc_id", "simhash").checkpoint()
    kept = near_copies(prints, radius).where("simhash = keeper").select(F.col("simhash").alias("print"), F.col("component_id").alias("id"))
    stay = rows.join(kept, (rows["simhash"] == kept["print"]) & rows["doc_id"].eqNullSafe(kept["id"]), "left_semi")
    return stay.select("doc_id", "simhash", "row").dropDuplicates(["doc_id", "simhash"]).select("row.*")
