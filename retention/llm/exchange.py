"""Documents that put questions to a sharded index and act on the answers.

An index over everything a corpus holds (its lines, word windows or n-grams) outgrows any single
machine, so it is never copied to the tasks that read documents. Instead, documents are dealt to
*bundles*. A bundle sends each index shard one packet with its distinct keys, the shard builds its
part of the index from the packets and answers each of them, and the answers meet the bundle's
documents again. A key that half the corpus shares is in each bundle's packet once, so no shard
is overrun by it, and only hashes travel, never the texts they stand for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.text import as_bytes

Packet = list[np.ndarray]
_PACKETS = "bundle long, shard long, parts array<binary>"
_ARROW_PACKETS = pa.schema([("bundle", pa.int64()), ("shard", pa.int64()), ("parts", pa.list_(pa.binary()))])


def pieces(docs: DataFrame, least_bytes: int, most_bytes: int = 64 << 20) -> int:
    """How many bundles and shards: up to 256 of at least `least_bytes` of text, more when they would pass `most_bytes`."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(1, min(256, size // least_bytes), size // most_bytes)


def through_shards(
    docs: DataFrame,
    ask: Callable[[list, list[bytes], int], Iterator[tuple[int, Packet]]],
    answer: Callable[[list[list[bytes]]], list[Packet]],
    finish: Callable[[list, list[bytes], dict[int, list[bytes]], int], dict[str, list]],
    results: dict[str, str],
    least_bytes: int = 1 << 20,
) -> DataFrame:
    """All columns of `docs`, with the columns `results` that `finish` makes, replacing any of the same name.

    `ask(ids, texts, shards)` gives a bundle's packets, `answer(packets)` a shard's reply to each packet
    it got, `finish(ids, texts, replies, shards)` the new columns. Ids and texts are those of a bundle,
    ordered by both (null ids last), so that `ask` and `finish` see the same documents in the same places
    however often a lost task is run again.
    """
    shards = pieces(docs, least_bytes)
    others = [name for name in docs.columns if name.lower() != "text"]
    # Packing the other columns keeps them apart from the working ones, whatever their names. Both readers
    # below take all columns, so that Spark deals the documents out once and uses that twice.
    dealt = docs.select(
        F.struct(*(docs[name] for name in others)).alias("row"), F.col("text").cast("string").alias("text"),
        F.col("doc_id").cast("long").alias("id"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("bundle"))

    def questions(table: pa.Table) -> pa.Table:
        bundle = table["bundle"][0].as_py()
        _, ids, texts = _ordered(table)
        return _packets([(bundle, shard, packet) for shard, packet in ask(ids, texts, shards)])

    def answers(table: pa.Table) -> pa.Table:
        shard, bundles = table["shard"][0].as_py(), table["bundle"].to_pylist()
        replies = answer(table["parts"].to_pylist())
        return _packets([(bundle, shard, reply) for bundle, reply in zip(bundles, replies, strict=True)])

    def finished(table: pa.Table, replies: pa.Table) -> pa.Table:
        table, ids, texts = _ordered(table)
        made = finish(ids, texts, dict(zip(replies["shard"].to_pylist(), replies["parts"].to_pylist(), strict=True)), shards)
        kept = {"row": table["row"], "text": table["text"]}
        return pa.table(kept | {name: pa.array(made[name], _ARROW[kind]) for name, kind in results.items()})

    schema = dealt.select("row", "text").schema
    for name, kind in results.items():
        if name != "text":
            schema = schema.add(name, kind)
    answered = dealt.groupBy("bundle").applyInArrow(questions, _PACKETS).groupBy("shard").applyInArrow(answers, _PACKETS)
    done = dealt.groupBy("bundle").cogroup(answered.groupBy("bundle")).applyInArrow(finished, schema)
    old = [name for name in docs.columns if name.lower() not in {x.lower() for x in results} - {"text"}]
    return done.select(
        *(F.col("text") if name.lower() == "text" else F.col("row").getField(name).alias(name) for name in old),
        *(name for name in results if name != "text"))


_ARROW = {"string": pa.string(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


def _ordered(table: pa.Table) -> tuple[pa.Table, list, list[bytes]]:
    table = table.take(pc.sort_indices(table.select(["id", "text"]), [("id", "ascending"), ("text", "ascending")]))
    return table, table["id"].to_pylist(), as_bytes(table["text"])


def _packets(rows: list[tuple[int, int, Packet]]) -> pa.Table:
    bundles, shards, packets = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.Table.from_arrays(
        [pa.array(bundles, pa.int64()), pa.array(shards, pa.int64()), pa.array([[part.tobytes() for part in packet] for packet in packets], pa.list_(pa.binary()))],
        schema=_ARROW_PACKETS)
