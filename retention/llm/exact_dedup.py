"""Exact dedup: texts that are equal but for white space form one group, of which one row stays.

Groups are combined in three steps, so that one text in a third of all rows never meets in one task: within
each input task before anything is shuffled, then per salt, then over the winners of the salts. Every step
groups by the full text, not by its digest alone.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.sources.tables import checkpoint_root

_SALTS = 16


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest of every row of `docs`.

    Texts are equal when they are identical after ASCII white space is deleted; a null text equals an empty
    one. Of equal texts the row with the most code points stays, then the one with the smallest doc_id (null
    ids last). `digest` only brings equal texts together: if different texts share one, they still form
    groups of their own. Rows that repeat the id and length of the row that stays are all marked kept.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    content = docs.select(
        "doc_id", F.length(text).alias("chars"), F.regexp_replace(text, r"[ \t-\r]+", "").alias("content"))
    rows = content.withColumn("digest", digest(F.col("content")))

    winners = _winners(rows)
    by_digest = winners.groupBy("digest").agg(
        F.count("*").alias("contents"), F.max("keep_id").alias("keep_id"), F.max("keep_chars").alias("keep_chars"),
        F.max("group_size").alias("group_size")).checkpoint()
    groups = rows.drop("content").join(by_digest.where("contents = 1").drop("contents"), "digest")
    shared = by_digest.where("contents > 1").select("digest")
    if not shared.isEmpty():
        apart = rows.join(shared, "digest", "left_semi")
        groups = groups.unionByName(apart.join(_winners(apart), ["digest", "content"]).drop("content"))
    return groups.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))).alias("kept"), "digest")


def _winners(rows: DataFrame) -> DataFrame:
    """digest, content, keep_id, keep_chars and group_size of each distinct content."""
    # One number that is largest for the longest text, then the smallest id, keeps the aggregation hash-based.
    first = F.col("chars").cast("decimal(38,0)") * F.lit(Decimal(2**65)) - F.coalesce(
        F.col("doc_id").cast("decimal(38,0)"), F.lit(Decimal(2**63)))
    salted = rows.withColumn("first", first.cast("decimal(38,0)")).withColumn("salt", F.spark_partition_id() % _SALTS)
    best = [F.max_by(name, "first").alias(name) for name in ("doc_id", "chars")]
    merged = salted.groupBy("salt", "digest", "content").agg(*best, F.max("first").alias("first"), F.count("*").alias("size"))
    return merged.groupBy("digest", "content").agg(
        F.max_by("doc_id", "first").alias("keep_id"), F.max_by("chars", "first").alias("keep_chars"), F.sum("size").alias("group_size"))
