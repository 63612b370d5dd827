"""Mixing sources to target weights: how many copies of each document a training mix takes.

A source's target over its size says how often the mix repeats it. The whole part is certain: every document
gets that many copies. The rest is drawn by Pareto order sampling: documents are ranked by random odds divided
by their inclusion odds, and the first ones are taken until the source's target is met. A document's odds rise with
its length, so that a mix which can't hold everything leaves out fragments before whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retention.sources.tables import checkpoint_root

_BINS = 4096
_UNIT = ["source", "doc_id", "size"]


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
        half_long: int = 200) -> DataFrame:
    """`docs` with size, source_size, target and taken, replacing columns of those names.

    A document's size is its number of words (runs of anything but ASCII white space; null: 0). The mix holds
    `share` times all words. Sources in code point order, null last, weigh `weights`, repeated as needed. No
    source is given more than `most` times its size; what it can't take goes to the others by weight. `taken`
    is the document's size times its copies. The last document drawn of a source is the one that fits the
    remaining gap best, so a source misses its target by a small document at most where it has one.

    The chance to be drawn is the same share of each source on average over its words, and up to half higher or lower
    for the longest and the shortest documents; `half_long` is the size halfway between. Draws depend on the source's
    documents and `seed` only, so reruns agree. Rows that repeat an id and size within a
    source are drawn together. Documents without words take nothing. An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    made = {"size", "source_size", "target", "taken"}
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", words.alias("size"))
    units = rows.groupBy(_UNIT).agg(F.count("*").alias("rows")).withColumn("words", F.col("size") * F.col("rows")).checkpoint()

    units = units.withColumn("length", F.col("size") / (F.col("size") + half_long))  # from 0 to 1
    targets = _targets(units, weights, share, most)
    # Weighted by words, the lengths' differences from their mean add up to 0, so the expected words are those left to draw.
    mean_chance = F.try_divide("target", "source_size") - F.col("sure")
    chance = mean_chance * (1 + (1 - mean_chance) * (F.col("length") - F.col("mean_length")) / 2)
    luck = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    odds = F.try_divide(luck / (1 - luck) * (1 - chance), chance)
    place = odds * mean_chance / (1 - mean_chance)  # close to the odds of the draw itself
    ranked = (
        units.where("words > 0").join(targets, units["source"].eqNullSafe(targets["of"])).drop("of")
        .where("rest > 0").withColumn("rank", odds).withColumn("bin", F.floor(place / (1 + place) * _BINS)))
    # Running totals over a source of any size: totals per bin first, then inside each bin. Bins ascend with the ranks,
    # and none has more than about three times its even share, since chances differ by half at most.
    bins = ranked.groupBy("source", "bin").agg(F.sum("words").alias("in_bin"))
    bins = bins.select(
        F.col("source").alias("of"), F.col("bin").alias("in"),
        (F.sum("in_bin").over(W.partitionBy("source").orderBy("bin")) - F.col("in_bin")).alias("before"))
    inside = F.sum("words").over(W.partitionBy("source", "bin").orderBy("rank", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0))
    summed = ranked.withColumn("inside", inside).join(bins, ranked["source"].eqNullSafe(bins["of"]) & (ranked["bin"] == bins["in"])).select(
        *_UNIT, "words", "rank", "rest", (F.col("before") + F.col("inside")).alias("total")).checkpoint()
    drawn = summed.where("total <= rest").select(_UNIT)

    gaps = summed.groupBy(F.col("source").alias("of")).agg(
        (F.first("rest") - F.coalesce(F.max(F.when(F.col("total") <= F.col("rest"), F.col("total"))), F.lit(0))).alias("gap"))
    miss = F.abs(F.col("words") - F.col("gap"))
    last = (
        summed.where("total > rest").join(gaps, summed["source"].eqNullSafe(gaps["of"])).where(miss < F.col("gap"))
        .groupBy("source").agg(F.min(F.struct(miss, "rank", "doc_id", "size")).alias("best")).select("source", "best.doc_id", "best.size"))
    extra = drawn.unionByName(last).toDF("of", "id", "words")

    taken = (F.coalesce("sure", F.lit(0)) + F.when(F.col("words").isNotNull(), 1).otherwise(0)) * rows["size"]
    return (
        rows.join(extra, rows["source"].eqNullSafe(extra["of"]) & rows["doc_id"].eqNullSafe(extra["id"]) & (rows["size"] == extra["words"]), "left")
        .drop("of").join(targets, rows["source"].eqNullSafe(targets["of"]))
        .select(*(F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() not in made),
                rows["size"], "source_size", "target", taken.cast("long").alias("taken")))


def _targets(units: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row for each source (`of`): source_size, mean_length (over words), target, the sure copies of each document and the words left to draw.

    With sources sorted by how soon they fill up, a source is full if the words per weight that would be left
    for it and all later ones exceed what it can take. The first one that isn't full sets the level for the rest.
    """
    every = W.partitionBy(F.lit(0))  # one row for each source, never documents
    fill = every.orderBy(F.col("most") / F.col("weight"), F.col("of").isNull(), "of")
    sources = units.groupBy(F.col("source").alias("of")).agg(
        F.sum("words").alias("source_size"), F.try_divide(F.sum(F.col("words") * F.col("length")), F.sum("words")).alias("mean_length"))
    place = F.row_number().over(every.orderBy(F.col("of").isNull(), "of")) - 1
    return (
        sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * most)
        .withColumn("level", (share * F.sum("source_size").over(every) - F.sum("most").over(fill) + F.col("most"))
                    / F.sum("weight").over(fill.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
        .withColumn("sure", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .select("of", "source_size", "mean_length", "target", "sure", (F.col("target") - F.col("sure") * F.col("source_size")).alias("rest")))
