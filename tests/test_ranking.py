"""Global positions without a single-task window agree with a plain sort."""

import random

from pyspark.sql import functions as F

from retention.operators.ranking import dense_rank_global, row_number_global, running_totals


def test_row_number_matches_sort(spark):
    rnd = random.Random(7)
    # Made-up scores with many ties and one very common value.
    rows = [(f"c{i:05d}", rnd.choice([0.5] * 5 + [rnd.random() for _ in range(3)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, p double").repartition(5)
    out = row_number_global(df, [F.col("p").desc(), F.col("id").asc()], "pos", partitions=6)
    got = {r.id: r.pos for r in out.collect()}
    expected = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_dense_rank(spark):
    rows = [("a", 0.3), ("b", 0.3), ("c", 0.1), ("d", 0.9), ("e", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.rank for r in dense_rank_global(df, "v", "rank").collect()}
    assert got == {"a": 2, "b": 2, "c": 3, "d": 1, "e": None}


def test_running_totals_within_groups(spark):
    rows = [(g, x, x % 7, 1) for g in ("a", None) for x in range(500)] + [("b", 3, 2, 1)]
    got = running_totals(spark.createDataFrame(rows, "g string, x int, v int, w int"), ["g"], "x", {"v": "sum_v", "w": "sum_w"})
    assert {tuple(r) for r in got.collect()} == {
        (g, x, v, w, sum(y % 7 for y in range(x + 1)) if g != "b" else 2, x + 1 if g != "b" else 1) for g, x, v, w in rows}
