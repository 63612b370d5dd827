import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retention.llm.mixing import mix

DOCUMENT = "doc_id long, text string, source string, size string"


def brute_targets(sizes, weights=(5, 2, 1), share=1.5):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    names = ["a", "B", "é", None, "z", "hot", "hot", "hot"]
    rows = [(i, "w " * int(rng.paretovariate(1) * 5 % 900), rng.choice(names), "old") for i in range(3000)]
    rows += [(7000, None, "a", None), (None, "w w", "a", None), (7001, "w w w", "a", None), (7001, "w w w", "a", None), (7002, None, "empty", None)]
    got = mix(spark.createDataFrame(rows, DOCUMENT).repartition(5)).collect()
    again = mix(spark.createDataFrame(rows[::-1], DOCUMENT).repartition(2)).collect()
    assert sorted(got, key=str) == sorted(again, key=str) and len(got) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for row in got:
        size[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert target == pytest.approx(brute_targets(size))
    assert all(row["source_size"] == size[row["source"]] for row in got)
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)


def test_draws_are_those_of_plain_pareto_sampling(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, "w " * rng.choice([3, 40, 900]), rng.choice("ab"), None) for i in range(4000)], DOCUMENT)
    got = mix(docs, weights=(1, 2), share=0.9, seed=7).withColumn("draw", F.xxhash64(F.lit(7), "doc_id", "size")).collect()
    for source in "ab":
        rows = [r for r in got if r["source"] == source]
        words, target = rows[0]["source_size"], rows[0]["target"]
        sure, mean = divmod(target / words, 1)
        length = {r["doc_id"]: r["size"] / (r["size"] + 200) for r in rows}
        usual = sum(r["size"] * length[r["doc_id"]] for r in rows) / words
        chance = {k: mean * (1 + (1 - mean) * (x - usual) / 2) for k, x in length.items()}
        assert sum(r["size"] * chance[r["doc_id"]] for r in rows) == pytest.approx(target - sure * words)

        def rank(row):
            luck = (((row["draw"] % (1 << 64)) >> 11) + 0.5) / (1 << 53)
            return luck / (1 - luck) * (1 - chance[row["doc_id"]]) / chance[row["doc_id"]]

        left, drawn = target - sure * words, set()
        for row in sorted(rows, key=rank):
            if row["size"] > left:
                break
            left -= row["size"]
            drawn.add(row["doc_id"])
        taken = {r["doc_id"] for r in rows if r["taken"] > sure * r["size"]}
        assert drawn <= taken and len(taken - drawn) <= 1
        share = lambda size: sum(r["doc_id"] in taken for r in rows if r["size"] == size) / sum(r["size"] == size for r in rows)
        assert share(3) < share(900)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], DOCUMENT)).count() == 0
    assert [r["taken"] for r in mix(spark.createDataFrame([(1, None, None, None)], DOCUMENT)).collect()] == [0]
