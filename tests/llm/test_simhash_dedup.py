import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from retention.llm import simhash_dedup as S


def brute_print(text, shingle=3):
    words = (text or "").lower().split()
    if not words:
        return 0
    runs = [" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    found = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in found) > len(found))


def brute_components(prints, radius=3):
    """The smallest id reachable over links, for ids and fingerprints in any order."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints:
            for j, y in prints:
                if (x ^ y).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_matches_brute_force(make_docs):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randrange(1, 300))]
        for k in range(rng.choice([1, 1, 1, 4])):
            text[rng.randrange(len(text))] = "X"
            rows.append((len(rows), " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "Two words"), (1004, "two  words"), (None, "two words")]
    got = S.components(make_docs(rows)).collect()
    prints = {(r["doc_id"], r["simhash"] & (1 << 64) - 1) for r in got}
    assert prints == {(i, brute_print(text)) for i, text in rows}
    want = brute_components([(i, x) for i, x in prints if i is not None])
    assert {r["doc_id"]: r["component_id"] for r in got} == want | {None: 1003}


def test_links_hold_in_full_groups(spark, monkeypatch):
    """Chains of near fingerprints in groups that have to be split."""
    monkeypatch.setattr(S, "_MOST", 40)
    monkeypatch.setattr(S, "_TILE", 16)
    rng = random.Random(5)
    prints = []
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(40):
            for _ in range(rng.choice([1, 3, 4])):
                value ^= 1 << rng.randrange(64)
            prints.append((len(prints), value))
    table = spark.createDataFrame([(i, int(np.uint64(x).astype(np.int64))) for i, x in prints], "doc_id long, simhash long")
    got = S.near_copies(table).join(table, "simhash").select("doc_id", "component_id").collect()
    assert {r[0]: r[1] for r in got} == brute_components(prints)


def test_one_of_each_stays(make_docs):
    rows = [(5, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "other text here now"), (None, "other text here now"), (9, None)]
    docs = make_docs(rows).withColumn("simhash", F.lit("mine")).withColumn("row", F.lit(1))
    kept = S.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept.collect()) == [(-1, "other text here now"), (3, "a b c d"), (9, None)]
    assert S.keep_one_of_each(make_docs([])).count() == 0
    assert S.components(make_docs([])).count() == 0
