import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from retention.llm.line_dedup import drop_repeated_lines
from retention.llm.perfect_hash import PerfectHash

SPACE = " \t\n\r\x0b\x0c"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute(rows, least_chars=40, least_docs=5):
    holders = defaultdict(list)
    key = lambda line: lower(line.strip(SPACE))
    order = lambda i: -1 if i is None else i
    for n, (i, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(order(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == order(i)]
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=str)


def test_matches_brute_force(make_docs):
    rng = random.Random(1)
    shared = ["Ä" * 40, "ä" * 40, "x" * 39, "Subscribe to our newsletter for more stories like this one", "y" * 3000]
    rows = []
    for i in range(120):
        lines = [rng.choice(["", "  ", "\t"]) + rng.choice([str.upper, str])(rng.choice(shared)) + rng.choice(["", "\r", " "]) if rng.random() < 0.3 else f"own line {rng.random()} of {i}" * 2 for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join(lines)))
    rows += [(None, None), (None, shared[3]), (500, ""), (501, shared[3] + "\n" + shared[3]), (501, shared[3]), (501, shared[3])]
    got = drop_repeated_lines(make_docs(rows)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_empty_table_and_clashing_columns(make_docs):
    assert drop_repeated_lines(make_docs([])).count() == 0
    docs = make_docs([(1, "a\nb")]).withColumn("n_lines", F.lit("old")).withColumn("row", F.lit("r")).withColumn("bundle", F.lit("b"))
    row = drop_repeated_lines(docs).first()
    assert (row["n_lines"], row["row"], row["bundle"], row["source"]) == (2, "r", "b", "src0")


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(0).integers(0, 2**63, 5000, dtype=np.uint64)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(5000))
    assert PerfectHash(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]
