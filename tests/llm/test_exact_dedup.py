import re

from pyspark.sql import functions as F

from retention.llm.exact_dedup import exact_groups

ROWS = [(4, "a b"), (2, "ab"), (3, "a  b"), (9, "\n a b"), (5, None), (6, ""), (7, " \t"), (None, "c"), (8, "c"), (10, " c"), (11, "é é"), (12, "éé"), (13, "x" * 90000), (14, "x" * 90000), (14, "x" * 90000)]


def brute(rows):
    strip = lambda text: re.sub("[\x20\x09-\x0d]", "", text or "")
    out = []
    for i, text in rows:
        group = [(len(t or ""), j) for j, t in rows if strip(t) == strip(text)]
        chars, keep = min(group, key=lambda x: (-x[0], x[1] is None, x[1] or 0))
        out.append((i, keep, len(group), i == keep and len(text or "") == chars))
    return sorted(out, key=str)


def test_groups_match_brute_force_whatever_the_digest(make_docs):
    for digest in ({}, {"digest": lambda content: F.length(content)}):
        got = exact_groups(make_docs(ROWS), **digest).drop("digest").collect()
        assert sorted(map(tuple, got), key=str) == brute(ROWS)


def test_empty_table(make_docs):
    assert exact_groups(make_docs([])).count() == 0
