import hashlib
import random
import re
from itertools import product

import pytest

from retention.llm.conversations import audit, repair

TURNS = "conv_id long, turn long, role string, text string, source string"


def cheapest(rows):
    """Cost, audit and repaired turns by trying every way to edit a few rows (role, text, fault)."""
    ways = []
    inserts = ["", "u", "a", "ua", "au"]
    edits = [("K", None), ("R", "user"), ("R", "assistant"), ("D", None)]
    for gaps in product(inserts, repeat=len(rows) + 1):
        for chosen in product(edits, repeat=len(rows)):
            cost, letters, turns = 0, "", []
            for gap, row, edit in zip(gaps, [*rows, None], [*chosen, None], strict=True):
                turns += [({"u": "user", "a": "assistant"}[new], "") for new in gap]
                letters += "I" * len(gap)
                cost += 3 * len(gap)
                if row is None:
                    break
                role, text, fault = row
                letters += edit[0]
                if edit[0] == "D":
                    cost += 4
                    continue
                if fault in ("blank", "duplicate"):
                    cost += 1000
                cost += 3 * (edit[0] == "R") + 3 * (fault == "truncated")
                turns.append((edit[1] or role, text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in turns)):
                ways.append((cost, letters, turns))
    return min(ways, key=lambda way: way[:2])


def expected(rows):
    seen, faulty = set(), []
    for _, role, text in sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])):
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faulty.append((role, text, fault))
    cost, letters, turns = cheapest(faulty)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for role, _, _ in faulty]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: sum(fault == kind for _, _, fault in faulty) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": letters, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest()}


@pytest.fixture(scope="module")
def chats():
    """Short chats, made up for the test, with every kind of fault."""
    pick = random.Random(7)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Hello.", "Yes!", "and then", " \t", "", None, "No? \n"]
    chats = {k: [(pick.choice([None, 0, 1, 2, 5]), pick.choice(roles[: 3 + k % 4]), pick.choice(texts)) for _ in range(k % 4)] for k in range(240)}
    return {k: rows for k, rows in chats.items() if rows}


def as_table(spark, chats):
    rows = [(k, *row, "made up") for k, chat in chats.items() for row in chat]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def test_every_way_to_edit_short_chats(spark, chats):
    found = {row["conv_id"]: row.asDict() for row in audit(as_table(spark, chats)).collect()}
    assert found.keys() == chats.keys()
    for k, rows in chats.items():
        assert {name: found[k][name] for name in found[k] if name != "conv_id"} == expected(rows), (k, rows)


def test_repaired_turns_give_the_digest_of_the_audit(spark, chats):
    turns = as_table(spark, chats)
    lines = {}
    for row in repair(turns).orderBy("conv_id", "place").collect():
        lines.setdefault(row["conv_id"], []).append(row)
    for row in audit(turns).collect():
        edits = lines[row["conv_id"]]
        assert "".join(edit["edit"] for edit in edits) == row["audit"]
        kept = "\n".join(f"{edit['role']}:{edit['text']}" for edit in edits if edit["edit"] != "D")
        assert hashlib.sha256(kept.encode()).hexdigest() == row["repaired_sha256"]


def test_a_chat_longer_than_many_batches(spark):
    # A made-up chat in which every hundredth answer is missing, so that a turn is inserted there.
    size = 30_000
    rows = [(1, turn, "user" if turn % 2 == 0 else "assistant", f"Turn {turn}.", "") for turn in range(size) if turn % 200 != 101]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    try:
        found = audit(spark.createDataFrame(rows, TURNS)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    missing = size // 200
    assert (found["gaps"], found["cost"], found["audit"].count("I"), found["illegal"]) == (missing, 3 * missing, missing, missing)


def test_empty_tables_and_conversations_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert audit(none).collect() == repair(none).collect() == []
    row = audit(none, spark.createDataFrame([(5,), (5,)], "conv_id long")).first()
    assert row["conv_id"] == 5 and row["audit"] == "" and row["cost"] == 0
    assert row["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
