"""Repairs the structure of conversations: a system turn or none, then user and assistant by turns.

Each conversation goes through the cheapest edits that make it well-formed. Its turns are sorted and streamed twice,
so a conversation of any length takes no more memory than a batch of rows. Going back from the last turn, a dynamic
program notes beside each turn the best edit for every state that the repaired part before it may be in. Spark sorts
these notes with the turns, spilling them to disk where they are many. Going forward, the notes say what to do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States by what the repaired turns so far end with: nothing, system, user (an answer is due), assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ROLES = {"u": "user", "a": "assistant"}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 3, 4, 3, 3
#: What to do with a turn: up to two inserted turns before it, then its own edit.
_STEPS = [inserts + edit for inserts in ("", "I", "II") for edit in "DKR"]
_CLOSING = ("", "II", "I", "")  # inserts that bring each state to a well-formed end
_AT_END = tuple(_INSERT * len(inserts) for inserts in _CLOSING)

_ORDER = ["turn", "role", "text", "copy"]
_TURNS = "conv string, turn long, timed boolean, role string, text string, fault string"
_REPAIRED = "conv string, place long, turn long, role string, text string, edit string, fault string, old_role string"
_AUDITED = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


def repair(turns: DataFrame) -> DataFrame:
    """The edited turns of each conversation of `turns` (conv_id, turn, role, text; other columns are left out).

    A row for each turn and each inserted one: conv_id, place (1, 2, ... in the conversation), turn, role, text, edit
    (Keep, Rerole, Delete, Insert), fault and old_role. The rows without Delete are the repaired conversation.

    Turns are taken by number (nulls first), turns of equal number by role and text. A turn's fault is 'blank' (no
    text but white space), 'duplicate' (role and text occurred earlier in the conversation), 'truncated' (its text
    doesn't end in . ! or ?) or null. Blank and duplicate turns are deleted. Each other turn is kept at no cost, given
    the role user or assistant (3) or deleted (4), empty turns are inserted (3 each), and a truncated turn that stays
    costs 3, so that the roles' initials give `(s?(ua)+)?` at the least cost; of equally cheap edits, those whose
    initials come first in the alphabet. A null role or text counts as one space. Rows with a null conv_id form one
    conversation. An empty table gives no rows.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation = None
        for batch in batches:
            rows = []
            for conv, turn, timed, role, text, fault, notes, last in zip(*map(batch.__getitem__, batch.columns), strict=True):
                if conversation is None:
                    conversation = _Repair()
                rows += [(conv, place, turn if timed and edit != "I" else None, *rest, edit, fault if edit != "I" else None, role if edit != "I" else None)
                         for place, edit, *rest in conversation.edits(role, text, notes, last)]
                conversation = None if last else conversation
            yield _frame(rows, _REPAIRED)

    done = _planned(turns).mapInPandas(follow, _REPAIRED)
    return done.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *done.columns[1:])


def audit(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What `repair` does to each conversation, in one row: conv_id, gaps (turn numbers that are missing between the
    first and the last), how many turns are blank, duplicate or truncated, illegal (neighbours whose roles' initials
    aren't su, ua or au), cost, audit (the initials of all edits) and repaired_sha256 (of the repaired turns as
    `role:text` lines).

    `conversations` (conv_id) names further conversations to report: those without turns have zeros, an empty audit
    and the digest of an empty text. The digest of a conversation is made turn by turn, so no text is gathered.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        report = None
        for batch in batches:
            rows = []
            for conv, turn, timed, role, text, fault, notes, last in zip(*map(batch.__getitem__, batch.columns), strict=True):
                if report is None:
                    report = _Report()
                report.add(turn if timed else None, role, text, fault, notes, last)
                if last:
                    rows.append((conv, *report.row()))
                    report = None
            yield _frame(rows, _AUDITED)

    done = _planned(turns).mapInPandas(follow, _AUDITED)
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("string").alias("conv")).distinct()
        nothing = dict(zip(done.columns[1:], _Report().row(), strict=True))
        done = every.join(done, every["conv"].eqNullSafe(done["conv"]), "left").select(
            every["conv"], *(F.coalesce(done[name], F.lit(value)).alias(name) for name, value in nothing.items()))
    return done.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *done.columns[1:])


def _planned(turns: DataFrame) -> DataFrame:
    """Each turn in order, with its fault, the notes on what to do with it and whether it is its conversation's last."""
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")).repartition("conv")
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    ending = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    fault = F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("copy", copy).withColumn("fault", fault)

    # A number without nulls keeps pandas from turning turns into floats.
    sent = rows.select("conv", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("timed"), "role", "text", "copy", "fault")
    back = sent.sortWithinPartitions("conv", *(F.desc(name) for name in ("timed", *_ORDER)))
    noted = back.mapInPandas(_note, f"{_TURNS}, copy int, notes long, last boolean")
    return noted.sortWithinPartitions("conv", "timed", *_ORDER).drop("copy")


def _note(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each turn, from a conversation's last to its first, the best step for every state before it."""
    current, costs, begun = None, _AT_END, False
    for batch in batches:
        notes, last = [], []
        for conv, role, fault in zip(batch["conv"], batch["role"], batch["fault"], strict=True):
            new = not begun or conv != current
            if new:
                current, costs, begun = conv, _AT_END, True
            costs, note = _best(costs, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
            notes.append(note)
            last.append(new)
        yield batch.drop(columns="copy").assign(copy=batch["copy"], notes=notes, last=last)


@lru_cache(maxsize=None)  # costs differ by a few edits at most, so there are few cases
def _best(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Each state's least cost from this turn on, less the least of all, and the steps that lead there, given the
    same of the turns after it."""
    found = []
    for state in range(4):
        ways = []
        for place, step in enumerate(_STEPS):
            taken = _take(state, step, initial, fault)
            if taken is not None:
                after, cost, _ = taken
                ways.append((cost + costs[after], step, place))
        found.append(min(ways))
    least = min(cost for cost, _, _ in found)
    return tuple(cost - least for cost, _, _ in found), sum(place << 4 * state for state, (_, _, place) in enumerate(found))


@lru_cache(maxsize=None)
def _take(state: int, step: str, initial: str, fault: str | None) -> tuple[int, int, str] | None:
    """State after a step, its cost and the initials of the roles it gives; None where it can't be taken."""
    cost, roles = 0, ""
    for edit in step:
        if edit == "D":
            return state, cost + _DELETE, roles
        if edit != "I" and fault in ("blank", "duplicate"):
            return None
        role = initial if edit == "K" else "a" if state == 2 else "u"
        if role not in _NEXT[state]:
            return None
        state = _NEXT[state][role]
        roles += role
        cost += {"K": 0, "R": _REROLE, "I": _INSERT}[edit] + (_TRUNCATED if edit != "I" and fault == "truncated" else 0)
    return state, cost, roles


class _Repair:
    """Follows the notes through one conversation."""

    def __init__(self) -> None:
        self.state, self.place = 0, 0

    def edits(self, role: str, text: str, notes: int, last: bool) -> Iterator[tuple[int, str, str, str]]:
        """Place, edit, role and text of a turn and of those inserted before it, or after the last."""
        step = _STEPS[notes >> 4 * self.state & 15]
        for edit in step:
            yield self._edit(edit, role, text)
        if last:
            for edit in _CLOSING[self.state]:
                yield self._edit(edit, role, text)

    def _edit(self, edit: str, role: str, text: str) -> tuple[int, str, str, str]:
        self.place += 1
        if edit == "D":
            return self.place, edit, role, text
        initial = role[:1] if edit == "K" else "a" if self.state == 2 else "u"
        self.state = _NEXT[self.state][initial]
        return self.place, edit, role if edit == "K" else _ROLES[initial], "" if edit == "I" else text


class _Report:
    """Counts over the turns of one conversation and the digest of what its repair gives."""

    def __init__(self) -> None:
        self.repair, self.digest, self.audit = _Repair(), hashlib.sha256(), bytearray()
        self.first = self.latest = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.started = False

    def add(self, turn: int | None, role: str, text: str, fault: str | None, notes: int, last: bool) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.numbers += 1
        if fault is not None:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        for _, edit, new_role, new_text in self.repair.edits(role, text, notes, last):
            self.audit += edit.encode()
            self.cost += {"K": 0, "R": _REROLE, "D": _DELETE, "I": _INSERT}[edit]
            if edit != "D":
                self.cost += _TRUNCATED * (edit != "I" and fault == "truncated")
                self.digest.update(f"{'\n' * self.started}{new_role}:{new_text}".encode())
                self.started = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.latest - self.first) + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pd.DataFrame({name: pd.Series(column, dtype="Int64" if kind == "long" else object) for name, kind, column in zip(names, kinds, columns, strict=True)})
