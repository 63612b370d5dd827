"""A plain-Python reading of the delivery-folder rules, used to check the Spark parser."""

from __future__ import annotations

import re

from retention import schema as S

INT_RE = re.compile(r"-?[0-9]+")
DOUBLE_RE = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def split_fields(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def layout_of(header_line: str):
    text = header_line[:-1] if header_line.endswith("\r") else header_line
    if text.startswith("﻿"):
        text = text[1:]
    names = split_fields(text)
    if names == S.RAW_NAMES:
        return 22
    if names == S.RAW_NAMES_SHORT:
        return 21
    return None


def parse_int(s):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def parse_double(s):
    if s is None or not DOUBLE_RE.fullmatch(s):
        return None
    return float(s)


def parse(lines: list[tuple[str, int, str]]):
    """lines: (file_name, line_no, line). Returns (typed rows, quarantine rows, bad cells)."""
    files: dict[str, dict[int, str]] = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    typed, quarantined, bad = [], [], []
    for f, by_no in files.items():
        if not f.endswith(".csv"):
            continue
        layout = layout_of(by_no[1]) if 1 in by_no else None
        m = re.search(r"extract_date=(\d{4}-\d{2}-\d{2})", f)
        for n in sorted(by_no):
            if n == 1:
                continue
            raw = by_no[n]
            text = raw[:-1] if raw.endswith("\r") else raw
            if text == "":
                continue
            fields = split_fields(text)
            if layout is None or len(fields) != layout:
                reason = ("unknown_header" if layout is None else
                          "too_few_fields" if len(fields) < layout else "too_many_fields")
                quarantined.append((f, n, raw, len(fields), layout, reason))
                continue
            cells = ([None] if layout == 21 else []) + [x if x != "" else None for x in fields]
            row = {"source_file": f, "line_no": n, "extract_date": m.group(1) if m else None}
            for c, v in zip(S.ACCOUNT_COLUMNS, cells):
                if c in S.INT_COLUMNS:
                    row[c] = parse_int(v)
                elif c in S.DOUBLE_COLUMNS:
                    row[c] = parse_double(v)
                else:
                    row[c] = v
                if c in S.NUMBER_COLUMNS and v is not None and row[c] is None:
                    bad.append((f, n, c, v))
            row["_text"] = (layout, text)
            typed.append(row)
    return typed, quarantined, bad
