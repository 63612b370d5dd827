"""The delivery-folder parser against a plain-Python reading of the same rules."""

import datetime as dt

import pytest

from retention import schema as S
from retention.sources import feed
from retention.sources.tables import read_feed_lines
from tests import brute_feed
from tests.compare import data_dir, same_rows

H22 = ",".join(S.RAW_NAMES)
H21 = ",".join(S.RAW_NAMES_SHORT)
GOOD21 = '"KS",128,415,"382-4657",no,yes,25,265.1,110,45.07,197.4,99,16.78,244.7,91,11.01,10.0,3,2.70,1,False.'
T = dt.datetime(2025, 3, 15, 4, 0)

# Made-up delivery lines for the test: headers with and without a byte-order mark,
# CRLF endings, quoted commas, bad numbers, short and long lines, an unknown header,
# repeated lines and a stray text file.
ODD_LINES = [
    ("landing/accounts/extract_date=2025-03-14/a.csv", 1, "﻿" + H22 + "\r"),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 2, "C001," + GOOD21 + "\r"),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 3, "C002," + GOOD21.replace("265.1", '"12,5"')),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 4, "C003," + GOOD21.replace("128", "abc").replace("45.07", "1.2.3")),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 5, "C004," + GOOD21.replace("197.4", "NaN").replace(",99,", ",,")),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 6, "C005,\""),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 7, "C006," + GOOD21 + ",extra"),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 8, "\r"),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 9, "C001," + GOOD21 + "\r"),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 10, "," + GOOD21.replace('"KS"', '"K\u0001S"')),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 11, "," + GOOD21.replace('no,yes', 'n"o,y"es')),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 12, "C012," + GOOD21.replace("2.70", '2.7"0,x')),
    ("landing/accounts/extract_date=2025-03-14/a.csv", 13, "C013," + GOOD21 + "\r\r"),
    ("landing/accounts/extract_date=2025-03-15/b.csv", 1, H21),
    ("landing/accounts/extract_date=2025-03-15/b.csv", 2, GOOD21),
    ("landing/accounts/extract_date=2025-03-15/b.csv", 3, GOOD21.replace("128", "-7").replace("2.70", "-1.0")),
    ("landing/accounts/extract_date=2025-03-15/b.csv", 4, ""),
    ("landing/accounts/extract_date=2025-03-15/c.csv", 1, "Id,Name"),
    ("landing/accounts/extract_date=2025-03-15/c.csv", 2, "1,x"),
    ("landing/accounts/extract_date=2025-03-15/d.csv", 1, H22),
    ("landing/accounts/extract_date=2025-03-15/notes.txt", 1, "free text, with commas, " * 30),
    ("landing/accounts/extract_date=2025-03-15/load.csv.bak", 1, H22),
    ("landing/accounts/extract_date=2025-03-15/load.csv.bak", 2, "C009," + GOOD21),
]


def _lines_df(spark, lines):
    return spark.createDataFrame(
        [(f, n, line, T) for f, n, line in lines],
        "file_name string, line_no int, line string, received_at timestamp_ntz",
    )


def _typed_tuples(rows):
    out = []
    for r in rows:
        d = dict(r)
        d.pop("_text", None)
        ed = d["extract_date"]
        d["extract_date"] = ed.isoformat() if isinstance(ed, dt.date) else ed
        out.append(tuple(d[c] for c in feed.INGEST_COLUMNS))
    return out


def _check(spark, lines_df):
    local = [(r.file_name, r.line_no, r.line) for r in lines_df.select("file_name", "line_no", "line").collect()]
    typed, quarantined, bad = brute_feed.parse(local)
    parsed = feed.parse_feed(lines_df)
    got_typed = _typed_tuples(r.asDict() for r in feed.typed_rows(parsed).collect())
    ok, why = same_rows(got_typed, _typed_tuples(typed))
    assert ok, why
    ok, why = same_rows(feed.quarantine(parsed).collect(), quarantined)
    assert ok, why
    ok, why = same_rows(feed.bad_cells(parsed).collect(), bad)
    assert ok, why
    # first copy of each (layout, text)
    seen, firsts = set(), []
    for row in sorted(typed, key=lambda r: (r["source_file"], r["line_no"])):
        if row["_text"] not in seen:
            seen.add(row["_text"])
            firsts.append(row)
    got_first = _typed_tuples(r.asDict() for r in feed.first_copies(parsed).select(*feed.INGEST_COLUMNS).collect())
    ok, why = same_rows(got_first, _typed_tuples(firsts))
    assert ok, why
    return typed, quarantined, bad


def test_odd_lines(spark):
    typed, quarantined, bad = _check(spark, _lines_df(spark, ODD_LINES))
    assert {q[5] for q in quarantined} == {"too_few_fields", "too_many_fields", "unknown_header"}
    assert ("landing/accounts/extract_date=2025-03-14/a.csv", 3, "day_mins", "12,5") in bad
    assert len(typed) == 9
    assert [r["churn"] for r in typed if r["customer_id"] == "C013"] == ["False.\r"]


def test_odd_lines_layout_check(spark):
    rows = {r.file_name.rsplit("/", 1)[1]: r for r in feed.layout_check(_lines_df(spark, ODD_LINES)).collect()}
    a = rows["a.csv"]
    assert (a.is_csv, a.layout, a.has_bom, a.crlf, a.data_lines, a.malformed_lines) == (True, 22, True, True, 11, 4)
    b = rows["b.csv"]
    assert (b.layout, b.has_bom, b.crlf, b.data_lines, b.malformed_lines) == (21, False, False, 2, 0)
    assert (rows["c.csv"].layout, rows["c.csv"].malformed_lines) == (None, 1)
    assert (rows["d.csv"].layout, rows["d.csv"].data_lines) == (22, 0)
    assert rows["notes.txt"].is_csv is False and rows["notes.txt"].data_lines == 0
    assert rows["load.csv.bak"].is_csv is False and rows["load.csv.bak"].layout is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivered_tables(spark, scale):
    _check(spark, read_feed_lines(spark, data_dir(scale)))


def test_inferred_types(spark):
    lines = _lines_df(spark, ODD_LINES)
    types = {r.column_name: r.inferred_type for r in feed.inferred_types(feed.parse_feed(lines)).collect()}
    assert types["Customer ID"] == "string"
    assert types["VMail Message"] == "int"
    assert types["Day Mins"] == "string"  # '12,5' sits on a well-formed line
    assert types["Eve Mins"] == "string"  # 'NaN'
    assert types["Night Mins"] == "double"
    assert types["Intl Charge"] == "double"  # '-1.0' included
    assert types["Account Length"] == "string"  # 'abc'
    assert types["Churn"] == "string"


def test_header_names_normalize_once(spark):
    lines = _lines_df(spark, ODD_LINES)
    rows = feed.header_names(lines).collect()
    names = {(r.layout, r.position): r.column_name for r in rows}
    assert names[(22, 6)] == "intl_plan" and names[(21, 1)] == "state"
    assert all(S.normalize_name(r.column_name) == r.column_name for r in rows)


def test_inferred_ingest_types_the_declared_rows(spark):
    from retention.plans import feed as plans

    folder = data_dir("sf0.001")
    inferred, declared = plans.feed_ingest_inferred(spark, folder), plans.feed_ingest_declared(spark, folder)
    types = {r["column_name"]: r["inferred_type"] for r in plans.feed_schema_report(spark, folder).collect()}
    assert [f.dataType.simpleString() for f in inferred.schema[3:]] == [types[name] for name in S.RAW_NAMES]
    place = ["source_file", "line_no", "extract_date", "state"]
    ok, why = same_rows(inferred.select(*place).collect(), declared.select(*place).collect())
    assert ok, why
