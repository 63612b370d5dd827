"""Loading delivered files once, whatever was loaded before and however often it runs."""

import datetime as dt
import posixpath
import tempfile

import pytest

from retention import schema as S
from retention.sources import feed
from retention.sources.feed import extract_date_of

LINES = "file_name string, line_no int, line string, received_at timestamp_ntz"


def delivered(spark, files):
    """Made-up files with the older layout: {name: lines after the header}."""
    at = dt.datetime(2025, 1, 3)
    rows = [(name, k + 1, line, at) for name, lines in files.items() for k, line in enumerate([",".join(S.RAW_NAMES_SHORT), *lines])]
    return spark.createDataFrame(rows, LINES)


def account(state, churn="False."):
    return ",".join([state, *["1"] * 19, churn])


def test_each_load_adds_only_new_lines(spark):
    path = posixpath.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "accounts")
    day = "in/extract_date=2025-01-0{}/{}.csv".format
    files = {day(1, "b"): [account("OH"), account("OH"), account("NY", "True."), "cut,short"], day(2, "c"): [account("OH")], day(2, "none"): []}
    for _ in range(2):
        table = feed.load_new(delivered(spark, files), path)
        assert sorted(row["state"] for row in table.collect()) == ["NY", "OH"]
    # A file that arrives late, for an earlier place, repeats a line and brings a new one.
    files[day(1, "a")] = [account("OH"), account("TX")]
    for _ in range(2):
        lines = delivered(spark, files)
        table = feed.load_new(lines, path)
        assert sorted(row["state"] for row in table.collect()) == ["NY", "OH", "TX"]
        balance = {row["extract_date"].day: tuple(row)[1:] for row in feed.delivery_balance(lines, table).collect()}
        assert balance == {1: (2, 6, 1, 2, 3, 1, 1 / 3), 2: (2, 1, 0, 1, 0, 0, None)}


@pytest.mark.parametrize("path,day", [
    ("in/extract_date=2025-01-01/a.csv", dt.date(2025, 1, 1)), ("extract_date=2025-01-01/a.csv", dt.date(2025, 1, 1)),
    ("old_extract_date=2025-01-01/a.csv", None), ("extract_date=2025-01-011/a.csv", None), ("extract_date=2025-13-01/a.csv", None)])
def test_extract_date_is_a_whole_path_segment(spark, path, day):
    table = spark.createDataFrame([(path,)], "path string")
    assert table.select(extract_date_of(table["path"])).first()[0] == day
