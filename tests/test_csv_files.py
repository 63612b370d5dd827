"""Reading delivered CSV folders: inferred and declared schemas, raw headers, short layouts."""

import os
import tempfile

import pytest

from retention import schema as S
from retention.operators import prepare
from retention.sources.csv_files import read_csv

# Made-up account lines for the test.
ROW22 = "C1,KS,128,415,382-4657,no,yes,25,265.1,110,45.07,197.4,99,16.78,244.7,91,11.01,10.0,3,2.70,1,False."
ROW22_BAD = "C2,OH,107,415,371-7191,no,yes,26,abc,123,27.47,195.5,103,16.62,254.4,103,11.45,13.7,3,3.70,1,True."


def _folder(lines_by_file):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, lines in lines_by_file.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def test_inferred_read_with_raw_headers(spark):
    folder = _folder({"part-0.csv": [",".join(S.RAW_NAMES), ROW22], "part-1.csv": [",".join(S.RAW_NAMES)],
                      "notes.txt": ["not, a, report"]})
    df = prepare.normalize_names(read_csv(spark, folder))
    assert df.columns == S.ACCOUNT_COLUMNS
    types = dict(df.dtypes)
    assert types["account_length"] == "int" and types["day_mins"] == "double" and types["churn"] == "string"
    assert df.count() == 1


def test_declared_read_keeps_row_with_bad_cell(spark):
    folder = _folder({"a.csv": [",".join(S.RAW_NAMES), ROW22, ROW22_BAD]})
    raw_schema = S.ACCOUNT_SCHEMA
    # bind the declared types to the raw header names
    from pyspark.sql import types as T
    declared = T.StructType([T.StructField(r, f.dataType, True) for r, f in zip(S.RAW_NAMES, raw_schema.fields)])
    df = prepare.with_totals(prepare.normalize_names(read_csv(spark, folder, declared)))
    rows = {r.customer_id: r for r in df.collect()}
    assert rows["C2"].day_mins is None and rows["C2"].total_mins is None
    assert rows["C1"].total_mins == 265.1 + 197.4 + 244.7 + 10.0


def test_short_layout_against_declared_schema_fails_on_read(spark):
    from pyspark.sql import types as T
    declared = T.StructType([T.StructField(r, f.dataType, True) for r, f in zip(S.RAW_NAMES, S.ACCOUNT_SCHEMA.fields)])
    folder = _folder({"a.csv": [",".join(S.RAW_NAMES_SHORT), ROW22.split(",", 1)[1]]})
    df = read_csv(spark, folder, declared)
    assert df.count() == 1  # a bare count reads no column
    with pytest.raises(Exception):
        df.collect()
