"""CSV folders in and out, schema reports, and report tables published per run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: How published reports write NULL, so that it differs from an empty text.
NULL_MARK = "\\N"


_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             glob: str = "*.csv", multi_line: bool = False, null: str = "") -> DataFrame:
    """Read the headered CSV files of a folder (only names matching `glob`).

    With a schema, fields bind by name against the header (`enforceSchema=False`), so a
    file whose header does not match fails instead of shifting values; a cell that does
    not parse is NULL. Without one, types are inferred by an extra pass over the data.
    Header-only parts add no rows. Quotes inside quoted text are doubled. `multi_line` reads
    text with line breaks back, at the price of one task for each file. Spaces at the ends of
    a text are part of it. A cell that is `null` is NULL: an empty one in files from elsewhere,
    NULL_MARK in those of `write_csv`.
    """
    reader = spark.read.options(header=True, pathGlobFilter=glob, escape='"', multiLine=multi_line, nullValue=null, **_SPACES)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "PERMISSIVE")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_part: bool = False) -> None:
    """Write a report as headered CSV parts into a folder.

    `single_part` coalesces to one file and is meant for small reports only: it routes the
    whole report through one task. Texts keep their spaces; NULL is written as NULL_MARK, which
    a text of these two characters can't be told from.
    """
    out = df.coalesce(1) if single_part else df
    out.write.mode(mode).options(header=True, escape='"', nullValue=NULL_MARK, **_SPACES).csv(path)


def schema_report(df: DataFrame) -> DataFrame:
    """The names, types and nullability of a DataFrame's columns, one row per column."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, inferred_type string, nullable boolean"
    )


def write_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Replace only the partitions present in `df`, leaving all others as they are.

    Rerunning a date therefore replaces that date's partition only.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )
