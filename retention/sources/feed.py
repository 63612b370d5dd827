"""The account delivery folder, read from its lines: headers, layouts, typed rows, quarantine.

The folder holds CSV files of account records, each starting with a header of the 22
raw names or the 21 names without `Customer ID`, plus stray non-CSV files. Here the
folder arrives as a table of lines (file_name, line_no, line, received_at).

Rules, applied with built-in expressions only:

* A CSV file is one whose name ends in `.csv`; other files are ignored.
* Line 1, less a leading U+FEFF and one trailing carriage return, is the header.
* Later lines, less one trailing carriage return, are data; empty ones are skipped.
* Fields split at commas outside double quotes (scanning left to right); the quotes are
  then removed. A line whose field count differs from its header's is malformed.
* Empty cells are NULL; text is kept as is. A number cell that is not an optional minus
  and digits (for doubles, optionally a point and digits) is NULL.

Every data line needs its file's layout. The per-file header table has one row per file;
Spark broadcasts it if it is small, and otherwise shuffles both sides on file_name
(splitting large files that skew the join).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E
from retention.sources.tables import checkpoint_root, path_exists
from retention.sources.versioned import replace_table

BOM = "\ufeff"
# One field, preceded by its comma: quoted segments and other characters up to the next
# comma outside quotes; an opening quote that never closes runs to the end of the line.
# Matched left to right, this gives the fields of "split at commas outside quotes".
# Possessive repeats never step back, so a field of any length is matched in constant stack.
_FIELD = ',((?:"[^"]*+"|[^,"]++)*+(?:"[^"]*+\\z)?)'
# Marks field starts in the fast path; lines that already hold it take the exact path.
_MARK = "\u0001"
_EXTRACT_DATE = r"(?:^|/)extract_date=(\d{4}-\d{2}-\d{2})/"

INGEST_COLUMNS = ["source_file", "line_no", "extract_date"] + S.ACCOUNT_COLUMNS
QUARANTINE_COLUMNS = ["source_file", "line_no", "line", "field_count", "expected_count", "reason"]


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: split at commas outside double quotes, quotes removed.

    Each field is matched with its leading comma (the line gets one in front), marked,
    stripped of quotes and split at the marks: linear regex work and no per-element
    lambda. A line that already contains the mark character is split by extracting the
    matches instead.
    """
    led = F.concat(F.lit(","), text)
    marked = F.regexp_replace(led, _FIELD, _MARK + "$1")
    parts = F.split(F.replace(marked, F.lit('"'), F.lit("")), _MARK, -1)
    fast = F.slice(parts, F.lit(2), F.size(parts))
    exact = F.transform(F.regexp_extract_all(led, F.lit(_FIELD), 1), lambda p: F.replace(p, F.lit('"'), F.lit("")))
    return F.when(F.instr(text, _MARK) > 0, exact).otherwise(fast)


def strip_cr(line: Column) -> Column:
    """The line less one trailing carriage return (`\\z`: only at the very end)."""
    return F.regexp_replace(line, "\r\\z", "")


def _layout_of(names: Column) -> Column:
    full = F.array(*[F.lit(n) for n in S.RAW_NAMES])
    short = F.array(*[F.lit(n) for n in S.RAW_NAMES_SHORT])
    return (
        F.when(names == full, F.lit(len(S.RAW_NAMES)))
        .when(names == short, F.lit(len(S.RAW_NAMES_SHORT)))
        .cast("int")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Per line: is_csv, is_header, is_data, the cleaned text, its fields and their count."""
    text = strip_cr(F.col("line"))
    is_csv = F.col("file_name").endswith(".csv")
    header_text = F.regexp_replace(text, "^" + BOM, "")
    is_header = F.col("line_no") == F.lit(1)
    return lines.select(
        "file_name",
        "line_no",
        "line",
        "received_at",
        is_csv.alias("is_csv"),
        is_header.alias("is_header"),
        (is_csv & ~is_header & (text != F.lit(""))).alias("is_data"),
        F.when(is_header, header_text).otherwise(text).alias("text"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per CSV file: its layout (22, 21 or NULL when the header matches neither)."""
    c = classify_lines(lines).where(F.col("is_csv") & F.col("is_header"))
    return c.select("file_name", _layout_of(split_fields(F.col("text"))).alias("layout"))


def _attach(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each data line to its file's layout.

    The header table (one small row per file) is computed once and checkpointed to the
    shared checkpoint folder, and the join reads it back instead of scanning the lines
    again. Spark broadcasts it or shuffles both sides by the size it finds at run time.
    """
    checkpoint_root(lines.sparkSession)
    return lines.join(headers.checkpoint(eager=True), "file_name", "left")


@dataclass
class ParsedFeed:
    """Data lines of the CSV files bound to their file's layout, before typing."""

    lines: DataFrame  # file_name, line_no, line, text, fields, field_count, layout

    def well_formed(self) -> DataFrame:
        return self.lines.where(F.col("field_count") == F.col("layout"))

    def malformed(self) -> DataFrame:
        return self.lines.where(F.col("layout").isNull() | (F.col("field_count") != F.col("layout")))


def parse_feed(lines: DataFrame) -> ParsedFeed:
    """Bind every data line of every CSV file to its header layout and split its fields."""
    classified = classify_lines(lines)
    data = classified.where("is_data").select(
        "file_name", "line_no", "line", "text", split_fields(F.col("text")).alias("fields")
    ).withColumn("field_count", F.size("fields"))
    return ParsedFeed(_attach(data, file_headers(lines)))


def _raw_cell(name: str) -> Column:
    """The text cell of a snake_case column, by position in the line's own layout."""
    pos = S.ACCOUNT_COLUMNS.index(name) + 1  # 1-based position in the 22-field layout
    index = F.lit(pos) - (F.lit(len(S.RAW_NAMES)) - F.col("layout"))
    cell = F.when(index >= F.lit(1), F.try_element_at(F.col("fields"), index.cast("int")))
    return F.nullif(cell, F.lit(""))


def _typed_cell(name: str) -> Column:
    raw = _raw_cell(name)
    if name in S.INT_COLUMNS:
        return E.strict_int(raw)
    if name in S.DOUBLE_COLUMNS:
        return E.strict_double(raw)
    return raw


def extract_date_of(path: Column) -> Column:
    """The date in a path segment 'extract_date=YYYY-MM-DD', else NULL."""
    return F.try_to_date(F.nullif(F.regexp_extract(path, _EXTRACT_DATE, 1), F.lit("")), "yyyy-MM-dd")


def typed_rows(parsed: ParsedFeed, *more: str) -> DataFrame:
    """One typed row per well-formed data line: source_file, line_no, extract_date, 22 fields, and `more` of its columns."""
    return parsed.well_formed().select(
        F.col("file_name").alias("source_file"),
        "line_no",
        extract_date_of(F.col("file_name")).alias("extract_date"),
        *[_typed_cell(c).alias(c) for c in S.ACCOUNT_COLUMNS],
        *more,
    )


def quarantine(parsed: ParsedFeed) -> DataFrame:
    """Malformed data lines with their field count, the expected count and the reason."""
    reason = (
        F.when(F.col("layout").isNull(), F.lit("unknown_header"))
        .when(F.col("field_count") < F.col("layout"), F.lit("too_few_fields"))
        .otherwise(F.lit("too_many_fields"))
    )
    return parsed.malformed().select(
        F.col("file_name").alias("source_file"),
        "line_no",
        "line",
        F.col("field_count").cast("int"),
        F.col("layout").cast("int").alias("expected_count"),
        reason.alias("reason"),
    )


def bad_cells(parsed: ParsedFeed) -> DataFrame:
    """Non-empty number cells of well-formed lines that do not parse as their type."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), _raw_cell(c).alias("raw_value"), _typed_cell(c).cast("double").alias("_v"))
            for c in S.NUMBER_COLUMNS
        ]
    )
    exploded = parsed.well_formed().select(F.col("file_name").alias("source_file"), "line_no", F.inline(cells))
    return exploded.where(F.col("raw_value").isNotNull() & F.col("_v").isNull()).drop("_v")


def layout_check(lines: DataFrame) -> DataFrame:
    """One row per file: CSV or not, header layout, byte-order mark, CRLF, data and malformed lines.

    A single aggregation: each data line is counted by whether its field count fits the
    22- or 21-field layout, and the file's header decides which count applies.
    """
    c = classify_lines(lines)
    fields = F.size(split_fields(F.col("text")))
    header_layout = F.when(F.col("is_header") & F.col("is_csv"), _layout_of(split_fields(F.col("text"))))
    per_file = c.groupBy("file_name").agg(
        F.max(F.col("is_csv")).alias("is_csv"),
        F.max(header_layout).alias("layout"),
        F.max(F.col("is_header") & F.col("line").startswith(BOM)).alias("has_bom"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.count_if(F.col("is_data")).alias("data_lines"),
        F.count_if(F.col("is_data") & (fields == F.lit(22))).alias("_fit22"),
        F.count_if(F.col("is_data") & (fields == F.lit(21))).alias("_fit21"),
        F.max("received_at").alias("received_at"),
    )
    fitting = (
        F.when(F.col("layout") == F.lit(22), F.col("_fit22"))
        .when(F.col("layout") == F.lit(21), F.col("_fit21"))
        .otherwise(F.lit(0))
    )
    return per_file.select(
        "file_name",
        "is_csv",
        "layout",
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        "crlf",
        F.col("data_lines").cast("bigint"),
        (F.col("data_lines") - fitting).cast("bigint").alias("malformed_lines"),
        "received_at",
    )


def header_names(lines: DataFrame) -> DataFrame:
    """Raw header names per layout and position, with their snake_case names."""
    c = classify_lines(lines).where(F.col("is_csv") & F.col("is_header"))
    names = F.split(F.col("text"), ",", -1)
    return (
        c.select(F.size(names).cast("int").alias("layout"), F.posexplode(names).alias("_p", "raw_name"))
        .select("layout", (F.col("_p") + 1).cast("int").alias("position"), "raw_name")
        .distinct()
        .withColumn("column_name", E.normalized_name("raw_name"))
    )


_INT32 = (-(2**31), 2**31 - 1)


def inferred_types(parsed: ParsedFeed) -> DataFrame:
    """Per raw column, the narrowest of int, bigint, double, string holding every non-empty cell.

    One aggregation counts, per column, the non-empty cells and those that fail each
    type; a column with no non-empty cell is a string. Every column is nullable.
    """
    rows = parsed.well_formed()
    aggs, names = [], []
    for i, c in enumerate(S.ACCOUNT_COLUMNS):
        raw = _raw_cell(c)
        present = raw.isNotNull()
        aggs += [
            F.count_if(present).alias(f"_n{i}"),
            F.count_if(present & E.strict_int(raw).isNull()).alias(f"_i{i}"),
            F.count_if(present & E.strict_bigint(raw).isNull()).alias(f"_b{i}"),
            F.count_if(present & E.strict_double(raw).isNull()).alias(f"_d{i}"),
        ]
        names.append(c)
    structs = []
    for i, c in enumerate(S.ACCOUNT_COLUMNS):
        kind = (
            F.when(F.col(f"_n{i}") == F.lit(0), F.lit("string"))
            .when(F.col(f"_i{i}") == F.lit(0), F.lit("int"))
            .when(F.col(f"_b{i}") == F.lit(0), F.lit("bigint"))
            .when(F.col(f"_d{i}") == F.lit(0), F.lit("double"))
            .otherwise(F.lit("string"))
        )
        structs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(S.RAW_NAMES[i]).alias("column_name"),
                kind.alias("inferred_type"),
                F.lit(True).alias("nullable"),
            )
        )
    return rows.agg(*aggs).select(F.inline(F.array(*structs)))


def inferred_rows(parsed: ParsedFeed, types: dict[str, str]) -> DataFrame:
    """Well-formed lines typed by inferred column types (raw name -> int/bigint/double/string)."""
    def cell(c: str) -> Column:
        t = types[S.RAW_NAMES[S.ACCOUNT_COLUMNS.index(c)]]
        raw = _raw_cell(c)
        if t == "int":
            return E.strict_int(raw)
        if t == "bigint":
            return E.strict_bigint(raw)
        if t == "double":
            return E.strict_double(raw)
        return raw

    return parsed.well_formed().select(
        F.col("file_name").alias("source_file"),
        "line_no",
        extract_date_of(F.col("file_name")).alias("extract_date"),
        *[cell(c).alias(c) for c in S.ACCOUNT_COLUMNS],
    )


def first_copies(parsed: ParsedFeed) -> DataFrame:
    """Typed rows of well-formed lines whose text did not occur earlier in the same layout.

    Earlier means smaller (file, line). The smallest place per (layout, text) is kept, and
    repeats collapse before the shuffle. Only the texts travel; their cells are parsed after it.
    """
    return typed_rows(_firsts(parsed))


def _firsts(parsed: ParsedFeed) -> ParsedFeed:
    firsts = parsed.well_formed().groupBy("layout", "text").agg(F.min(F.struct("file_name", "line_no")).alias("_at"))
    fields = split_fields(F.col("text")).alias("fields")
    return ParsedFeed(firsts.select("_at.*", "layout", "text", fields, F.col("layout").alias("field_count")))


LOADED_COLUMNS = [*INGEST_COLUMNS, "line_digest"]


def load_new(lines: DataFrame, accounts_path: str) -> DataFrame:
    """Append to the account table the delivered lines that it doesn't hold yet, and return the whole table.

    Every stored row carries a digest of its line and layout, so the table itself is the record of
    what was loaded: a rerun finds all digests and adds nothing, and after a load that failed
    midway the next one adds what is missing. Of equal lines in one load the first is stored.
    """
    spark = lines.sparkSession
    digest = F.unhex(F.sha2(F.concat_ws(":", F.col("layout").cast("string"), "text"), 256)).alias("line_digest")
    found = _firsts(parse_feed(lines))
    rows = typed_rows(ParsedFeed(found.lines.select("*", digest)), "line_digest")
    if path_exists(spark, accounts_path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(accounts_path).select("line_digest"), "line_digest", "left_anti")
    rows.select(LOADED_COLUMNS).write.mode("append").partitionBy("extract_date").parquet(accounts_path)
    return spark.read.schema(rows.schema).parquet(accounts_path).select(LOADED_COLUMNS)


def delivery_balance(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per extract date: CSV files, their data lines, and how many were malformed, repeated or loaded."""
    files = layout_check(lines).where("is_csv").select(F.col("file_name").alias("source_file"), "data_lines", "malformed_lines")
    loaded = accounts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_if(F.col("churn") == F.lit(S.CHURN_YES)).alias("churned_rows"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    days = files.join(loaded, "source_file", "left").groupBy(extract_date_of(F.col("source_file")).alias("extract_date")).agg(
        F.count(F.lit(1)).alias("csv_files"), *(total(name).alias(name) for name in ("data_lines", "malformed_lines", "loaded_rows", "churned_rows")))
    return days.select(
        "extract_date", "csv_files", "data_lines", "malformed_lines",
        (F.col("data_lines") - F.col("malformed_lines") - F.col("loaded_rows")).alias("repeated_lines"),
        "loaded_rows", "churned_rows", F.try_divide("churned_rows", "loaded_rows").alias("churn_rate"))


def late_files(lines: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per extract date: its CSV files, and the names of those that arrived more than `late_after_days` days after it.

    Lines are reduced to one row for each file before names are gathered.
    """
    day = extract_date_of(F.col("file_name"))
    files = lines.where(F.col("file_name").endswith(".csv") & day.isNotNull()).groupBy("file_name").agg(F.max("received_at").alias("arrived"))
    late = F.datediff(F.col("arrived").cast("date"), F.col("extract_date")) > late_after_days
    return files.withColumn("extract_date", day).groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("file_count"), F.count_if(late).alias("late_files"),
        F.sort_array(F.collect_list(F.when(late, F.col("file_name")))).alias("late_file_names"),
        F.max(E.hours_between(E.day_start("extract_date"), F.col("arrived"))).alias("max_delay_hours"))


def ingest(lines: DataFrame, accounts_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed rows partitioned by extract_date and malformed lines to their own table; both are returned.

    Each write makes its own pass over the lines, which costs less than keeping their texts
    and fields. Both writes replace their tables, so a rerun gives the same tables.
    """
    parsed = parse_feed(lines)
    return (replace_table(typed_rows(parsed), accounts_path, ["extract_date"]),
            replace_table(quarantine(parsed), quarantine_path))
