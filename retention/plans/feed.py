"""Queries over the account delivery folder (its lines table): ingest, quarantine and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retention import schema as S
from retention.sources import feed
from retention.sources.tables import dataset_dir, read_feed_lines
from retention.sources.versioned import replace_table

INGEST_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("extract_date", T.DateType())]
    + list(S.ACCOUNT_SCHEMA.fields)
)
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("line", T.StringType()), T.StructField("field_count", T.IntegerType()),
     T.StructField("expected_count", T.IntegerType()), T.StructField("reason", T.StringType())]
)


def feed_ingest_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the delivered CSV files, written partitioned by extract_date.

    Malformed lines go to the quarantine table in the same run. The returned rows are
    read back from the written table.
    """
    accounts, _ = feed.ingest(
        read_feed_lines(spark, data_dir), dataset_dir(spark, data_dir, "feed", "accounts"), dataset_dir(spark, data_dir, "feed", "quarantine"))
    return accounts.select(*feed.INGEST_COLUMNS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed data lines with the reason, written to their own table."""
    parsed = feed.parse_feed(read_feed_lines(spark, data_dir))
    return replace_table(feed.quarantine(parsed), dataset_dir(spark, data_dir, "feed", "quarantine_only"))


def feed_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.bad_cells(feed.parse_feed(read_feed_lines(spark, data_dir)))


def feed_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.layout_check(read_feed_lines(spark, data_dir))


def feed_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.inferred_types(feed.parse_feed(read_feed_lines(spark, data_dir)))


def feed_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines typed by types inferred from the data, as an inferring CSV read does.

    Inference is its own pass (22 small rows reach the driver), then the cells are cast.
    """
    parsed = feed.parse_feed(read_feed_lines(spark, data_dir))
    types = {r["column_name"]: r["inferred_type"] for r in feed.inferred_types(parsed).collect()}
    return feed.inferred_rows(parsed, types)


def feed_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five typed rows by (source_file, line_no); the same rows on every rerun."""
    rows = feed.typed_rows(feed.parse_feed(read_feed_lines(spark, data_dir)))
    return rows.orderBy("source_file", "line_no").limit(5)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.header_names(read_feed_lines(spark, data_dir))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feed.typed_rows(feed.parse_feed(read_feed_lines(spark, data_dir)))
    return rows.select(
        "source_file", "line_no", "account_length", *S.NUMERIC[1:9], "custserv_calls"
    )


def feed_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.first_copies(feed.parse_feed(read_feed_lines(spark, data_dir))).select(*feed.INGEST_COLUMNS)


def delivery_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load: add the delivered lines that are new to the account table, put malformed ones aside, and balance
    per extract date where every line went. A rerun adds nothing and returns the same balance."""
    lines = read_feed_lines(spark, data_dir)
    accounts = feed.load_new(lines, dataset_dir(spark, data_dir, "deliveries", "accounts"))
    replace_table(feed.quarantine(feed.parse_feed(lines)), dataset_dir(spark, data_dir, "deliveries", "quarantine"))
    return feed.delivery_balance(lines, accounts)


def feed_late_files(spark: SparkSession, data_dir: str, late_after_days: int = 1) -> DataFrame:
    return feed.late_files(read_feed_lines(spark, data_dir), late_after_days)


NORMALIZE_NAMES_SQL = """
WITH h AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), ''), ',') AS names
  FROM account_feed_lines WHERE line_no = 1 AND file_name LIKE '%.csv'
)
SELECT DISTINCT CAST(len(names) AS INTEGER) AS layout, CAST(p AS INTEGER) AS position, names[p] AS raw_name,
  replace(lower(replace(names[p], '''', '')), ' ', '_') AS column_name
FROM h, range(1, len(names) + 1) AS r(p)
"""


# --- reference SQL (DuckDB) -----------------------------------------------------------

def _sql_list(names: list[str]) -> str:
    return "[" + ", ".join("'" + n.replace("'", "''") + "'" for n in names) + "]"


_SPLIT_SQL = (
    """list_transform(regexp_extract_all(',' || {t}, ',((?:"[^"]*"|[^,"])*(?:"[^"]*\\z)?)', 1), lambda x: replace(x, '"', ''))"""
)

# Every data line of every CSV file with its fields and its file's layout.
_PARSED_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r\\z', '') AS t0
  FROM account_feed_lines WHERE suffix(file_name, '.csv')
), h AS (
  SELECT file_name, {_SPLIT_SQL.format(t="regexp_replace(t0, '^' || chr(65279), '')")} AS names
  FROM l WHERE line_no = 1
), hl AS (
  SELECT file_name,
    CAST(CASE WHEN names = {_sql_list(S.RAW_NAMES)} THEN 22
              WHEN names = {_sql_list(S.RAW_NAMES_SHORT)} THEN 21 END AS INTEGER) AS layout
  FROM h
), d AS (
  SELECT l.file_name, l.line_no, l.line, l.t0, {_SPLIT_SQL.format(t="l.t0")} AS f, hl.layout
  FROM l LEFT JOIN hl USING (file_name)
  WHERE l.line_no > 1 AND l.t0 <> ''
)"""


def _cell_sql(c: str) -> str:
    pos = S.ACCOUNT_COLUMNS.index(c) + 1
    raw = f"nullif(CASE WHEN {pos} - (22 - layout) >= 1 THEN f[{pos} - (22 - layout)] END, '')"
    if c in S.INT_COLUMNS:
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END"
    if c in S.DOUBLE_COLUMNS:
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({raw} AS DOUBLE) END"
    return raw


def _raw_sql(c: str) -> str:
    pos = S.ACCOUNT_COLUMNS.index(c) + 1
    return f"nullif(CASE WHEN {pos} - (22 - layout) >= 1 THEN f[{pos} - (22 - layout)] END, '')"


_TYPED_SELECT = (
    "file_name AS source_file, line_no, "
    "TRY_CAST(nullif(regexp_extract(file_name, '(?:^|/)extract_date=(\\d{4}-\\d{2}-\\d{2})/', 1), '') AS DATE) AS extract_date, "
    + ", ".join(f"{_cell_sql(c)} AS {c}" for c in S.ACCOUNT_COLUMNS)
)
_WELL_FORMED = "len(f) = layout"

FEED_INGEST_DECLARED_SQL = f"{_PARSED_SQL}\nSELECT {_TYPED_SELECT} FROM d WHERE {_WELL_FORMED}"

FEED_PREVIEW_JOB_SQL = f"{_PARSED_SQL}\nSELECT {_TYPED_SELECT} FROM d WHERE {_WELL_FORMED} ORDER BY file_name, line_no LIMIT 5"

CAST_NUMERIC_SQL = (
    f"{_PARSED_SQL}\nSELECT file_name AS source_file, line_no, "
    + ", ".join(f"{_cell_sql(c)} AS {c}" for c in ["account_length"] + S.NUMERIC[1:9] + ["custserv_calls"])
    + f" FROM d WHERE {_WELL_FORMED}"
)

FEED_QUARANTINE_SQL = f"""{_PARSED_SQL}
SELECT file_name AS source_file, line_no, line, CAST(len(f) AS INTEGER) AS field_count, layout AS expected_count,
  CASE WHEN layout IS NULL THEN 'unknown_header' WHEN len(f) < layout THEN 'too_few_fields'
       ELSE 'too_many_fields' END AS reason
FROM d WHERE layout IS NULL OR len(f) <> layout
"""

FEED_BAD_CELLS_SQL = f"""{_PARSED_SQL}
, c AS (
  SELECT file_name, line_no, unnest([{", ".join(
      f"struct_pack(column_name := '{c}', raw_value := {_raw_sql(c)}, v := CAST({_cell_sql(c)} AS DOUBLE))"
      for c in S.NUMBER_COLUMNS)}]) AS s
  FROM d WHERE {_WELL_FORMED}
)
SELECT file_name AS source_file, line_no, s.column_name AS column_name, s.raw_value AS raw_value
FROM c WHERE s.raw_value IS NOT NULL AND s.v IS NULL
"""

FEED_DEDUPE_LINES_SQL = f"""{_PARSED_SQL}
SELECT {_TYPED_SELECT} FROM d WHERE {_WELL_FORMED}
QUALIFY row_number() OVER (PARTITION BY layout, t0 ORDER BY file_name, line_no) = 1
"""

_DAY_SQL = "TRY_CAST(nullif(regexp_extract(file_name, '(?:^|/)extract_date=(\\d{4}-\\d{2}-\\d{2})/', 1), '') AS DATE)"

DELIVERY_LOAD_JOB_SQL = f"""{_PARSED_SQL}
, k AS (
  SELECT file_name, {_cell_sql("churn")} AS churn,
    CASE WHEN layout IS NULL OR len(f) <> layout THEN 'malformed'
         WHEN row_number() OVER (PARTITION BY layout, len(f), t0 ORDER BY file_name, line_no) > 1 THEN 'repeated' ELSE 'loaded' END AS went
  FROM d
), c AS (
  SELECT file_name, count(*) AS n, count(*) FILTER (WHERE went = 'malformed') AS m, count(*) FILTER (WHERE went = 'repeated') AS r,
    count(*) FILTER (WHERE went = 'loaded') AS l, count(*) FILTER (WHERE went = 'loaded' AND churn = 'True.') AS x
  FROM k GROUP BY file_name
)
SELECT {_DAY_SQL} AS extract_date, count(*) AS csv_files, CAST(coalesce(sum(n), 0) AS BIGINT) AS data_lines,
  CAST(coalesce(sum(m), 0) AS BIGINT) AS malformed_lines, CAST(coalesce(sum(r), 0) AS BIGINT) AS repeated_lines,
  CAST(coalesce(sum(l), 0) AS BIGINT) AS loaded_rows, CAST(coalesce(sum(x), 0) AS BIGINT) AS churned_rows,
  CASE WHEN sum(l) > 0 THEN sum(x)::DOUBLE / sum(l) END AS churn_rate
FROM (SELECT DISTINCT file_name FROM l) LEFT JOIN c USING (file_name) GROUP BY 1
"""

FEED_LATE_FILES_SQL = f"""
WITH f AS (
  SELECT file_name, max(received_at) AS arrived, {_DAY_SQL} AS extract_date
  FROM account_feed_lines WHERE suffix(file_name, '.csv') GROUP BY file_name
), g AS (SELECT *, arrived >= extract_date + INTERVAL 2 DAY AS late FROM f WHERE extract_date IS NOT NULL)
SELECT extract_date, count(*) AS file_count, count(*) FILTER (WHERE late) AS late_files,
  coalesce(list(file_name ORDER BY file_name) FILTER (WHERE late), []) AS late_file_names,
  max(epoch_us(arrived) - epoch_us(extract_date::TIMESTAMP)) / 3.6e9 AS max_delay_hours
FROM g GROUP BY extract_date
"""

FEED_LAYOUT_CHECK_SQL = f"""
WITH a AS (
  SELECT file_name, line_no, line, received_at, suffix(file_name, '.csv') AS is_csv,
    regexp_replace(line, '\\r\\z', '') AS t0
  FROM account_feed_lines
), h AS (
  SELECT file_name,
    CAST(CASE WHEN {_SPLIT_SQL.format(t="regexp_replace(t0, '^' || chr(65279), '')")} = {_sql_list(S.RAW_NAMES)} THEN 22
              WHEN {_SPLIT_SQL.format(t="regexp_replace(t0, '^' || chr(65279), '')")} = {_sql_list(S.RAW_NAMES_SHORT)} THEN 21
         END AS INTEGER) AS layout
  FROM a WHERE line_no = 1 AND is_csv
), j AS (
  SELECT a.*, h.layout, len({_SPLIT_SQL.format(t="a.t0")}) AS n,
    a.is_csv AND a.line_no > 1 AND a.t0 <> '' AS is_data
  FROM a LEFT JOIN h USING (file_name)
)
SELECT file_name, bool_or(is_csv) AS is_csv, max(layout) AS layout,
  COALESCE(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
  bool_or(suffix(line, chr(13))) AS crlf,
  CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_lines,
  CAST(count(*) FILTER (WHERE is_data AND (layout IS NULL OR n <> layout)) AS BIGINT) AS malformed_lines,
  max(received_at) AS received_at
FROM j GROUP BY file_name
"""


def _schema_type_sql(c: str) -> str:
    raw = _raw_sql(c)
    present = f"{raw} IS NOT NULL"
    is_int = f"(regexp_full_match({raw}, '-?[0-9]+') AND TRY_CAST({raw} AS INTEGER) IS NOT NULL)"
    is_big = f"(regexp_full_match({raw}, '-?[0-9]+') AND TRY_CAST({raw} AS BIGINT) IS NOT NULL)"
    is_dbl = f"regexp_full_match({raw}, '-?[0-9]+(\\.[0-9]+)?')"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {is_int}) = 0 THEN 'int' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {is_big}) = 0 THEN 'bigint' "
        f"WHEN count(*) FILTER (WHERE {present} AND NOT {is_dbl}) = 0 THEN 'double' ELSE 'string' END"
    )


FEED_SCHEMA_REPORT_SQL = f"""{_PARSED_SQL}
, t AS (
  SELECT {", ".join(f"{_schema_type_sql(c)} AS t{i}" for i, c in enumerate(S.ACCOUNT_COLUMNS))}
  FROM d WHERE {_WELL_FORMED}
)
SELECT CAST(p AS INTEGER) AS position, name AS column_name, kind AS inferred_type, true AS nullable
FROM t, (SELECT unnest(range(1, 23)) AS p, unnest({_sql_list(S.RAW_NAMES)}) AS name) n,
  LATERAL (SELECT [{", ".join(f"t{i}" for i in range(len(S.ACCOUNT_COLUMNS)))}][p] AS kind)
"""
