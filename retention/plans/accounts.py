"""Queries over the subscriber account table: row-level cleaning, KPIs and segment reports.

Each query takes (spark, data_dir) and returns a lazy DataFrame over the whole table.
Where the result can be stated in SQL, a constant beside the query holds that SQL for
DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E
from retention.operators import history, prepare, profiling, segments, timeline
from retention.sources.tables import dataset_dir, read_accounts
from retention.sources.versioned import replace_table, upsert_latest

_ID = "customer_id, extract_date, loaded_at"
_LABEL_SQL = "CAST(CASE WHEN churn = 'True.' THEN 1 ELSE 0 END AS INTEGER)"
_TOTAL_MINS_SQL = "((day_mins + eve_mins) + night_mins) + intl_mins"
_TOTAL_CHARGE_SQL = "((day_charge + eve_charge) + night_charge) + intl_charge"
_STORED = ", ".join(S.STORED_COLUMNS)


def _flag_sql(c: str) -> str:
    return f"CAST(CASE WHEN {c} = 'yes' THEN 1 ELSE 0 END AS INTEGER)"


# --- row-level ------------------------------------------------------------------------

def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five account rows by customer_id (NULL last), extract_date, loaded_at."""
    df = read_accounts(spark, data_dir)
    return df.orderBy(F.col("customer_id").asc_nulls_last(), "extract_date", "loaded_at").limit(5)


PREVIEW_ROWS_SQL = f"""
SELECT {_STORED} FROM subscriber_accounts
ORDER BY customer_id ASC NULLS LAST, extract_date, loaded_at LIMIT 5
"""


def encode_plan_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepare.encode_flags(read_accounts(spark, data_dir))
    return df.select(*S.ROW_ID, *S.PLANS)


ENCODE_PLAN_FLAGS_SQL = f"""
SELECT {_ID}, {_flag_sql('intl_plan')} AS intl_plan, {_flag_sql('vmail_plan')} AS vmail_plan
FROM subscriber_accounts
"""


def encode_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.encode_label(read_accounts(spark, data_dir)).select(*S.ROW_ID, "churn")


ENCODE_CHURN_LABEL_SQL = f"SELECT {_ID}, {_LABEL_SQL} AS churn FROM subscriber_accounts"


def total_mins(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.add_total(read_accounts(spark, data_dir), "total_mins", S.MINS).select(*S.ROW_ID, "total_mins")


TOTAL_MINS_SQL = f"SELECT {_ID}, {_TOTAL_MINS_SQL} AS total_mins FROM subscriber_accounts"


def total_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepare.add_total(read_accounts(spark, data_dir), "total_charge", S.CHARGES)
    return df.select(*S.ROW_ID, "total_charge")


TOTAL_CHARGE_SQL = f"SELECT {_ID}, {_TOTAL_CHARGE_SQL} AS total_charge FROM subscriber_accounts"


def usage_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepare.add_total(read_accounts(spark, data_dir), "total_mins", S.MINS)
    df = prepare.add_bucket(df, "usage_category", "total_mins", S.USAGE_BOUND, inclusive=False)
    return df.select(*S.ROW_ID, "total_mins", "usage_category")


USAGE_CATEGORY_SQL = f"""
SELECT {_ID}, {_TOTAL_MINS_SQL} AS total_mins,
  CASE WHEN {_TOTAL_MINS_SQL} > 500 THEN 'High' ELSE 'Low' END AS usage_category
FROM subscriber_accounts
"""


def custserv_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepare.add_bucket(read_accounts(spark, data_dir), "custserv_category", "custserv_calls",
                            S.CUSTSERV_BOUND, inclusive=True)
    return df.select(*S.ROW_ID, "custserv_calls", "custserv_category")


CUSTSERV_CATEGORY_SQL = f"""
SELECT {_ID}, custserv_calls,
  CASE WHEN custserv_calls >= 4 THEN 'High' ELSE 'Low' END AS custserv_category
FROM subscriber_accounts
"""


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.usage_features(read_accounts(spark, data_dir))


USAGE_FEATURES_SQL = f"""
SELECT {_ID}, {_TOTAL_MINS_SQL} AS total_mins, {_TOTAL_CHARGE_SQL} AS total_charge,
  CASE WHEN {_TOTAL_MINS_SQL} > 500 THEN 'High' ELSE 'Low' END AS usage_category
FROM subscriber_accounts
"""


def filter_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.churned(read_accounts(spark, data_dir))


FILTER_CHURNED_SQL = f"SELECT {_STORED} FROM subscriber_accounts WHERE churn = 'True.'"


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched account table, persisted to a table for the reports that follow."""
    enriched = prepare.clean_accounts(read_accounts(spark, data_dir))
    return replace_table(enriched, dataset_dir(spark, data_dir, "clean_accounts"))


_CLEAN_SELECT = ", ".join(
    _flag_sql(c) + f" AS {c}" if c in S.PLANS else (f"{_LABEL_SQL} AS churn" if c == "churn" else c)
    for c in S.STORED_COLUMNS
)
CLEAN_ACCOUNTS_SQL = f"""
SELECT {_CLEAN_SELECT},
  {_TOTAL_MINS_SQL} AS total_mins, {_TOTAL_CHARGE_SQL} AS total_charge,
  CASE WHEN {_TOTAL_MINS_SQL} > 500 THEN 'High' ELSE 'Low' END AS usage_category,
  CASE WHEN custserv_calls >= 4 THEN 'High' ELSE 'Low' END AS custserv_category
FROM subscriber_accounts
"""


def dedupe_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dedupe_exact_rows(read_accounts(spark, data_dir))


DEDUPE_EXACT_ROWS_SQL = f"SELECT DISTINCT {_STORED} FROM subscriber_accounts"


def latest_account_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of each customer, which is also upserted into the current-accounts table.

    A run adds only rows that are newer than the table's. The result speaks of the accounts as they are now: if a
    customer's newest row is withdrawn, it gives the newest one left. The table (`versioned.read_merged`) remembers
    the newest row ever delivered, also of customers that are no longer in the accounts.
    """
    latest = upsert_latest(read_accounts(spark, data_dir), dataset_dir(spark, data_dir, "current_accounts"))
    return latest.select(*S.STORED_COLUMNS)


def account_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's record with the days it was valid, written as a table.

    The history is made from all delivered rows, so a rerun gives the same versions, and a late row
    for an older extract corrects the periods around it.
    """
    return replace_table(history.account_versions(read_accounts(spark, data_dir)), dataset_dir(spark, data_dir, "account_history"))


ACCOUNT_HISTORY_JOB_SQL = f"""
WITH r AS (
  SELECT * FROM subscriber_accounts WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date
    ORDER BY loaded_at DESC, {", ".join(f"{c} DESC NULLS LAST" for c in S.ACCOUNT_COLUMNS[1:])}) = 1
), v AS (
  SELECT * FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
  QUALIFY lag(extract_date) OVER w IS NULL
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in S.ACCOUNT_COLUMNS[1:])}
)
SELECT {", ".join(S.ACCOUNT_COLUMNS)}, extract_date AS valid_from, lead(extract_date) OVER w AS valid_to,
  lead(extract_date) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
"""


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers stay, with and without the international plan."""
    return history.retention_curve(read_accounts(spark, data_dir))


RETENTION_CURVE_SQL = """
WITH l AS (
  SELECT account_length, CAST(coalesce(churn = 'True.', false) AS INTEGER) AS y, CAST(coalesce(intl_plan = 'yes', false) AS INTEGER) AS p
  FROM subscriber_accounts WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, loaded_at DESC, account_length DESC NULLS LAST, y DESC, p DESC) = 1
), c AS (
  SELECT p, account_length, count(*) AS n, sum(y) AS x FROM l WHERE account_length IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY p ORDER BY account_length DESC) AS at_risk FROM c
)
SELECT p AS intl_plan, account_length, CAST(at_risk AS BIGINT) AS at_risk, CAST(x AS BIGINT) AS churned,
  product(1 - x / at_risk) OVER (PARTITION BY p ORDER BY account_length) AS retained_share
FROM r WHERE x > 0
"""


LATEST_ACCOUNT_PER_CUSTOMER_SQL = f"""
SELECT {_STORED} FROM subscriber_accounts WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, loaded_at DESC) = 1
"""


# --- KPIs and segments ----------------------------------------------------------------

def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_kpis(read_accounts(spark, data_dir))


_KPI_BASE = """
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE churn = 'True.') AS BIGINT) AS churned_customers
FROM subscriber_accounts
"""
_RATE_SQL = "CASE WHEN total_customers = 0 THEN NULL ELSE churned_customers::DOUBLE / total_customers END"
CHURN_KPIS_SQL = f"""
WITH k AS ({_KPI_BASE})
SELECT total_customers, churned_customers, {_RATE_SQL} AS churn_rate,
       round({_RATE_SQL} * 100, 2) AS churn_pct
FROM k
"""


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_kpis(read_accounts(spark, data_dir)).select("total_customers")


CUSTOMER_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_customers FROM subscriber_accounts"


def churned_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_kpis(read_accounts(spark, data_dir)).select("churned_customers")


CHURNED_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE churn = 'True.') AS BIGINT) AS churned_customers
FROM subscriber_accounts
"""


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_kpis(read_accounts(spark, data_dir)).select("churn_rate", "churn_pct")


CHURN_RATE_SQL = f"""
WITH k AS ({_KPI_BASE})
SELECT {_RATE_SQL} AS churn_rate, round({_RATE_SQL} * 100, 2) AS churn_pct FROM k
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepare.encode_label(read_accounts(spark, data_dir))
    return df.groupBy("churn").agg(F.count(F.lit(1)).alias("count"))


CLASS_DISTRIBUTION_SQL = f"""
SELECT {_LABEL_SQL} AS churn, CAST(count(*) AS BIGINT) AS count
FROM subscriber_accounts GROUP BY 1
"""


def _segment_sql(key: str) -> str:
    return f"""
SELECT {key}, churn, CAST(count(*) AS BIGINT) AS count
FROM subscriber_accounts GROUP BY {key}, churn
"""


def churn_by_intl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_counts(read_accounts(spark, data_dir), ["intl_plan"])


CHURN_BY_INTL_PLAN_SQL = _segment_sql("intl_plan")


def churn_by_vmail_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_counts(read_accounts(spark, data_dir), ["vmail_plan"])


CHURN_BY_VMAIL_PLAN_SQL = _segment_sql("vmail_plan")


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_counts(read_accounts(spark, data_dir), ["state"])


CHURN_BY_STATE_SQL = _segment_sql("state")


def churn_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_counts(read_accounts(spark, data_dir), ["area_code"])


CHURN_BY_AREA_CODE_SQL = _segment_sql("area_code")


def churn_by_usage_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_accounts(spark, data_dir).select(
        E.usage_category(E.total(S.MINS)).alias("usage_category"), "churn"
    )
    return segments.segment_counts(df, ["usage_category"])


CHURN_BY_USAGE_CATEGORY_SQL = f"""
SELECT CASE WHEN {_TOTAL_MINS_SQL} > 500 THEN 'High' ELSE 'Low' END AS usage_category, churn,
       CAST(count(*) AS BIGINT) AS count
FROM subscriber_accounts GROUP BY 1, 2
"""


def churn_by_custserv_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_accounts(spark, data_dir).select(
        E.custserv_category("custserv_calls").alias("custserv_category"), "churn"
    )
    return segments.segment_counts(df, ["custserv_category"])


CHURN_BY_CUSTSERV_CATEGORY_SQL = """
SELECT CASE WHEN custserv_calls >= 4 THEN 'High' ELSE 'Low' END AS custserv_category, churn,
       CAST(count(*) AS BIGINT) AS count
FROM subscriber_accounts GROUP BY 1, 2
"""


def avg_custserv_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.means_by(read_accounts(spark, data_dir), ["custserv_calls"], by="churn")


AVG_CUSTSERV_BY_CHURN_SQL = """
SELECT churn, avg(custserv_calls)::DOUBLE AS avg_custserv_calls FROM subscriber_accounts GROUP BY churn
"""


def metric_means_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.means_by(read_accounts(spark, data_dir), S.KEY_METRICS, by="churn")


METRIC_MEANS_BY_CHURN_SQL = (
    "SELECT churn, "
    + ", ".join(f"avg({c})::DOUBLE AS avg_{c}" for c in S.KEY_METRICS)
    + " FROM subscriber_accounts GROUP BY churn"
)


def token_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.token_variants(read_accounts(spark, data_dir))


TOKEN_VARIANT_REPORT_SQL = """
WITH v AS (
  SELECT 'intl_plan' AS column_name, intl_plan AS raw_value FROM subscriber_accounts
  UNION ALL SELECT 'vmail_plan', vmail_plan FROM subscriber_accounts
  UNION ALL SELECT 'churn', churn FROM subscriber_accounts
)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS row_count,
  COALESCE(CASE WHEN column_name = 'churn' THEN raw_value IN ('True.', 'False.')
                ELSE raw_value IN ('yes', 'no') END, false) AS is_token,
  CAST(CASE WHEN column_name = 'churn' AND raw_value = 'True.' THEN 1
            WHEN column_name <> 'churn' AND raw_value = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS encoded
FROM v GROUP BY column_name, raw_value
"""


def top_state_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_segments(read_accounts(spark, data_dir), ["state"], k=20)


def _top_sql(key: str) -> str:
    return f"""
WITH c AS (SELECT {key}, churn, CAST(count(*) AS BIGINT) AS count FROM subscriber_accounts GROUP BY {key}, churn)
SELECT {key}, churn, count,
  CAST(row_number() OVER (ORDER BY count DESC, {key} ASC NULLS FIRST, churn ASC NULLS FIRST) AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 20
"""


TOP_STATE_SEGMENTS_SQL = _top_sql("state")


def ranked_area_code_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_segments(read_accounts(spark, data_dir), ["area_code"], k=20)


RANKED_AREA_CODE_SEGMENTS_SQL = _top_sql("area_code")


def churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_rate_by(read_accounts(spark, data_dir), "state")


CHURN_RATE_BY_STATE_SQL = """
SELECT state, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE churn = 'True.') AS BIGINT) AS churned,
  (count(*) FILTER (WHERE churn = 'True.'))::DOUBLE / count(*) AS churn_rate
FROM subscriber_accounts GROUP BY state
"""


def churn_rate_by_plan_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    out = segments.plan_cube(read_accounts(spark, data_dir))
    return out.select("intl_plan", "vmail_plan", "usage_category", "custserv_category", "level",
                      "customers", "churned", "churn_rate")


CHURN_RATE_BY_PLAN_CUBE_SQL = f"""
WITH d AS (
  SELECT {_flag_sql('intl_plan')} AS intl_plan, {_flag_sql('vmail_plan')} AS vmail_plan,
    CASE WHEN {_TOTAL_MINS_SQL} > 500 THEN 'High' ELSE 'Low' END AS usage_category,
    CASE WHEN custserv_calls >= 4 THEN 'High' ELSE 'Low' END AS custserv_category,
    churn = 'True.' AS churned
  FROM subscriber_accounts
)
SELECT intl_plan, vmail_plan, usage_category, custserv_category,
  CAST(grouping(intl_plan, vmail_plan, usage_category, custserv_category) AS INTEGER) AS level,
  CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned,
  (count(*) FILTER (WHERE churned))::DOUBLE / count(*) AS churn_rate
FROM d GROUP BY CUBE (intl_plan, vmail_plan, usage_category, custserv_category)
"""


def state_churn_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.state_churn_rank(read_accounts(spark, data_dir))


STATE_CHURN_RANK_SQL = """
WITH s AS (
  SELECT state, CAST(count(*) AS BIGINT) AS customers,
    CAST(count(*) FILTER (WHERE churn = 'True.') AS BIGINT) AS churned,
    (count(*) FILTER (WHERE churn = 'True.'))::DOUBLE / count(*) AS churn_rate
  FROM subscriber_accounts WHERE state IS NOT NULL GROUP BY state
)
SELECT state, customers, churned, churn_rate,
  CAST(dense_rank() OVER (ORDER BY churn_rate DESC) AS INTEGER) AS rate_rank,
  customers::DOUBLE / sum(customers) OVER () AS share_of_rows
FROM s
"""


# --- over extract days ----------------------------------------------------------------

def daily_churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.daily_kpis(read_accounts(spark, data_dir))


DAILY_CHURN_KPIS_SQL = """
SELECT extract_date, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE churn = 'True.') AS BIGINT) AS churned,
  (count(*) FILTER (WHERE churn = 'True.'))::DOUBLE / count(*) AS churn_rate
FROM subscriber_accounts GROUP BY extract_date
"""


def churn_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.rolling_churn(read_accounts(spark, data_dir), days=7)


CHURN_TREND_ROLLING_SQL = """
WITH d AS (
  SELECT extract_date AS day, count(*) AS n, count(*) FILTER (WHERE churn = 'True.') AS c
  FROM subscriber_accounts GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
)
SELECT cal.day,
  CAST(COALESCE(sum(d.n), 0) AS BIGINT) AS customers_7d,
  CAST(COALESCE(sum(d.c), 0) AS BIGINT) AS churned_7d,
  CASE WHEN COALESCE(sum(d.n), 0) = 0 THEN NULL ELSE sum(d.c)::DOUBLE / sum(d.n) END AS churn_rate_7d
FROM cal LEFT JOIN d ON d.day BETWEEN cal.day - INTERVAL 6 DAY AND cal.day
GROUP BY cal.day
"""


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.late_loads(read_accounts(spark, data_dir), late_after_days=2)


LATE_LOAD_REPORT_SQL = """
SELECT extract_date, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE loaded_at >= CAST(extract_date + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT) AS late_rows,
  max(epoch_us(loaded_at) - epoch_us(CAST(extract_date AS TIMESTAMP)))::DOUBLE / 3600000000.0 AS max_delay_hours
FROM subscriber_accounts GROUP BY extract_date
"""


# --- approximate ----------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_by(read_accounts(spark, data_dir), "customer_id", "state",
                                        "distinct_customers")


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_accounts(spark, data_dir).select(
        E.churn_flag("churn").alias("churn"), E.total(S.MINS).alias("total_mins")
    )
    return profiling.approx_quantiles_by(df, "total_mins", "churn", [0.25, 0.5, 0.75, 0.95],
                                         ["p25", "p50", "p75", "p95"], accuracy=10000)


# --- further reports ------------------------------------------------------------------

def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by account age in bands of 50 days ('1-50', '51-100', ...)."""
    return segments.churn_rate_by_band(read_accounts(spark, data_dir), "account_length", 50)


CHURN_BY_TENURE_BAND_SQL = """
WITH b AS (
  SELECT CAST(floor((account_length - 1) / 50.0) * 50 + 1 AS INTEGER) AS band_start, churn
  FROM subscriber_accounts
)
SELECT CASE WHEN band_start IS NULL THEN NULL ELSE band_start || '-' || (band_start + 49) END AS band,
  band_start, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE churn = 'True.') AS BIGINT) AS churned,
  (count(*) FILTER (WHERE churn = 'True.'))::DOUBLE / count(*) AS churn_rate
FROM b GROUP BY band_start
"""


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered customers whose churn label changed between first and latest delivery."""
    return prepare.label_changes(read_accounts(spark, data_dir))


LABEL_CHANGES_SQL = """
WITH r AS (
  SELECT customer_id, extract_date, loaded_at,
    CAST(CASE WHEN churn = 'True.' THEN 1 ELSE 0 END AS INTEGER) AS y
  FROM subscriber_accounts WHERE customer_id IS NOT NULL
), k AS (
  SELECT customer_id, count(*) AS deliveries,
    arg_min(struct_pack(d := extract_date, y := y), struct_pack(a := extract_date, b := loaded_at, c := y)) AS f,
    arg_max(struct_pack(d := extract_date, y := y), struct_pack(a := extract_date, b := loaded_at, c := y)) AS l
  FROM r GROUP BY customer_id
)
SELECT customer_id, CAST(deliveries AS BIGINT) AS deliveries, f.d AS first_extract, l.d AS latest_extract,
  f.y AS first_churn, l.y AS latest_churn
FROM k WHERE f.y <> l.y
"""
