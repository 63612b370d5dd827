"""The report jobs: EDA, KPI and model reports, daily snapshots and the CSV report round trip.

Each job reads the whole account table, computes its reports in as few passes as the
reports allow, publishes them, and returns one long-form table of what it published.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention import schema as S
from retention.functions import expressions as E
from retention.operators import model as M
from retention.operators import moments, prepare, profiling, runs, timeline
from retention.plans.modeling import FittedChurnModel
from retention.sources import feed
from retention.sources.csv_files import NULL_MARK, read_csv, schema_report, write_csv, write_partitions
from retention.sources.tables import (
    checkpoint_root, dataset_dir, path_exists, read_accounts, read_feed_lines, read_job_runs)

# --- EDA ------------------------------------------------------------------------------

DESCRIBE_COLUMNS = S.ACCOUNT_COLUMNS + ["total_mins", "total_charge"]


def eda_reports(accounts: DataFrame) -> dict[str, DataFrame]:
    """Summary, class distribution, numeric profile and zero-filled label correlations.

    The flags, label and totals are derived once, in one projection. One long-form
    aggregation by column gives the statistics of all four reports and a no-key
    aggregate gives the text extremes; both small results are checkpointed, so the
    reports are shaped without reading the table again.
    """
    checkpoint_root(accounts.sparkSession)
    cleaned = prepare.cleaned_numbers(accounts)
    types = {f.name: f.dataType.simpleString() for f in cleaned.schema.fields}
    text = [c for c in cleaned.columns if types[c] == "string"]
    stats = profiling.column_stats(cleaned, cleaned.columns, label="churn").checkpoint(eager=True)
    extremes = profiling.text_extremes(cleaned, text).checkpoint(eager=True)
    return shaped_reports(stats, extremes, text, types)


def shaped_reports(stats: DataFrame, extremes: DataFrame, text: list[str], types: dict[str, str]) -> dict[str, DataFrame]:
    """The four EDA reports from the statistics of each column."""
    return {
        "summary": profiling.describe_from(stats, extremes, text),
        "distribution": profiling.label_counts_from(stats, "churn"),
        "profile": profiling.profile_from(stats, S.NUMERIC, types),
        "correlation": profiling.correlations_from(stats, S.NUMERIC, nulls="zero"),
    }


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType()),
     T.StructField("mean", T.DoubleType()), T.StructField("stddev", T.DoubleType()),
     T.StructField("min_num", T.DoubleType()), T.StructField("max_num", T.DoubleType()),
     T.StructField("min_str", T.StringType()), T.StructField("max_str", T.StringType())]
)
_DISTRIBUTION_SCHEMA = T.StructType([T.StructField("churn", T.IntegerType()), T.StructField("count", T.LongType())])
_CORRELATION_SCHEMA = T.StructType([T.StructField("feature", T.StringType()), T.StructField("correlation", T.DoubleType())])


def _long(report: str, subject, statistic: str, value) -> F.Column:
    return F.struct(
        F.lit(report).alias("report"),
        subject.cast("string").alias("subject"),
        F.lit(statistic).alias("statistic"),
        value.cast("double").alias("value"),
    )


def eda_long_form(summary: DataFrame, distribution: DataFrame, profile: DataFrame,
                  correlation: DataFrame) -> DataFrame:
    """The four EDA reports as (report, subject, statistic, value) rows."""
    numeric_summary = F.col("min_str").isNull() & F.col("max_str").isNull() & F.col("column_name").isin(
        [c for c in DESCRIBE_COLUMNS if c not in S.TEXT_COLUMNS or c in S.PLANS + ["churn"]]
    )
    base = [_long("summary", F.col("column_name"), s, F.col(s)) for s in ("count", "mean", "stddev")]
    extra = [_long("summary", F.col("column_name"), s, F.col(c)) for s, c in (("min", "min_num"), ("max", "max_num"))]
    summary_rows = summary.select(
        F.explode(F.when(numeric_summary, F.array(*base, *extra)).otherwise(F.array(*base))).alias("r")
    )
    dist_rows = distribution.select(_long("distribution", F.col("churn"), "count", F.col("count")).alias("r"))
    profile_rows = profile.select(
        F.explode(
            F.array(*[_long("profile", F.lit(c), s, F.col(f"{s}_{c}")) for c in S.NUMERIC
                      for s in ("avg", "min", "max", "stddev")])
        ).alias("r")
    )
    corr_rows = correlation.select(_long("correlation", F.col("feature"), "correlation", F.col("correlation")).alias("r"))
    return summary_rows.unionByName(dist_rows).unionByName(profile_rows).unionByName(corr_rows).select("r.*")


def eda_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily EDA job: clean the accounts once, compute the four reports in one pass, publish
    each as a headered CSV folder (replacing the previous run's), and return them in long form
    as read back from the published folders."""
    out = dataset_dir(spark, data_dir, "eda_report")
    reports = eda_reports(read_accounts(spark, data_dir))
    for name, df in reports.items():
        write_csv(df, posixpath.join(out, name), mode="overwrite")
    profile_schema = reports["profile"].schema
    published = {
        "summary": read_csv(spark, posixpath.join(out, "summary"), _SUMMARY_SCHEMA, multi_line=True, null=NULL_MARK),
        "distribution": read_csv(spark, posixpath.join(out, "distribution"), _DISTRIBUTION_SCHEMA, null=NULL_MARK),
        "profile": read_csv(spark, posixpath.join(out, "profile"), profile_schema, null=NULL_MARK),
        "correlation": read_csv(spark, posixpath.join(out, "correlation"), _CORRELATION_SCHEMA, null=NULL_MARK),
    }
    return eda_long_form(**published)


_TEXT_SUBJECTS = [c for c in S.TEXT_COLUMNS if c not in S.PLANS + ["churn"]]
_BACKFILL_SCHEMA = "report string, subject string, statistic string, value double, run_date date"


def eda_rows(stats: DataFrame, by: str) -> DataFrame:
    """The four EDA reports in long form for each group of `by`, from the statistics of its columns."""
    name = F.col("column_name")
    summary = [_long("summary", name, s, F.col(s)) for s in ("count", "mean", "stddev")]
    ends = [_long("summary", name, s, F.col(f"{s}_num")) for s in ("min", "max")]
    profile = [_long("profile", name, s, F.col(c)) for s, c in (("avg", "mean"), ("min", "min_num"), ("max", "max_num"), ("stddev", "stddev"))]
    correlation = _long("correlation", name, "correlation", F.col("corr_zero"))
    ones = F.coalesce("total", F.lit(0.0))
    labels = [_long("distribution", F.lit(k), "count", n) for k, n in ((0, F.col("count") - ones), (1, ones))]
    rows = (
        F.when(name.isin(S.NUMERIC), F.array(*summary, *ends, *profile, correlation))
        .when(name.isin(_TEXT_SUBJECTS), F.array(*summary))
        .when(name == "churn", F.array(*summary, *ends, *labels))
        .otherwise(F.array(*summary, *ends)))
    return stats.select(by, F.inline(rows)).where((F.col("report") != "distribution") | (F.col("value") > 0))


def eda_report_backfill(spark: SparkSession, data_dir: str, run_date: date | None = None) -> DataFrame:
    """The EDA reports of every run date whose run is missing or failed, each from all rows delivered up to it.

    With `run_date`, only that date is run, whatever the run log says. One pass over the accounts
    gives each day's moments; any number of run dates merges those. Each date is a partition of the
    report table, and a rerun replaces the partitions of its own dates only.
    """
    path = dataset_dir(spark, data_dir, "eda_report_by_date")
    if run_date:
        dates = spark.createDataFrame([(run_date,)], "run_date date")
    else:
        plan = runs.rerun_plan(read_job_runs(spark, data_dir))
        dates = plan.where(F.col("dag_name") == "eda_report_daily").select(F.col("logical_date").alias("run_date")).checkpoint()
    cleaned = prepare.cleaned_numbers(read_accounts(spark, data_dir), keep=["extract_date"])
    daily = moments.daily_moments(cleaned, DESCRIBE_COLUMNS, "churn", "extract_date")
    write_partitions(eda_rows(moments.stats_up_to(daily, dates, DESCRIBE_COLUMNS), "run_date"), path, "run_date")
    if not path_exists(spark, path):  # no date to run, now or before
        return spark.createDataFrame([], _BACKFILL_SCHEMA).select("run_date", "report", "subject", "statistic", "value")
    back = spark.read.schema(_BACKFILL_SCHEMA).parquet(path).join(dates, "run_date", "left_semi")
    return back.select("run_date", "report", "subject", "statistic", "value")


def feed_eda_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EDA reports of the delivered rows, for each header layout; files of the older one have no customer ids.

    One pass over the lines profiles both layouts. Each layout's four reports are published as
    headered CSV folders, which a rerun replaces.
    """
    checkpoint_root(spark)
    out = dataset_dir(spark, data_dir, "feed_eda_report")
    typed = feed.typed_rows(feed.parse_feed(read_feed_lines(spark, data_dir)), "layout")
    cleaned = prepare.cleaned_numbers(typed, keep=["layout"])
    types = {f.name: f.dataType.simpleString() for f in cleaned.schema.fields}
    delivered = (F.col("layout") == len(S.RAW_NAMES)) | (F.col("column_name") != "customer_id")
    stats = profiling.column_stats(cleaned, DESCRIBE_COLUMNS, "churn", by=["layout"]).where(delivered).checkpoint()
    extremes = profiling.text_extremes(cleaned, _TEXT_SUBJECTS, by=["layout"]).checkpoint()
    for (layout,) in stats.select("layout").distinct().collect():  # two at most
        own, ends = (table.where(F.col("layout") == layout).drop("layout") for table in (stats, extremes))
        for name, report in shaped_reports(own, ends, _TEXT_SUBJECTS, types).items():
            write_csv(report, posixpath.join(out, f"layout={layout}", name), mode="overwrite")
    return eda_rows(stats, "layout")


# --- KPI ------------------------------------------------------------------------------

_SEGMENT_KEYS = ["intl_plan", "vmail_plan", "state", "area_code"]


def _gid_for(kept: list[str], cols: list[str]) -> int:
    """Spark's grouping_id of a grouping set: one bit per column left out, first column highest."""
    width = len(cols)
    return ((1 << width) - 1) & ~sum(1 << (width - 1 - cols.index(k)) for k in kept)


_KPI_COLS = _SEGMENT_KEYS + ["churn"]


def kpi_breakdowns(accounts: DataFrame) -> DataFrame:
    """Every KPI breakdown in one grouping-sets aggregation (one scan, one shuffle).

    GROUPING SETS over (key, churn) for each segment key and (churn) for the metric means,
    whose counts also make up the headline; `_gid` tells the sets apart.
    """
    churned = F.col("churn") == F.lit(S.CHURN_YES)
    sets = [[k, "churn"] for k in _SEGMENT_KEYS] + [["churn"]]
    return accounts.groupingSets(sets, *_KPI_COLS).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(churned).alias("_c"),
        *[F.avg(c).alias(f"avg_{c}") for c in S.KEY_METRICS],
    )


def kpi_long_form(grouped: DataFrame) -> DataFrame:
    """The breakdowns as (report, segment, churn, value) rows.

    The headline sums the counts by label, so an empty table still has one: no customers and
    no rate.
    """
    def row(report, segment, churn, value):
        return F.struct(
            F.lit(report).alias("report"), segment.cast("string").alias("segment"),
            churn.cast("string").alias("churn"), value.cast("double").alias("value"),
        )

    rate = F.try_divide(F.col("_c").cast("double"), F.col("_n").cast("double"))
    kpi = [
        row("kpi", F.lit("total_customers"), F.lit(None), F.col("_n")),
        row("kpi", F.lit("churned_customers"), F.lit(None), F.col("_c")),
        row("kpi", F.lit("churn_rate"), F.lit(None), rate),
        row("kpi", F.lit("churn_pct"), F.lit(None), F.round(rate * F.lit(100.0), 2)),
    ]
    means = [row("means", F.lit(f"avg_{c}"), F.col("churn"), F.col(f"avg_{c}")) for c in S.KEY_METRICS]
    by_label = F.col("_gid") == F.lit(_gid_for(["churn"], _KPI_COLS))
    rows = F.when(by_label, F.array(*means))
    for k in _SEGMENT_KEYS:
        rows = rows.when(F.col("_gid") == F.lit(_gid_for([k, "churn"], _KPI_COLS)),
                         F.array(row(k, F.col(k), F.col("churn"), F.col("_n"))))
    headline = grouped.where(by_label).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_n", "_c")))
    reports = headline.select(F.explode(F.array(*kpi)).alias("r")).unionByName(grouped.select(F.explode(rows).alias("r")))
    return reports.select("r.*")


def top_from_breakdowns(grouped: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The k largest (key, churn) segments of the breakdowns, ranked as `top_segments` ranks."""
    counts = grouped.where(F.col("_gid") == F.lit(_gid_for([key, "churn"], _KPI_COLS))).select(
        key, "churn", F.col("_n").alias("count")
    )
    order = [F.col("count").desc(), F.col(key).asc_nulls_first(), F.col("churn").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    # The window below spans at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI job: one grouping-sets pass over the accounts, published as CSV reports.

    Besides the long-form report it publishes the schema the read produced and the 20
    largest state and area-code segments, all derived from the same checkpointed
    breakdowns without reading the accounts again. Returns the long-form report.
    """
    out = dataset_dir(spark, data_dir, "kpi_report")
    accounts = read_accounts(spark, data_dir)
    grouped = kpi_breakdowns(accounts).checkpoint(eager=True)
    reports = {
        "kpis": kpi_long_form(grouped),
        "schema": schema_report(accounts),
        "top_states": top_from_breakdowns(grouped, "state", 20),
        "top_area_codes": top_from_breakdowns(grouped, "area_code", 20),
    }
    for name, df in reports.items():
        write_csv(df, posixpath.join(out, name), mode="overwrite")
    return reports["kpis"]


# --- model ----------------------------------------------------------------------------

def model_reports(accounts: DataFrame) -> dict[str, DataFrame]:
    """The model job's exploratory reports, with the label encoded before correlating.

    Both bucket breakdowns come from one grouping-sets pass; the correlations from one
    long-form aggregation.
    """
    table = accounts.select(
        *S.fields_of(accounts.columns), E.total(S.MINS).alias("total_mins"), E.total(S.CHARGES).alias("total_charge")
    )
    buckets = ["usage_category", "custserv_category"]
    bucketed = table.select(
        E.usage_category("total_mins").alias("usage_category"),
        E.custserv_category("custserv_calls").alias("custserv_category"),
        "churn",
    )
    grouped = bucketed.groupingSets([[b, "churn"] for b in buckets], *buckets, "churn").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("count")
    )
    cols = buckets + ["churn"]
    labelled = prepare.encode_label(table)
    return {
        "churn_by_usage_category": grouped.where(F.col("_gid") == F.lit(_gid_for(["usage_category", "churn"], cols)))
        .select("usage_category", "churn", "count"),
        "churn_by_custserv_category": grouped.where(
            F.col("_gid") == F.lit(_gid_for(["custserv_category", "churn"], cols))
        ).select("custserv_category", "churn", "count"),
        "corr_pairwise": profiling.label_correlations(labelled, S.CORR_FEATURES, nulls="skip"),
    }


def model_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model job: publish the exploratory reports, fit on the keyed training side, score the
    held-out side and report the exact AUC of its margins.

    Returns one row: training and held-out model rows and the AUC.
    """
    out = dataset_dir(spark, data_dir, "model_report")
    for name, df in model_reports(read_accounts(spark, data_dir)).items():
        write_csv(df, posixpath.join(out, name), mode="overwrite")
    with FittedChurnModel(spark, data_dir) as fitted:
        auc = M.roc_auc(fitted.scored_test(), "margin", "churn", num_bins=0)
        counts = fitted.rows.agg(
            F.count_if(F.col("is_train")).alias("train_rows"),
            F.count_if(~F.col("is_train")).alias("test_rows"),
        )
        result = counts.withColumn("auc", F.lit(auc).cast("double")).checkpoint(eager=True)
    write_csv(result, posixpath.join(out, "evaluation"), mode="overwrite")
    return result


# --- daily snapshots ------------------------------------------------------------------

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("total_customers", T.LongType()), T.StructField("churned_customers", T.LongType()),
     T.StructField("churn_rate", T.DoubleType()), T.StructField("run_date", T.DateType())]
)


def publish_snapshot(spark: SparkSession, accounts: DataFrame, path: str, run_date) -> None:
    """Publish the KPIs of one run date as that date's partition; a retry replaces only it."""
    write_partitions(timeline.snapshot_as_of(accounts, run_date), path, "run_date")


def daily_report_snapshot(spark: SparkSession, data_dir: str, run_date: date | None = None) -> DataFrame:
    """The churn KPIs per run date over all rows delivered up to it, one partition per date.

    All dates are computed together from daily totals (one pass). Only new dates and those
    that late rows changed are written, with dynamic partition overwrite, so a rerun leaves
    the other partitions alone. With `run_date`, only that date is published and returned.
    """
    path = dataset_dir(spark, data_dir, "daily_kpi_snapshots")
    snapshots = timeline.cumulative_kpis(read_accounts(spark, data_dir))
    if run_date:
        snapshots = snapshots.where(F.col("run_date") == F.lit(run_date))
    snapshots = changed = snapshots.checkpoint()
    if path_exists(spark, path):
        published = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
        changed = snapshots.join(published, snapshots.columns, "left_anti").checkpoint()
    write_partitions(changed, path, "run_date")
    # Dates that only an earlier run had keep their partition but are not part of this run.
    back = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).join(snapshots.select("run_date"), "run_date", "left_semi")
    return back.select("run_date", "total_customers", "churned_customers", "churn_rate")


DAILY_REPORT_SNAPSHOT_SQL = """
WITH d AS (
  SELECT extract_date, count(*) AS n, count(*) FILTER (WHERE churn = 'True.') AS c
  FROM subscriber_accounts GROUP BY extract_date
)
SELECT extract_date AS run_date,
  CAST(sum(n) OVER w AS BIGINT) AS total_customers,
  CAST(sum(c) OVER w AS BIGINT) AS churned_customers,
  (sum(c) OVER w)::DOUBLE / sum(n) OVER w AS churn_rate
FROM d WINDOW w AS (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --- CSV round trip -------------------------------------------------------------------

def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the class distribution as headered CSV parts and read it back with its types.

    The write uses overwrite mode, so a second run succeeds; the read takes only `*.csv`
    parts, so header-only parts and other files in the folder add nothing.
    """
    path = dataset_dir(spark, data_dir, "class_distribution_csv")
    labelled = prepare.encode_label(read_accounts(spark, data_dir))
    report = labelled.groupBy("churn").agg(F.count(F.lit(1)).alias("count"))
    write_csv(report, path, mode="overwrite")
    return read_csv(spark, path, _DISTRIBUTION_SCHEMA, null=NULL_MARK)


# --- reference SQL (DuckDB) -----------------------------------------------------------

def _eda_sql() -> str:
    from retention.plans import accounts, profiles

    text = [c for c in S.TEXT_COLUMNS if c not in S.PLANS + ["churn"]]
    text_list = ", ".join(f"'{c}'" for c in text)
    numeric_list = ", ".join(f"'{c}'" for c in S.NUMERIC)
    parts = [f"SELECT 'summary' AS report, column_name AS subject, 'count' AS statistic, CAST(count AS DOUBLE) AS value FROM s"]
    parts += [f"SELECT 'summary', column_name, '{st}', {st} FROM s" for st in ("mean", "stddev")]
    parts += [f"SELECT 'summary', column_name, '{st}', {col} FROM s WHERE column_name NOT IN ({text_list})"
              for st, col in (("min", "min_num"), ("max", "max_num"))]
    parts.append("SELECT 'distribution', CAST(churn AS VARCHAR), 'count', CAST(count AS DOUBLE) FROM dist")
    parts += [f"SELECT 'profile', column_name, '{st}', {col} FROM s WHERE column_name IN ({numeric_list})"
              for st, col in (("avg", "mean"), ("min", "min_num"), ("max", "max_num"), ("stddev", "stddev"))]
    parts.append("SELECT 'correlation', feature, 'correlation', correlation FROM corr")
    return (
        f"WITH s AS ({profiles.DESCRIBE_SUMMARY_SQL}),\n"
        f"dist AS ({accounts.CLASS_DISTRIBUTION_SQL}),\n"
        f"corr AS ({profiles.CORR_ZERO_FILLED_SQL})\n"
        + "\nUNION ALL ".join(parts)
    )


def _kpi_sql() -> str:
    rate = "(count(*) FILTER (WHERE churn = 'True.'))::DOUBLE / count(*)"
    parts = [
        "SELECT 'kpi' AS report, 'total_customers' AS segment, CAST(NULL AS VARCHAR) AS churn, "
        "CAST(count(*) AS DOUBLE) AS value FROM subscriber_accounts",
        "SELECT 'kpi', 'churned_customers', NULL, CAST(count(*) FILTER (WHERE churn = 'True.') AS DOUBLE) "
        "FROM subscriber_accounts",
        f"SELECT 'kpi', 'churn_rate', NULL, CASE WHEN count(*) = 0 THEN NULL ELSE {rate} END FROM subscriber_accounts",
        f"SELECT 'kpi', 'churn_pct', NULL, round(CASE WHEN count(*) = 0 THEN NULL ELSE {rate} END * 100, 2) "
        "FROM subscriber_accounts",
    ]
    parts += [f"SELECT '{k}', {k}, churn, CAST(count(*) AS DOUBLE) FROM subscriber_accounts GROUP BY {k}, churn"
              for k in _SEGMENT_KEYS]
    parts += [f"SELECT 'means', 'avg_{c}', churn, avg({c}) FROM subscriber_accounts GROUP BY churn"
              for c in S.KEY_METRICS]
    return "\nUNION ALL ".join(parts)


EDA_REPORT_JOB_SQL = _eda_sql()
KPI_REPORT_JOB_SQL = _kpi_sql()
REPORT_CSV_ROUNDTRIP_SQL = """
SELECT CAST(CASE WHEN churn = 'True.' THEN 1 ELSE 0 END AS INTEGER) AS churn, CAST(count(*) AS BIGINT) AS count
FROM subscriber_accounts GROUP BY 1
"""
