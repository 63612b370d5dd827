"""The report jobs agree with the single queries, and their files behave on reruns."""

import datetime as dt
import os
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from retention import schema as S
from retention.plans import accounts, jobs, modeling, profiles
from retention.sources import feed
from retention.sources.csv_files import NULL_MARK, read_csv, write_csv
from retention.sources.tables import dataset_dir, read_accounts, read_feed_lines
from retention.sources.versioned import committed_versions, read_current, read_merged, replace_table, upsert_latest
from tests.compare import data_dir, same_rows

SF = data_dir("sf0.01")


def _long(df):
    return {(r[0], r[1], r[2]): r[3] for r in df.collect()}


def test_eda_job_matches_single_reports(spark):
    got = _long(jobs.eda_report_job(spark, SF))
    summary = profiles.describe_summary(spark, SF).collect()
    for r in summary:
        assert got[("summary", r.column_name, "count")] == r["count"]
        for stat in ("mean", "stddev"):
            a, b = got[("summary", r.column_name, stat)], r[stat]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))
        numeric = r.min_str is None and r.column_name not in ("customer_id", "state", "area_code", "phone")
        assert (("summary", r.column_name, "min") in got) == numeric
    for r in accounts.class_distribution(spark, SF).collect():
        assert got[("distribution", str(r.churn), "count")] == r["count"]
    for r in profiles.corr_zero_filled(spark, SF).collect():
        assert abs(got[("correlation", r.feature, "correlation")] - r.correlation) < 1e-12
    prof = profiles.numeric_profile(spark, SF).first().asDict()
    for c in S.NUMERIC:
        for stat in ("avg", "min", "max", "stddev"):
            assert abs(got[("profile", c, stat)] - prof[f"{stat}_{c}"]) <= 1e-9 * max(1.0, abs(prof[f"{stat}_{c}"]))


def test_kpi_job_matches_single_reports(spark):
    got = _long(jobs.kpi_report_job(spark, SF))
    k = accounts.churn_kpis(spark, SF).first()
    for name in ("total_customers", "churned_customers", "churn_rate", "churn_pct"):
        assert got[("kpi", name, None)] == k[name]
    for key, query in (("state", accounts.churn_by_state), ("area_code", accounts.churn_by_area_code),
                       ("intl_plan", accounts.churn_by_intl_plan), ("vmail_plan", accounts.churn_by_vmail_plan)):
        rows = query(spark, SF).collect()
        assert {(key, r[key], r.churn): r["count"] for r in rows} == {
            kk: v for kk, v in got.items() if kk[0] == key}
    for r in accounts.metric_means_by_churn(spark, SF).collect():
        for c in S.KEY_METRICS:
            a, b = got[("means", f"avg_{c}", r.churn)], r[f"avg_{c}"]
            assert (a is None and b is None) or abs(a - b) < 1e-9
    grouped = jobs.kpi_breakdowns(read_accounts(spark, SF))
    ok, why = same_rows(jobs.top_from_breakdowns(grouped, "state").collect(),
                        accounts.top_state_segments(spark, SF).collect())
    assert ok, why


def test_model_job(spark):
    r = jobs.model_report_job(spark, SF).first()
    scored = modeling.logreg_score(spark, SF)
    assert r.test_rows == scored.count()
    pdf = scored.select("margin", "churn").toPandas()
    pos, neg = pdf[pdf.churn == 1].margin.to_numpy(), pdf[pdf.churn == 0].margin.to_numpy()
    exact = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(r.auc - exact) < 1e-9
    total = read_accounts(spark, SF).where(F.col("customer_id").isNotNull())
    for c in S.MODEL_FEATURES[:-1] + S.CHARGES:
        total = total.where(F.col(c).isNotNull())
    assert r.train_rows + r.test_rows == total.count()


def test_csv_roundtrip_ignores_stray_and_header_only_parts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = posixpath.join(folder, "report")
    df = spark.createDataFrame([(0, 5), (1, 2)], "churn int, count bigint").repartition(2)
    write_csv(df, path)
    write_csv(df, path, mode="overwrite")  # a second run replaces the report
    with open(os.path.join(path, "part-99999-header-only.csv"), "w") as fh:
        fh.write("churn,count\n")
    with open(os.path.join(path, "notes.txt"), "w") as fh:
        fh.write("free text, not a report\n")
    back = read_csv(spark, path, df.schema)
    ok, why = same_rows(back.collect(), df.collect())
    assert ok, why


def test_published_texts_keep_their_spaces_and_nulls(spark):
    path = posixpath.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    texts = ["OH ", " OH", "", None, "OH", 'a "b", c', " ", "\t"]
    write_csv(spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string"), path)
    back = read_csv(spark, path, spark.createDataFrame([], "k int, text string").schema, null=NULL_MARK)
    assert [row["text"] for row in back.orderBy("k").collect()] == texts


def test_published_kpi_report_is_the_returned_one(spark):
    report = jobs.kpi_report_job(spark, SF)
    published = read_csv(spark, posixpath.join(dataset_dir(spark, SF, "kpi_report"), "kpis"), report.schema, null=NULL_MARK)
    ok, why = same_rows(published.collect(), report.collect())
    assert ok, why


def test_backfilled_dates_equal_the_report_up_to_them(spark):
    rows = jobs.eda_report_backfill(spark, SF).collect()
    dates = sorted({row["run_date"] for row in rows})
    assert len(dates) > 1
    for day in (dates[0], dates[-1]):
        until = read_accounts(spark, SF).where(F.col("extract_date") <= F.lit(day))
        ok, why = same_rows([tuple(row)[1:] for row in rows if row["run_date"] == day], jobs.eda_long_form(**jobs.eda_reports(until)).collect(), rel=1e-9)
        assert ok, why


def test_backfill_of_one_date_leaves_the_others(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = [dt.date(2025, 1, k) for k in (1, 2, 3)]
    # Made-up accounts: day charges without any spread, as an exact zero shows.
    accounts_ = [{f.name: {"int": k, "double": 0.1, "string": "True." if k % 2 else "x", "date": days[k % 3]}.get(f.dataType.simpleString()) for f in S.STORED_SCHEMA} for k in range(7)]
    table = spark.createDataFrame(accounts_, S.STORED_SCHEMA)
    table.write.parquet(f"{folder}/subscriber_accounts.parquet")
    for day in (days[1], dt.date(2024, 1, 1), days[1]):
        rows = jobs.eda_report_backfill(spark, folder, day).collect()
        until = table.where(F.col("extract_date") <= F.lit(day))
        ok, why = same_rows([tuple(row)[1:] for row in rows], jobs.eda_long_form(**jobs.eda_reports(until)).collect())
        assert ok and {row["run_date"] for row in rows} == {day}, why
    assert spark.read.parquet(dataset_dir(spark, folder, "eda_report_by_date")).select("run_date").distinct().count() == 2


def test_each_layout_gets_the_reports_of_its_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # These files have the older layout; a customer id is made up for a copy of them.
    lines = read_feed_lines(spark, SF).where("line_no < 300")
    first = F.when(F.col("line_no") == 1, "Customer ID,").otherwise(F.concat(F.lit("C"), F.col("line_no").cast("string"), F.lit(",")))
    newer = lines.withColumns({"file_name": F.concat(F.lit("newer/"), "file_name"), "line": F.concat(first, F.regexp_replace("line", "^\ufeff", ""))})
    lines.unionByName(newer.where("line_no < 200")).write.parquet(f"{folder}/account_feed_lines.parquet")
    rows = jobs.feed_eda_report_job(spark, folder).collect()
    typed = feed.typed_rows(feed.parse_feed(read_feed_lines(spark, folder)), "layout")
    for layout in (21, 22):
        own = [tuple(row)[1:] for row in rows if row["layout"] == layout]
        expected = jobs.eda_long_form(**jobs.eda_reports(typed.where(F.col("layout") == layout))).collect()
        ok, why = same_rows(own, [row for row in expected if layout == 22 or row["subject"] != "customer_id"])
        assert ok, why


def test_snapshot_rerun_replaces_only_its_date(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = posixpath.join(folder, "snapshots")
    rows = [("True.", dt.date(2025, 1, 1)), ("False.", dt.date(2025, 1, 1)), ("True.", dt.date(2025, 1, 2))]
    df = spark.createDataFrame(rows, "churn string, extract_date date")
    jobs.publish_snapshot(spark, df, path, dt.date(2025, 1, 1))
    jobs.publish_snapshot(spark, df, path, dt.date(2025, 1, 2))
    # A retry of day 2 over changed input replaces day 2 only.
    more = df.unionByName(spark.createDataFrame([("False.", dt.date(2025, 1, 2))], df.schema))
    jobs.publish_snapshot(spark, more, path, dt.date(2025, 1, 2))
    got = {r.run_date.day: (r.total_customers, r.churned_customers) for r in
           spark.read.schema(jobs.SNAPSHOT_SCHEMA).parquet(path).collect()}
    assert got == {1: (2, 1), 2: (4, 2)}


def test_upsert_versions_replay_and_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = posixpath.join(folder, "current")
    schema = "customer_id string, state string, extract_date date, loaded_at timestamp_ntz"
    b0 = spark.createDataFrame([("A", "v1", dt.date(2025, 3, 2), dt.datetime(2025, 3, 3))], schema)
    b1 = spark.createDataFrame([("A", "old-late", dt.date(2025, 3, 1), dt.datetime(2025, 3, 9)),
                                ("B", "b", dt.date(2025, 3, 1), dt.datetime(2025, 3, 2))], schema)
    for batch in (b0, b1, b1):  # the last one is loaded twice
        upsert_latest(batch, path, compact_every=2)
    assert [spark.read.parquet(f"{path}/changes={n}").count() for n in range(3)] == [1, 1, 0]
    assert committed_versions(spark, path) == [1]
    for table in (read_current(spark, path), read_merged(spark, path)):
        assert {r.customer_id: r.state for r in table.collect()} == {"A": "v1", "B": "b"}


def test_each_upsert_returns_the_latest_of_its_own_rows(spark, tmp_path):
    schema = "state string, customer_id string, extract_date date, loaded_at timestamp_ntz"
    early, late = dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 6)
    first = [("old", "a", dt.date(2025, 3, 1), late), ("new", "a", dt.date(2025, 3, 2), early), ("new", "a", dt.date(2025, 3, 2), early),
             ("no id", None, dt.date(2025, 3, 2), early), (None, "b", dt.date(2025, 3, 1), early)]
    second = [("older", "a", dt.date(2025, 2, 1), late), ("newer", "b", dt.date(2025, 3, 1), late), ("c", "c", dt.date(2025, 3, 1), early)]
    results = [upsert_latest(spark.createDataFrame(rows, schema), str(tmp_path / "current")) for rows in (first, second)]
    # All rows of the first upsert are new, so its result is what it wrote and takes no shuffle.
    assert "Exchange" not in results[0]._jdf.queryExecution().executedPlan().toString()
    assert [{r.customer_id: r.state for r in df.collect()} for df in results] == [{"a": "new", "b": None}, {"a": "older", "b": "newer", "c": "c"}]
    assert [df.columns for df in results] == [["state", "customer_id", "extract_date", "loaded_at"]] * 2
    assert {r.customer_id: r.state for r in read_merged(spark, str(tmp_path / "current")).collect()} == {"a": "new", "b": "newer", "c": "c"}
    assert upsert_latest(spark.createDataFrame([], schema), str(tmp_path / "none")).collect() == []


def test_withdrawn_rows_leave_the_result_but_not_the_table(spark, tmp_path):
    days = [dt.date(2025, 3, d) for d in (1, 2)]
    rows = [{c: None for c in S.STORED_COLUMNS} | {"customer_id": "a", "extract_date": d, "loaded_at": dt.datetime(2025, 3, 5)} for d in days]
    for left in (rows, rows[:1]):
        table = spark.createDataFrame([tuple(r.values()) for r in left], S.STORED_SCHEMA)
        table.write.mode("overwrite").parquet(f"{tmp_path}/subscriber_accounts.parquet")
        assert [r["extract_date"] for r in accounts.latest_account_per_customer(spark, str(tmp_path)).collect()] == [left[-1]["extract_date"]]
    kept = read_merged(spark, dataset_dir(spark, str(tmp_path), "current_accounts"))
    assert [r["extract_date"] for r in kept.collect()] == [days[1]]


def test_replacing_a_table_keeps_earlier_results_readable(spark):
    path = posixpath.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "scores")
    first = replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped midway"):
        replace_table(first.select(F.raise_error(F.lit("stopped midway")).cast("long").alias("id")), path)
    assert read_current(spark, path).count() == 3
    second = replace_table(first.where("id > 0"), path)
    assert (first.count(), second.count(), read_current(spark, path).count()) == (3, 2, 2)
