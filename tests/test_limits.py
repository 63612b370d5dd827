"""Long fields, odd line ends and time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E
from retention.operators import model, prepare
from retention.plans import jobs
from retention.sources import versioned
from retention.sources.feed import split_fields


def test_fields_of_any_length_and_number(spark):
    long, many = "x" * 200_000, 1_100_000
    lines = spark.createDataFrame([(f'a,{long},"{long},q",b',), ("," * (many - 1),)], "line string")
    sizes = lines.select(F.size(split_fields(F.col("line"))), F.length(split_fields(F.col("line"))[1])).collect()
    assert sorted(map(tuple, sizes)) == [(4, 200_000), (many, 0)]


def test_numbers_end_where_the_cell_ends(spark):
    cells = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "cell string")
    assert [tuple(r) for r in cells.select(E.strict_int("cell"), E.strict_double("cell")).collect()] == [(12, 12.0), (None, None), (None, None)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_local_times_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        time = dt.datetime(2025, 3, 9, 2, 30)  # skipped by clocks in New York
        row = spark.createDataFrame([(dt.date(2025, 3, 8), time)], "day date, at timestamp_ntz").select(
            E.hours_between(E.day_start("day"), F.col("at")), E.instant_to_clock(E.clock_to_instant(F.col("at"))),
            E.instant_to_clock(F.window(E.clock_to_instant(F.col("at")), "1 hour")["start"])).first()
        assert tuple(row) == (26.5, time, time.replace(minute=0))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scores_fall_into_a_bounded_number_of_bins(spark):
    scored = spark.range(5000).select((F.col("id") * 1.5).alias("score"), (F.col("id") % 7 > F.lit(3)).cast("int").alias("churn"))
    extreme = scored.limit(0).union(scored.sparkSession.createDataFrame([(1e7, 1)], scored.schema))
    ties = spark.range(4000).select(F.lit(7.0).alias("score"), F.lit(1).alias("churn"))
    rare = spark.range(20).select((7.0 + F.col("id") / 100).alias("score"), F.lit(0).alias("churn"))
    for table in (scored, scored.union(extreme), scored.union(ties), ties.union(rare), ties.union(rare).union(extreme)):
        few = model.binned(table, "score", 1000)
        assert few.select("score").distinct().count() <= 1000
        assert model.roc_auc(few, "score") == pytest.approx(model.roc_auc(table, "score"), abs=2e-3)


def test_one_delivery_is_no_label_change(spark):
    at = dt.datetime(2025, 1, 2)
    rows = [("a", "True.", at), ("a", "False.", at), ("b", "True.", at), ("b", "False.", at + dt.timedelta(1))]
    table = spark.createDataFrame([(c, x, dt.date(2025, 1, 1), t) for c, x, t in rows], "customer_id string, churn string, extract_date date, loaded_at timestamp_ntz")
    assert [r["customer_id"] for r in prepare.label_changes(table).collect()] == ["b"]


def test_reports_without_rows_or_customer_ids(spark):
    account = {f.name: {"string": "True.", "int": 3, "double": 1.5}.get(f.dataType.simpleString()) for f in S.ACCOUNT_SCHEMA}
    table = spark.createDataFrame([account], S.ACCOUNT_SCHEMA)
    older = table.drop("customer_id")
    headline = [r for r in jobs.kpi_long_form(jobs.kpi_breakdowns(table.limit(0))).collect() if r["report"] == "kpi"]
    assert {r["segment"]: r["value"] for r in headline} == {
        "total_customers": 0, "churned_customers": 0, "churn_rate": None, "churn_pct": None}
    subjects = {r["column_name"] for r in jobs.eda_reports(older)["summary"].collect()}
    assert subjects == {*older.columns, "total_mins", "total_charge"}
    assert jobs.model_reports(older)["corr_pairwise"].count() == len(S.CORR_FEATURES)
    assert jobs.kpi_long_form(jobs.kpi_breakdowns(older)).where("report = 'kpi' AND value = 1").count() == 3


def test_batches_write_only_their_changes(spark, tmp_path):
    path = str(tmp_path)
    days = [("a", 1), ("b", 1)], [("a", 3)], [("a", 2), ("c", 1)], [("b", 4)], [("c", 5)]
    for batch, rows in enumerate(days):
        update = spark.createDataFrame([(c, dt.date(2025, 1, d), d) for c, d in rows], "customer_id string, extract_date date, loaded_at int")
        for _ in range(2):  # each batch is replayed once
            versioned.write_changes(update, path, batch, compact_every=2)
        assert spark.read.parquet(f"{path}/changes={batch}").count() == len(rows)
    assert versioned.committed_versions(spark, path) == [1, 3]
    assert {r["customer_id"]: r["loaded_at"] for r in versioned.read_merged(spark, path).collect()} == {"a": 3, "b": 4, "c": 5}


def test_split_assemble_and_cast(spark):
    rows = spark.range(200).select(F.col("id").cast("string").alias("customer_id"), F.lit("7").alias("calls"))
    train, test = model.split(rows)
    assert train.count() + test.count() == 200 and not train.join(test, "customer_id").count()
    assert sum(part.count() for part in model.split(rows, key=None)) == 200
    cast = prepare.cast_columns(rows, {"calls": "int", "customer_id": "double"})
    assert model.assemble(cast, ["calls", "customer_id"]).where("customer_id = 5").first()["features"].toArray().tolist() == [7, 5]
