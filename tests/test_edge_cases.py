"""Hand-computed answers on small made-up account rows: bounds, NULLs, near-miss tokens,
empty and constant input."""

import math

import pytest
from pyspark.sql import functions as F

from retention import schema as S
from retention.operators import prepare, profiling, segments, timeline

# id, intl_plan, churn, day, eve, night, intl minutes, custserv_calls
EDGE = [
    ("1", "yes", "True.", 200.0, 200.0, 90.0, 10.0, 4),
    ("2", "no", "False.", 200.0, 200.0, 90.0, 10.5, 3),
    ("3", "Yes", "True", 0.0, 0.0, 0.0, 0.0, 0),
    ("4", None, None, None, 300.0, 300.0, 10.0, None),
    ("5", " yes", "True.", 350.0, 360.0, 390.0, 20.0, 9),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for cid, plan, churn, d, e, n, i, calls in EDGE:
        rec = {c: None for c in S.STORED_COLUMNS}
        rec.update(customer_id=cid, intl_plan=plan, vmail_plan="no", churn=churn, day_mins=d,
                   eve_mins=e, night_mins=n, intl_mins=i, custserv_calls=calls,
                   day_charge=1.0, eve_charge=1.0, night_charge=1.0, intl_charge=1.0)
        rows.append(tuple(rec[c] for c in S.STORED_COLUMNS))
    return spark.createDataFrame(rows, S.STORED_SCHEMA)


def test_flags_totals_buckets(edge):
    out = {r.customer_id: r for r in prepare.clean_accounts(edge).collect()}
    assert [out[k].intl_plan for k in "12345"] == [1, 0, 0, 0, 0]
    assert [out[k].churn for k in "12345"] == [1, 0, 0, 0, 1]
    assert [out[k].total_mins for k in "12345"] == [500.0, 500.5, 0.0, None, 1120.0]
    assert [out[k].usage_category for k in "12345"] == ["Low", "High", "Low", "Low", "High"]
    assert [out[k].custserv_category for k in "12345"] == ["High", "Low", "Low", "Low", "High"]


def test_kpis(edge):
    k = segments.churn_kpis(edge).first()
    assert (k.total_customers, k.churned_customers, k.churn_rate, k.churn_pct) == (5, 2, 0.4, 40.0)


def test_correlation_null_modes(edge):
    cleaned = prepare.cleaned_numbers(edge)
    zero = {r.feature: r.correlation for r in profiling.label_correlations(cleaned, ["day_mins"], nulls="zero").collect()}
    skip = {r.feature: r.correlation for r in profiling.label_correlations(cleaned, ["day_mins"], nulls="skip").collect()}
    assert math.isclose(zero["day_mins"], 0.760726, abs_tol=1e-6)
    assert math.isclose(skip["day_mins"], 0.703526, abs_tol=1e-6)


def test_empty_and_constant(spark, edge):
    empty = edge.where(F.lit(False))
    k = segments.churn_kpis(empty).first()
    assert (k.total_customers, k.churned_customers, k.churn_rate, k.churn_pct) == (0, 0, None, None)
    r = profiling.label_correlations(prepare.cleaned_numbers(empty), ["day_mins"]).first()
    assert r.correlation is None
    one = prepare.cleaned_numbers(edge.where("customer_id = '1'"))
    assert profiling.label_correlations(one, ["day_mins"]).first().correlation is None
    constant = prepare.cleaned_numbers(edge).withColumn("day_mins", F.lit(7.0))
    assert profiling.label_correlations(constant, ["day_mins"]).first().correlation is None


def test_describe_text_numbers(spark):
    df = spark.createDataFrame([("415",), (" 408 ",), ("41 5",), ("",), ("415.0",), (None,)], "area_code string")
    r = profiling.describe_table(df).first()
    assert r["count"] == 5 and r.min_str == "" and r.max_str == "415.0"
    assert math.isclose(r.mean, (415 + 408 + 415) / 3)
    assert r.min_num is None


def test_latest_per_key_ignores_late_old_rows(spark):
    import datetime as dt
    rows = [
        ("A", "new", dt.date(2025, 3, 2), dt.datetime(2025, 3, 3, 1)),
        ("A", "old-late", dt.date(2025, 3, 1), dt.datetime(2025, 3, 20, 1)),
        ("A", "new-reload", dt.date(2025, 3, 2), dt.datetime(2025, 3, 4, 1)),
        (None, "junk", dt.date(2025, 3, 2), dt.datetime(2025, 3, 4, 1)),
    ]
    df = spark.createDataFrame(rows, "customer_id string, state string, extract_date date, loaded_at timestamp_ntz")
    out = prepare.latest_per_key(df).collect()
    assert [(r.customer_id, r.state) for r in out] == [("A", "new-reload")]


def test_latest_per_key_is_shuffled_once_for_what_follows_by_key(spark):
    rows = spark.range(100).selectExpr("cast(id % 7 as string) customer_id", "id state", "id extract_date", "id loaded_at")
    again = prepare.latest_per_key(prepare.latest_per_key(rows))
    assert again._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.customer_id, r.state) for r in again.collect()) == [(str(k % 7), k) for k in sorted(range(93, 100), key=lambda k: k % 7)]


def test_rolling_fills_gaps(spark):
    import datetime as dt
    rows = [("True.", dt.date(2025, 1, 1)), ("False.", dt.date(2025, 1, 1)), ("True.", dt.date(2025, 1, 10))]
    df = spark.createDataFrame(rows, "churn string, extract_date date")
    out = {r.day.day: r for r in timeline.rolling_churn(df).collect()}
    assert len(out) == 10
    assert (out[1].customers_7d, out[1].churned_7d, out[1].churn_rate_7d) == (2, 1, 0.5)
    assert (out[7].customers_7d, out[8].customers_7d, out[8].churn_rate_7d) == (2, 0, None)
    assert (out[10].customers_7d, out[10].churn_rate_7d) == (1, 1.0)
