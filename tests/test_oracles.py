"""Every query that has reference SQL beside it returns the same rows as that SQL in DuckDB."""

import pytest

from retention.plans import accounts, feed, jobs, modeling, profiles, runs
from tests.compare import data_dir, duck_rows, same_rows

PAIRS = []
for module in (accounts, feed, jobs, modeling, profiles, runs):
    for attr in sorted(dir(module)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            fn = getattr(module, attr[: -len("_SQL")].lower(), None)
            if fn is not None:
                PAIRS.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_reference_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    df = query(spark, folder)
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols
    ok, why = same_rows(df.collect(), expected, rel=1e-9, abs_=1e-12)
    assert ok, why


@pytest.mark.parametrize("query,sql", [p for p in PAIRS if p.id in {
    "churn_by_state", "dedupe_exact_rows", "describe_summary",
    "corr_zero_filled", "top_state_segments", "state_churn_rank", "churn_trend_rolling"}])
def test_odd_tables_match_reference_sql(spark, query, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    df = query(spark, folder)
    cols, expected = duck_rows(sql, folder)
    ok, why = same_rows(df.collect(), expected, rel=1e-9, abs_=1e-12)
    assert ok, why


def test_odd_latest_account_allows_ties(spark):
    """Each customer gets exactly one stored row carrying its largest (extract_date, loaded_at)."""
    from pyspark.sql import functions as F

    from retention.plans import accounts as A
    from retention.sources.tables import read_accounts

    folder = data_dir("odd")
    got = A.latest_account_per_customer(spark, folder)
    src = read_accounts(spark, folder).where(F.col("customer_id").isNotNull())
    best = src.groupBy("customer_id").agg(F.max(F.struct("extract_date", "loaded_at")).alias("m"))
    assert got.count() == best.count() == got.select("customer_id").distinct().count()
    joined = got.join(best, "customer_id")
    assert joined.where(F.struct("extract_date", "loaded_at") != F.col("m")).count() == 0
    # Every returned row is a stored row (NULL-safe match on all columns).
    assert got.exceptAll(src).count() == 0
