"""Approximate queries stay within their stated error of the exact answers."""

import numpy as np
import pytest

from retention.plans import accounts
from tests.compare import data_dir, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.state: r.distinct_customers for r in accounts.approx_distinct_customers(spark, folder).collect()}
    _, exact = duck_rows("SELECT state, count(DISTINCT customer_id) FROM subscriber_accounts GROUP BY state", folder)
    assert set(got) == {s for s, _ in exact}
    for state, n in exact:
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


def test_usage_quantile_ranks(spark):
    folder = data_dir("sf0.01")
    got = {r.churn: r for r in accounts.approx_usage_quantiles(spark, folder).collect()}
    _, rows = duck_rows(
        "SELECT CASE WHEN churn = 'True.' THEN 1 ELSE 0 END, ((day_mins + eve_mins) + night_mins) + intl_mins "
        "FROM subscriber_accounts WHERE ((day_mins + eve_mins) + night_mins) + intl_mins IS NOT NULL", folder)
    for label in (0, 1):
        values = np.sort(np.array([v for y, v in rows if y == label]))
        n = len(values)
        assert got[label].n == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = got[label][name]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            # any rank the value holds among equal values may count
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (label, q, v)
