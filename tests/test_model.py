"""The churn model against an independent NumPy Newton fit, and AUC against pair counting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention import schema as S
from retention.operators import model as M
from retention.plans.modeling import FittedChurnModel
from tests.compare import data_dir


@pytest.fixture(scope="module")
def fitted(spark):
    f = FittedChurnModel(spark, data_dir("sf0.01"))
    yield f
    f.release()


def _newton(X, y):
    mu, sd = X.mean(0), X.std(0)
    Z = np.column_stack([(X - mu) / sd, np.ones(len(X))])
    w = np.zeros(Z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-Z @ w))
        w += np.linalg.solve((Z * (p * (1 - p))[:, None]).T @ Z, Z.T @ (y - p))
    return np.append(w[:-1] / sd, w[-1] - np.sum(w[:-1] * mu / sd))


def _loss(X, y, b):
    m = X @ b[:-1] + b[-1]
    return np.mean(np.logaddexp(0, m) - y * m)


def test_fit_reaches_maximum_likelihood(fitted):
    pdf = fitted.train.select(*S.MODEL_FEATURES, "churn").toPandas()
    X, y = pdf[S.MODEL_FEATURES].to_numpy(float), pdf["churn"].to_numpy(float)
    exact = _newton(X, y)
    ours = np.array([v for _, v in M.coefficients(fitted.model)])
    assert _loss(X, y, ours) - _loss(X, y, exact) < 1e-5
    test = fitted.scored_test().select(*S.MODEL_FEATURES, "probability").toPandas()
    p_exact = 1 / (1 + np.exp(-(test[S.MODEL_FEATURES].to_numpy(float) @ exact[:-1] + exact[-1])))
    assert np.abs(test["probability"].to_numpy() - p_exact).max() < 1e-4


def _pair_auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels == 0]
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def test_auc_matches_pair_counting(fitted):
    scored = fitted.scored_test()
    pdf = scored.select("margin", "churn").toPandas()
    exact = _pair_auc(pdf["margin"].to_numpy(), pdf["churn"].to_numpy())
    assert abs(M.roc_auc(scored, "margin", num_bins=0) - exact) < 1e-9
    assert abs(M.roc_auc(scored, "margin", num_bins=1000) - exact) < 2e-3


def test_auc_with_ties(spark):
    # Made-up scores with heavy ties.
    rows = [(float(s), int(y)) for s, y in [(1, 0), (1, 1), (2, 0), (2, 1), (2, 1), (3, 0), (3, 1), (0, 0)]]
    df = spark.createDataFrame(rows, "s double, churn int")
    arr = np.array(rows)
    assert abs(M.roc_auc(df, "s") - _pair_auc(arr[:, 0], arr[:, 1])) < 1e-12
    assert M.roc_auc(df.where("churn = 1"), "s") is None


def test_split_is_stable_and_complete(spark):
    from retention.sources.tables import read_accounts
    df = read_accounts(spark, data_dir("sf0.01")).where(F.col("customer_id").isNotNull())
    a = M.with_split(df.repartition(3)).groupBy("is_train").count().collect()
    b = M.with_split(df.repartition(11, "state")).groupBy("is_train").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per_customer = M.with_split(df).groupBy("customer_id").agg(F.countDistinct("is_train").alias("k"))
    assert per_customer.where("k > 1").count() == 0
    share = dict(map(tuple, a))[True] / df.count()
    assert 0.65 < share < 0.75


def test_scoring_latest_ranks_current_customers(spark):
    from retention.plans import modeling
    from tests.compare import duck_rows

    folder = data_dir("sf0.01")
    got = modeling.churn_scoring_latest(spark, folder).toPandas()
    _, current = duck_rows("""
        SELECT customer_id FROM subscriber_accounts WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, loaded_at DESC) = 1
          AND churn IS DISTINCT FROM 'True.'
          AND account_length IS NOT NULL AND custserv_calls IS NOT NULL AND day_mins IS NOT NULL
          AND eve_mins IS NOT NULL AND night_mins IS NOT NULL AND intl_mins IS NOT NULL
          AND day_charge IS NOT NULL AND eve_charge IS NOT NULL AND night_charge IS NOT NULL
          AND intl_charge IS NOT NULL""", folder)
    assert sorted(got.customer_id) == sorted(c for (c,) in current)
    ordered = got.sort_values(["churn_probability", "customer_id"], ascending=[False, True])
    assert list(ordered.risk_rank) == list(range(1, len(got) + 1))


def test_confusion_matches_scores(spark):
    from retention.plans import modeling

    folder = data_dir("sf0.01")
    scores = modeling.logreg_score(spark, folder).toPandas()
    got = {(r.actual, r.predicted): r["count"] for r in modeling.confusion_matrix(spark, folder).collect()}
    expected = scores.groupby(["churn", "prediction"]).size().to_dict()
    assert got == {(int(a), int(p)): int(n) for (a, p), n in expected.items()}
    assert ((scores.probability > 0.5).astype(int) == scores.prediction).all()
    assert np.allclose(1 / (1 + np.exp(-scores.margin)), scores.probability)


def test_solvers_agree(spark, fitted):
    irls, lbfgs = (dict(M.coefficients(m)) for m in (fitted.model, M.fit(fitted.train, solver="lbfgs")))
    assert list(irls) == [*S.MODEL_FEATURES, "intercept"]
    scores = [M.score(m, fitted.test).select(*S.ROW_ID, F.round("probability", 4).alias("p"), "prediction")
              for m in (fitted.model, M.fit(fitted.train, solver="lbfgs"))]
    a, b = (s.agg(F.avg("p"), F.sum("prediction")).first() for s in scores)
    assert a[0] == pytest.approx(b[0], abs=1e-3) and a[1] == b[1]
    assert irls["custserv_calls"] == pytest.approx(lbfgs["custserv_calls"], abs=1e-3)


def test_coefficients_query(spark, fitted):
    from retention.plans import modeling

    got = {r.feature: r.coefficient for r in modeling.logreg_fit(spark, data_dir("sf0.01")).collect()}
    assert got == pytest.approx(dict(M.coefficients(fitted.model)), rel=1e-3, abs=1e-6)
