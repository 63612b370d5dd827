"""Saved models, lift, drift, selection and backtests of the churn model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention import schema as S
from retention.operators import history
from retention.operators import model as M
from retention.plans import modeling
from retention.sources.tables import dataset_dir, read_accounts
from retention.sources.versioned import read_current
from tests.compare import data_dir
from tests.test_model import _loss, _newton, _pair_auc

SF = data_dir("sf0.01")


def test_delivered_customers_are_scored_with_the_stored_model(spark):
    first = modeling.score_deliveries_job(spark, SF)
    again = modeling.score_deliveries(spark.newSession(), SF)  # fits nothing
    assert first.count() == again.count() == first.select("source_file", "line_no").distinct().count() > 0
    found = {tuple(row)[:2]: row["churn_probability"] for row in first.collect()}
    assert found == {tuple(row)[:2]: row["churn_probability"] for row in again.collect()}
    coefficients = {row["feature"]: row["coefficient"] for row in modeling.logreg_fit(spark, SF).collect()}
    delivered = M.model_table(modeling.feed.first_copies(modeling.feed.parse_feed(modeling.read_feed_lines(spark, SF)))).where("churn = 0")
    for row in delivered.dropna(subset=S.MODEL_FEATURES).limit(50).collect():
        margin = coefficients["intercept"] + sum(coefficients[c] * row[c] for c in S.MODEL_FEATURES)
        assert found[row["source_file"], row["line_no"]] == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-6)


def test_delivered_lines_are_split_in_few_places_of_the_plan(spark, monkeypatch):
    modeling.score_deliveries_job(spark, SF)
    plans = []
    write = modeling.replace_table
    monkeypatch.setattr(modeling, "replace_table", lambda df, path: plans.append(df._jdf.queryExecution().toString()) or write(df, path))
    modeling.score_deliveries(spark, SF)
    optimized = plans[0].split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert 0 < optimized.count("regexp_replace(concat(") <= 6


def test_trees_rank_no_worse_than_the_logistic_model(spark):
    scored = modeling.tree_model_job(spark, SF).toPandas()
    logistic = modeling.logreg_score(spark, SF).toPandas()
    assert len(scored) == len(logistic)
    assert _pair_auc(scored.probability.to_numpy(), scored.churn.to_numpy()) > _pair_auc(logistic.margin.to_numpy(), logistic.churn.to_numpy()) - 0.01
    importance = read_current(spark, dataset_dir(spark, SF, "tree_model", "importance")).toPandas()
    assert sorted(importance.feature) == sorted([*S.MODEL_FEATURES, *S.PLANS]) and importance.importance.sum() == pytest.approx(1)


def test_trees_are_fitted_on_evenly_spread_rows(spark, monkeypatch):
    rows = spark.range(0, 5000, numPartitions=1).select(F.col("id").alias("x"), (F.col("id") % 2).cast("int").alias("churn"))
    dealt = []
    monkeypatch.setattr(M, "TREE_ROWS", 100)
    monkeypatch.setattr(M.Pipeline, "fit", lambda self, df: dealt.append(df))
    M.fit_trees(rows, ["x"])
    sizes = [row["count"] for row in dealt[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 110


def test_standardized_coefficients_reach_the_minimum_in_any_unit(spark):
    train, _ = M.split(M.model_rows(read_accounts(spark, SF)).select("customer_id", *S.MODEL_FEATURES, "churn"))
    train = train.withColumn("constant", F.lit(0.1)).persist()
    rows = train.toPandas()
    y = rows.churn.to_numpy(float)
    z = (rows[S.MODEL_FEATURES] - rows[S.MODEL_FEATURES].mean()) / rows[S.MODEL_FEATURES].std()
    least = _loss(z.to_numpy(float), y, _newton(z.to_numpy(float), y))
    for scale in (1.0, 1e6):
        found = M.fit_standardized(train.withColumn("day_mins", F.col("day_mins") * scale), [*S.MODEL_FEATURES, "constant"])
        assert [row[0] for row in found] == [*S.MODEL_FEATURES, "constant", "intercept"]
        assert found[-2][1:] == (0.0, pytest.approx(0.1), 0.0)
        assert _loss(z.to_numpy(float), y, np.array([row[1] for row in found if row[0] != "constant"])) - least < 1e-8
    train.unpersist()


@pytest.mark.parametrize("scores", [[0.5] * 23, [k / 7 for k in range(23)], [k // 6 for k in range(23)], [1.0, 2.0, 3.0], []])
def test_lift_cuts_are_exact_with_equal_scores(spark, scores):
    rows = [(float(score), k % 3 == 0) for k, score in enumerate(scores)]
    table = spark.createDataFrame(rows, "probability double, churn boolean").withColumn("churn", F.col("churn").cast("int"))
    ordered = sorted(rows, reverse=True)
    expected = {}
    for place, (_, churned) in enumerate(ordered, 1):
        size, hits = expected.get(-(-10 * place // len(rows)), (0, 0))
        expected[-(-10 * place // len(rows))] = size + 1, hits + churned
    found = M.lift_by_part(table).orderBy("decile").collect()
    assert {row["decile"]: (row["row_count"], row["churned"]) for row in found} == expected
    assert not found or found[-1]["captured_share"] == 1


def test_drift_is_the_largest_gap_between_shares(spark):
    pick = np.random.default_rng(2)
    own = [("a", float(x)) for x in pick.integers(0, 9, 40)] + [(None, 3.0), ("b", None)]
    other = [float(x) for x in pick.integers(3, 12, 70)] + [None] * 30
    found = history.drift(spark.createDataFrame(own, "g string, x double"), spark.createDataFrame([(x,) for x in other], "x double"), "g", ["x"])
    rows = {row["g"]: tuple(row)[2:] for row in found.collect()}
    held = [x for x in other if x is not None]
    gap = lambda values: max(abs(np.mean([v <= x for v in values]) - np.mean([v <= x for v in held])) for x in {*values, *held})
    assert rows == {"a": (40, 0.0, 0.3, pytest.approx(gap([x for g, x in own if g == "a"]))), None: (1, 0.0, 0.3, pytest.approx(gap([3.0]))), "b": (1, 1.0, 0.3, None)}


def test_selection_and_backtest_report_every_set_and_month(spark):
    sets = {row["feature_set"]: row for row in modeling.model_selection_job(spark, SF, folds=2).collect()}
    assert [*sets] == [*modeling.FEATURE_SETS]
    chosen = [name for name, row in sets.items() if row["chosen"]]
    assert chosen == [max(sets, key=lambda name: sets[name]["mean_auc"])] == [name for name, row in sets.items() if row["test_auc"]]
    months = modeling.model_backtest_job(spark, SF).orderBy("month").collect()
    assert months[0]["train_rows"] == 0 and months[0]["auc"] is None
    assert all(0.6 < row["auc"] < 0.85 and row["train_rows"] > before["train_rows"] for before, row in zip(months, months[1:]))


def test_models_of_all_folds_share_their_passes(spark):
    rows = M.model_rows(read_accounts(spark, SF)).withColumn("fold", F.crc32("customer_id") % 4).withColumn("constant", F.lit(2)).persist()
    sets = {"all": S.MODEL_FEATURES, "few": ["day_mins", "custserv_calls", "constant"]}
    spark.sparkContext.setJobGroup("folds", "models of all folds")
    margins = M.fit_folds(rows, sets, 3)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("folds")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [*margins] == [(name, k) for name in sets for k in range(3)] and len(jobs) < 40
    for name, features in sets.items():
        exact = M.score(M.fit(rows.where("fold in (0, 2)"), [c for c in features if c != "constant"]), rows)
        assert exact.agg(F.max(F.abs(F.col("margin") - margins[name, 1]))).first()[0] < 1e-3
    rows.unpersist()


def test_no_training_rows_is_an_error_that_says_so(spark, tmp_path):
    read_accounts(spark, SF).limit(0).write.parquet(f"{tmp_path}/subscriber_accounts.parquet")
    with pytest.raises(ValueError, match="train the model"):
        modeling.logreg_score(spark, str(tmp_path))
