"""Model queries: features, keyed split, fitted coefficients, held-out scores and ROC AUC."""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E
from retention.operators import model as M
from retention.operators import history, prepare
from retention.operators.ranking import row_number_global
from retention.sources import feed
from retention.sources.tables import checkpoint_root, dataset_dir, read_accounts, read_feed_lines
from retention.sources.versioned import load_model, replace_table, save_model


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_array(read_accounts(spark, data_dir))


ASSEMBLE_FEATURES_SQL = """
SELECT customer_id, extract_date, loaded_at,
  [CAST(account_length AS DOUBLE), CAST(custserv_calls AS DOUBLE), day_mins, eve_mins, night_mins, intl_mins,
   ((day_charge + eve_charge) + night_charge) + intl_charge] AS features,
  CAST(CASE WHEN churn = 'True.' THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM subscriber_accounts
WHERE account_length IS NOT NULL AND custserv_calls IS NOT NULL AND day_mins IS NOT NULL
  AND eve_mins IS NOT NULL AND night_mins IS NOT NULL AND intl_mins IS NOT NULL
  AND day_charge IS NOT NULL AND eve_charge IS NOT NULL AND night_charge IS NOT NULL AND intl_charge IS NOT NULL
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_accounts(spark, data_dir).where(F.col("customer_id").isNotNull())
    return M.with_split(df).select(*S.ROW_ID, "is_train")


TRAIN_TEST_SPLIT_SQL = """
SELECT customer_id, extract_date, loaded_at,
  CAST(('0x' || substr(md5('42:' || customer_id), 1, 8))::BIGINT % 10000 < 7000 AS BOOLEAN) AS is_train
FROM subscriber_accounts WHERE customer_id IS NOT NULL
"""


class FittedChurnModel:
    """The model rows split by key, with the model fitted on the training side.

    The columns a fit and its scores need are persisted (memory, spilling to disk) while the
    fit makes its passes. Use it in a `with` block, which releases them, or call `release()`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, solver: str = "irls"):
        checkpoint_root(spark)
        rows = M.with_split(M.model_rows(read_accounts(spark, data_dir))).withColumns({c: E.flag(c, S.PLAN_YES) for c in S.PLANS})
        self.rows = rows.select(*S.ROW_ID, *S.MODEL_FEATURES, *S.PLANS, "churn", "is_train").persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.rows.where(F.col("is_train"))
        self.test = self.rows.where(~F.col("is_train"))
        try:
            if self.train.isEmpty():
                raise ValueError("no account row can train the model: each lacks an id or a feature, or is held out")
            self.model = M.fit(self.train, solver=solver)
        except Exception:
            self.release()
            raise

    def scored_test(self) -> DataFrame:
        return M.score(self.model, self.test)

    def release(self) -> None:
        self.rows.unpersist()

    def __enter__(self) -> FittedChurnModel:
        return self

    def __exit__(self, *_) -> None:
        self.release()


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted coefficients and the intercept, one row for each."""
    with FittedChurnModel(spark, data_dir) as fitted:
        return spark.createDataFrame(M.coefficients(fitted.model), "feature string, coefficient double")


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    with FittedChurnModel(spark, data_dir) as fitted:
        scored = fitted.scored_test().select(*S.ROW_ID, "churn", "margin", "probability", "prediction")
        return replace_table(scored, dataset_dir(spark, data_dir, "logreg_score"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    with FittedChurnModel(spark, data_dir) as fitted:
        return M.confusion(fitted.scored_test()).checkpoint()


def _scored_by_total_mins(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_accounts(spark, data_dir)
    return prepare.add_total(prepare.encode_label(df), "total_mins", S.MINS).where(
        F.col("total_mins").isNotNull()
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of total minutes as a churn score (every distinct score a threshold)."""
    return M.auc_report(_scored_by_total_mins(spark, data_dir), "total_mins", num_bins=0)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of total minutes over at most 1000 score thresholds, as the model job evaluates."""
    return M.auc_report(M.binned(_scored_by_total_mins(spark, data_dir), "total_mins", 1000), "total_mins")


ROC_AUC_SQL = """
WITH s AS (
  SELECT ((day_mins + eve_mins) + night_mins) + intl_mins AS score,
         CASE WHEN churn = 'True.' THEN 1 ELSE 0 END AS y
  FROM subscriber_accounts WHERE ((day_mins + eve_mins) + night_mins) + intl_mins IS NOT NULL
), g AS (
  SELECT score, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY score
), c AS (
  SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM g
)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
       ELSE sum(pos * (cum_neg - neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM c
"""


def tree_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with the plan flags added, save them, and score the held-out rows.

    Publishes the importance of each feature, and the area under the ROC curve of the trees and of the
    logistic regression on the same rows.
    """
    out = dataset_dir(spark, data_dir, "tree_model")
    features = [*S.MODEL_FEATURES, *S.PLANS]
    with FittedChurnModel(spark, data_dir) as fitted:
        trees = M.fit_trees(fitted.train, features)
        save_model(trees, spark, posixpath.join(out, "model"))
        scored = replace_table(M.score(trees, fitted.test).select(*S.ROW_ID, "churn", "probability"), posixpath.join(out, "scores"))
        areas = [("trees", M.roc_auc(scored, "probability")), ("logistic regression", M.roc_auc(fitted.scored_test(), "probability"))]
    importance = [*zip(features, map(float, trees.stages[-1].featureImportances.toArray()), strict=True)]
    replace_table(spark.createDataFrame(areas, "model string, auc double"), posixpath.join(out, "evaluation"))
    replace_table(spark.createDataFrame(importance, "feature string, importance double"), posixpath.join(out, "importance"))
    return scored


def score_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn model on the account table and save it; then read it back and score the delivered customers."""
    out = dataset_dir(spark, data_dir, "delivery_scores")
    with FittedChurnModel(spark, data_dir) as fitted:
        save_model(fitted.model, spark, posixpath.join(out, "model"))
    return score_deliveries(spark, data_dir)


def score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delivered customers that haven't left with the model saved last; the table of scores is replaced."""
    out = dataset_dir(spark, data_dir, "delivery_scores")
    delivered = M.model_table(feed.first_copies(feed.parse_feed(read_feed_lines(spark, data_dir))))
    # Kept typed: else the conditions below would each split every line again, before repeats are dropped.
    delivered = delivered.select("source_file", "line_no", "extract_date", "customer_id", *S.MODEL_FEATURES, "churn").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = delivered.where(F.col("churn") == 0).dropna(subset=S.MODEL_FEATURES)
        scored = M.score(load_model(spark, posixpath.join(out, "model")), usable)
        return replace_table(scored.select("source_file", "line_no", "extract_date", "customer_id", F.col("probability").alias("churn_probability")),
                             posixpath.join(out, "scores"))
    finally:
        delivered.unpersist()


def feed_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model features of each month's delivered rows have drifted from those of the account table."""
    checkpoint_root(spark)
    delivered = feed.first_copies(feed.parse_feed(read_feed_lines(spark, data_dir)))
    month = F.trunc("extract_date", "month").alias("month")
    found = history.drift(M.model_table(delivered).select(month, *S.MODEL_FEATURES),
                          M.model_table(read_accounts(spark, data_dir)).select(*S.MODEL_FEATURES), "month", S.MODEL_FEATURES)
    return found.withColumnRenamed("reference_null_share", "account_null_share")


def model_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, how well a model fitted on what was known before it ranks that month's customers.

    A training row was extracted and loaded before the month began. The loop runs once a month of the calendar.
    """
    rows = M.model_rows(read_accounts(spark, data_dir)).select("extract_date", "loaded_at", *S.MODEL_FEATURES, "churn")
    rows = rows.withColumn("month", F.trunc("extract_date", "month")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("churn").alias("c")).orderBy("month").collect()
        found = []
        for month, test_rows, churned in months:
            start = F.lit(month)
            train = rows.where((F.col("extract_date") < start) & (F.col("loaded_at") < E.day_start(start)))
            known, left = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("churn"), F.lit(0))).first()
            auc = None
            if 0 < left < known and 0 < churned < test_rows:
                auc = M.roc_auc(M.score(M.fit(train), rows.where(F.col("month") == start)), "margin")
            found.append((month, known, test_rows, churned, auc))
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "month date, train_rows long, test_rows long, test_churned long, auc double")


_BUCKETS = ["usage_category", "custserv_category"]
FEATURE_SETS = {
    "base": S.MODEL_FEATURES, "plans": [*S.MODEL_FEATURES, *S.PLANS], "buckets": [*S.MODEL_FEATURES, *_BUCKETS],
    "all": [*S.MODEL_FEATURES, *S.PLANS, *_BUCKETS]}


def model_selection_job(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated area under the ROC curve of each feature set, and the held-out area of the best one.

    Folds are ranges of the hash that also splits training from held-out rows, so a customer is in one fold only.
    """
    high = lambda bucket: F.when(bucket == "High", 1).otherwise(0)
    training = round(S.TRAIN_SHARE * 10_000)
    rows = M.model_rows(read_accounts(spark, data_dir)).withColumns({
        **{c: E.flag(c, S.PLAN_YES) for c in S.PLANS}, "usage_category": high(E.usage_category(E.total(S.MINS))),
        "custserv_category": high(E.custserv_category()), "fold": F.floor(E.split_bucket("customer_id") / (training // folds))})
    rows = rows.select(*FEATURE_SETS["all"], "churn", "fold").persist(StorageLevel.MEMORY_AND_DISK)

    try:
        fold = F.col("fold")
        margins = M.fit_folds(rows, FEATURE_SETS, folds)
        means = {}
        for name in FEATURE_SETS:
            areas = [M.roc_auc(rows.where(fold == k).select("churn", margins[name, k].alias("margin")), "margin")
                     for k in range(folds) if (name, k) in margins]
            areas = [x for x in areas if x is not None]
            means[name] = sum(areas) / len(areas) if areas else None
        best = max((name for name in means if means[name] is not None), key=means.get, default=None)
        held_out = None
        if best:
            model = M.fit(rows.where(fold < folds), FEATURE_SETS[best])
            held_out = M.roc_auc(M.score(model, rows.where(fold >= folds)), "margin")
    finally:
        rows.unpersist()
    return spark.createDataFrame([(name, mean, name == best, held_out if name == best else None) for name, mean in means.items()],
                                 "feature_set string, mean_auc double, chosen boolean, test_auc double")


def churn_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many churners each tenth of the held-out rows holds, riskiest first."""
    with FittedChurnModel(spark, data_dir) as fitted:
        return M.lift_by_part(fitted.scored_test()).checkpoint()


def model_coefficients_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model's coefficients per standard deviation of each feature."""
    train, _ = M.split(M.model_rows(read_accounts(spark, data_dir)).select("customer_id", *S.MODEL_FEATURES, "churn"))
    return spark.createDataFrame(M.fit_standardized(train), "feature string, coefficient double, mean double, stddev double")


def churn_scoring_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores of every current, not yet churned customer, ranked; the table is replaced each run."""
    # Rows travel whole when each customer's latest is sought, so they are cut to what the model needs first.
    used = dict.fromkeys([*S.ROW_ID, *(c for c in S.MODEL_FEATURES if c != "total_charge"), *S.CHARGES, "churn"])
    current = prepare.latest_per_key(read_accounts(spark, data_dir).select(*used))
    candidates = M.model_rows(current).where(F.col("churn") == F.lit(0))
    with FittedChurnModel(spark, data_dir) as fitted:
        model = fitted.model
    scored = M.score(model, candidates).select("customer_id", F.col("probability").alias("churn_probability"))
    ranked = row_number_global(
        scored, [F.col("churn_probability").desc(), F.col("customer_id").asc()], "risk_rank"
    )
    return replace_table(ranked.select("customer_id", "churn_probability", "risk_rank"),
                         dataset_dir(spark, data_dir, "churn_scores"))
