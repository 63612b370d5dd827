"""Churn model: features, keyed split, unpenalised logistic regression, scores and ROC AUC.

Fitting uses MLlib. The default solver is `GeneralizedLinearRegression` with a binomial
family and logit link, fitted by iteratively reweighted least squares: each iteration
is one distributed pass that aggregates the 8x8 normal equations, and it reaches the
exact maximum-likelihood fit in a handful of passes even with the nearly collinear
minute and charge features. `LogisticRegression` (L-BFGS) is available as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E
from retention.operators.ranking import running_total_global


def model_table(df: DataFrame) -> DataFrame:
    """Account rows with total_charge and the 0/1 label added (stored values as they are)."""
    return df.withColumns({"total_charge": E.total(S.CHARGES), "churn": E.churn_flag("churn")})


def model_rows(df: DataFrame, cols: list[str] = S.MODEL_FEATURES, key: str = "customer_id") -> DataFrame:
    """Rows a model can use: a non-NULL key and every feature non-NULL; repeats kept."""
    keep = F.col(key).isNotNull()
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return model_table(df).where(keep)


def assemble(df: DataFrame, cols: list[str] = S.MODEL_FEATURES, invalid: str = "error",
             output: str = "features") -> DataFrame:
    """Pack the feature columns, in order and unscaled, into one vector column."""
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid=invalid).transform(df)


def feature_array(df: DataFrame, cols: list[str] = S.MODEL_FEATURES, keep: list[str] = S.ROW_ID) -> DataFrame:
    """Rows with every feature non-NULL, the features as an array of doubles and the label."""
    rows = model_table(df)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return rows.where(present).select(
        *keep, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"), "churn"
    )


def with_split(df: DataFrame, key: str = "customer_id", share: float = S.TRAIN_SHARE,
               seed: int = S.SPLIT_SEED) -> DataFrame:
    """Add is_train from a hash of the key: reproducible and independent of partitioning.

    All rows of a key fall on one side. Rows with a NULL key get a NULL flag.
    """
    return df.withColumn("is_train", F.when(F.col(key).isNotNull(), E.is_train(key, share, seed)))


def split(df: DataFrame, key: str | None = "customer_id", train: float = S.TRAIN_SHARE,
          seed: int = S.SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test): a keyed hash split, or `randomSplit` when no key is given."""
    if key is None:
        a, b = df.randomSplit([train, 1.0 - train], seed=seed)
        return a, b
    flagged = with_split(df, key, train, seed)
    return (
        flagged.where(F.col("is_train")).drop("is_train"),
        flagged.where(~F.col("is_train")).drop("is_train"),
    )


def fit(train: DataFrame, cols: list[str] = S.MODEL_FEATURES, label: str = "churn",
        solver: str = "irls", max_iter: int = 100, tol: float = 1e-10) -> PipelineModel:
    """Fit an unpenalised binomial logistic regression with intercept.

    solver="irls" uses GeneralizedLinearRegression; solver="lbfgs" uses LogisticRegression.
    """
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error")
    if solver == "irls":
        estimator = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol=label, featuresCol="features",
            predictionCol="probability", linkPredictionCol="margin", maxIter=max_iter, tol=tol,
            regParam=0.0, fitIntercept=True,
        )
    elif solver == "lbfgs":
        estimator = LogisticRegression(
            labelCol=label, featuresCol="features", maxIter=max_iter, tol=tol, regParam=0.0,
            elasticNetParam=0.0, fitIntercept=True, standardization=True,
        )
    else:
        raise ValueError("solver must be 'irls' or 'lbfgs'")
    return Pipeline(stages=[assembler, estimator]).fit(train)


TREE_ROWS = 250_000  # rows a task keeps while trees are fitted


def spread(rows: DataFrame, per_task: int) -> DataFrame:
    """The rows dealt evenly to as many tasks as run at once, or to more, so that none holds over about `per_task`."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // per_task + 1))


def fit_trees(train: DataFrame, cols: list[str], label: str = "churn", rounds: int = 20, depth: int = 4) -> PipelineModel:
    """Fit gradient-boosted decision trees: each round adds a tree of at most `depth` levels."""
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error")
    trees = GBTClassifier(labelCol=label, featuresCol="features", maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=S.SPLIT_SEED)
    return Pipeline(stages=[assembler, trees]).fit(spread(train.select(*cols, label), TREE_ROWS))


def fit_standardized(train: DataFrame, cols: list[str] = S.MODEL_FEATURES, label: str = "churn") -> list[tuple]:
    """(feature, coefficient, mean, stddev) of an unpenalised fit to standardized features, and the intercept.

    Centred and scaled, the features' sums of products keep all their digits, so nearly collinear ones
    are fitted exactly, in whatever units they come. A constant feature says nothing and gets 0.
    """
    found = train.agg(*(f(c).alias(f"{k}_{c}") for c in cols for k, f in (("mean", F.avg), ("sd", F.stddev_samp)))).first()
    mean, spread = ({c: found[f"{kind}_{c}"] for c in cols} for kind in ("mean", "sd"))
    varying = [c for c in cols if spread[c]]
    if varying:
        scaled = train.select(label, *(((F.col(c) - mean[c]) / spread[c]).alias(c) for c in varying))
        fitted = dict(coefficients(fit(scaled, varying, label), varying))
    else:
        share = train.agg(F.avg(label)).first()[0]
        fitted = {"intercept": math.log(share / (1 - share)) if share and share < 1 else None}
    return [*((c, fitted.get(c, 0.0), mean[c], spread[c]) for c in cols), ("intercept", fitted["intercept"], None, None)]


def fit_folds(rows: DataFrame, sets: dict[str, list[str]], folds: int, fold: str = "fold", label: str = "churn",
              max_iter: int = 100, tol: float = 1e-10) -> dict[tuple[str, int], Column]:
    """The margin, as an expression of the features, of each feature set's model fitted without each fold.

    These are unpenalised logistic regressions, as `fit` makes them. Their Newton steps share passes over the
    rows: a pass adds up every model's normal equations, so many models cost about as many passes as one.
    Rows whose fold is not below `folds` take no part. A fold whose other rows lack a label gets no model.
    """
    cols = list(dict.fromkeys(c for features in sets.values() for c in features))
    train = rows.where(F.col(fold) < folds).select(*(F.col(c).cast("double") for c in cols), F.col(label).cast("double").alias("_y"),
                                                   F.col(fold).cast("int").alias("_fold"))
    counts = {k: (n, hits) for k, n, hits in train.groupBy("_fold").agg(F.count(F.lit(1)), F.sum("_y")).collect()}
    others = {k: [sum(x[i] for j, x in counts.items() if j != k) for i in (0, 1)] for k in range(folds)}
    models = [(name, k) for name in sets for k in range(folds) if 0 < others[k][1] < others[k][0]]
    if not models:
        return {}
    found = train.agg(*(f(c) for f in (F.avg, F.stddev_pop) for c in cols)).first()
    mean, spread = np.array(found[:len(cols)], float), np.array(found[len(cols):], float)
    spread[spread == 0] = 1.0  # a constant feature is 0 once centred, and gets no weight
    size = len(cols) + 1
    left, right = np.triu_indices(size)
    used = [[*(cols.index(c) for c in sets[name]), len(cols)] for name, _ in models]
    out_of = np.array([k for _, k in models])

    def equations(weights: np.ndarray) -> np.ndarray:
        """Per model: its loss, gradient and the upper half of its second derivatives, summed over its rows."""
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(models), 1 + size + len(left)))
            for batch in batches:
                *x, y, own = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                z = np.column_stack([(np.column_stack(x) - mean) / spread, np.ones(len(y))])
                margin, inside = z @ weights.T, own[:, None] != out_of
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                total[:, 0] += ((np.logaddexp(0, margin) - y[:, None] * margin) * inside).sum(0)
                total[:, 1:size + 1] += ((y[:, None] - p) * inside).T @ z
                total[:, size + 1:] += (p * (1 - p) * inside).T @ (z[:, left] * z[:, right])
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

        sums = train.mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(map(tuple, sums))]).reshape(len(models), -1)

    best, least = np.zeros((len(models), size)), np.full(len(models), np.inf)
    weights, step, active = best.copy(), np.zeros_like(best), np.ones(len(models), bool)
    for _ in range(max_iter):
        sums = equations(weights)
        for m in np.flatnonzero(active):
            loss = sums[m, 0]
            if loss > least[m] * (1 + tol):  # too far: go back half the way
                step[m] /= 2
            else:
                active[m] = least[m] - loss > tol * (loss + 0.1)
                best[m], least[m] = weights[m], loss
                second = np.zeros((size, size))
                second[left, right] = second[right, left] = sums[m, size + 1:]
                step[m] = 0
                step[m, used[m]] = np.linalg.lstsq(second[np.ix_(used[m], used[m])], sums[m, 1:size + 1][used[m]], rcond=None)[0]
            weights[m] = best[m] + step[m] if active[m] else best[m]
        if not active.any():
            break
    margins = {}
    for model, w in zip(models, best, strict=True):
        slopes = w[:-1] / spread
        margins[model] = sum((F.col(c) * float(slopes[cols.index(c)]) for c in sets[model[0]]), F.lit(float(w[-1] - slopes @ mean)))
    return margins


def lift_by_part(scored: DataFrame, score_col: str = "probability", label: str = "churn", parts: int = 10) -> DataFrame:
    """Churners per tenth (or other part) of the rows, riskiest first.

    Rows are reduced to counts per score, and a score whose rows lie on both sides of a cut is dealt
    to both, so the parts' sizes are exact however many rows share a score. Among equal scores,
    churners come first.
    """
    total, churners = scored.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    counts = scored.groupBy(F.col(score_col).alias("_score")).agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_c"))
    placed = running_total_global(counts, [F.desc("_score")], "_n", "_before")
    part_of = lambda place: F.expr(f"({parts} * ({place}) + {total} - 1) div {total}") if total else F.lit(1)
    spread = placed.withColumn("decile", F.explode(F.sequence(part_of("_before + 1"), part_of("_before + _n"))))
    first, last = (F.expr(f"(decile - {k}) * {total} div {parts}") for k in (1, 0))  # rows before the part and up to its end
    inside = lambda size: F.greatest(F.lit(0), F.least(last, F.col("_before") + F.col(size)) - F.greatest(first, F.col("_before")))
    rows = spread.groupBy(F.col("decile").cast("int").alias("decile")).agg(F.sum(inside("_n")).alias("row_count"), F.sum(inside("_c")).alias("churned"))
    rate = F.col("churned") / F.col("row_count")
    so_far = F.sum("churned").over(Window.orderBy("decile"))  # over as many rows as there are parts
    return rows.select(
        "decile", "row_count", "churned", rate.alias("churn_rate"),
        F.try_divide(rate * total, F.lit(churners)).alias("lift"), F.try_divide(so_far, F.lit(churners)).alias("captured_share"))


def coefficients(model: PipelineModel, cols: list[str] = S.MODEL_FEATURES) -> list[tuple[str, float]]:
    """(feature, coefficient) pairs plus ('intercept', b0); a few numbers, held on the driver."""
    m = model.stages[-1]
    return [(c, float(v)) for c, v in zip(cols, m.coefficients.toArray())] + [("intercept", float(m.intercept))]


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add margin, probability of churn and the predicted class (1 when probability > threshold)."""
    out = model.transform(df)
    if "margin" in out.columns:  # GeneralizedLinearRegression: link and mean columns
        margin, prob = F.col("margin"), F.col("probability")
    else:
        margin = vector_to_array(F.col("rawPrediction"))[1]
        prob = vector_to_array(F.col("probability"))[1]
    out = out.withColumns({"_margin": margin, "_prob": prob})
    drop = [c for c in ("features", "rawPrediction", "prediction", "probability", "margin") if c in out.columns]
    out = out.drop(*drop)
    return out.withColumnsRenamed({"_margin": "margin", "_prob": "probability"}).withColumn(
        "prediction", F.when(F.col("probability") > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def roc_auc(scored: DataFrame, score_col: str, label: str = "churn", num_bins: int = 0) -> float | None:
    """Area under the ROC curve of a score: MLlib's distributed evaluator.

    num_bins=0 keeps every distinct score (ties count one half, the exact pairwise
    value); a positive value down-samples the curve to about that many thresholds.
    Returns None when a class is empty.
    """
    data = scored.select(F.col(score_col).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    counts = data.agg(F.count_if(F.col("_label") == 1.0).alias("p"), F.count_if(F.col("_label") == 0.0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(data))


def binned(scored: DataFrame, score_col: str, bins: int, label: str = "churn") -> DataFrame:
    """The scores replaced by the numbers of at most `bins` groups of neighbouring ones.

    Groups are cut at quantiles of both classes, each quantile being a group of its own. So no
    group of different scores holds more than about 4 / `bins` of a class, and grouping moves the
    AUC by half of that at most, however the scores are spread and whichever class is rare.
    """
    number = max(1, bins // 4 - 1)
    shares = [k / number for k in range(number)]
    value = F.col(score_col).cast("double")
    cuts = scored.groupBy(F.col(label)).agg(F.percentile_approx(value, shares, 100_000).alias("cuts"))
    edges = sorted({cut for row in cuts.collect() for cut in row["cuts"] or []})  # a few numbers for each class
    if not edges:
        return scored.withColumn(score_col, value)
    splits = [-math.inf, *edges, math.inf]
    placed = Bucketizer(splits=splits, inputCol="_value", outputCol="_place").transform(scored.withColumn("_value", value))
    on_edge = F.element_at(F.lit(splits), F.col("_place").cast("int") + 1) == F.col("_value")
    return placed.withColumn(score_col, F.col("_place") * 2 - on_edge.cast("int")).drop("_value", "_place")


def auc_report(scored: DataFrame, score_col: str, label: str = "churn", num_bins: int = 0) -> DataFrame:
    """One row: positives, negatives and the AUC of `score_col` (NULL if a class is empty)."""
    auc = roc_auc(scored, score_col, label, num_bins)
    return scored.agg(
        F.count_if(F.col(label) == F.lit(1)).alias("positives"),
        F.count_if(F.col(label) == F.lit(0)).alias("negatives"),
    ).withColumn("auc", F.lit(auc).cast("double"))


def confusion(scored: DataFrame, label: str = "churn") -> DataFrame:
    """Counts per (actual, predicted) class pair that occurs."""
    return scored.groupBy(F.col(label).cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
