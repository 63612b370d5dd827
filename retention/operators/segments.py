"""Churn KPIs and breakdowns of account rows by segment.

Every operator is a single aggregation (partial aggregation map-side, one shuffle on the
group keys), so a hot segment such as one state with a large share of the rows is
combined inside each map task before it is shuffled. Rows count as stored: junk rows,
repeats and re-deliveries are all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E
from retention.operators.ranking import dense_rank_global
from retention.sources.tables import checkpoint_root


def _is_churned(col: str = "churn", positive: str = S.CHURN_YES):
    return F.col(col) == F.lit(positive)


def churn_kpis(df: DataFrame, positive: str = S.CHURN_YES) -> DataFrame:
    """Rows, churned rows, their ratio and the ratio as a percentage to 2 places, in one pass.

    Rows with NULL or unusual label text stay in the denominator. An empty table gives
    counts of 0 and a NULL rate.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(_is_churned("churn", positive)).alias("churned_customers"),
    )
    rate = F.try_divide(F.col("churned_customers").cast("double"), F.col("total_customers").cast("double"))
    return counts.select(
        "total_customers",
        "churned_customers",
        rate.alias("churn_rate"),
        F.round(rate * F.lit(100.0), 2).alias("churn_pct"),
    )


def segment_counts(df: DataFrame, by: list[str], label: str = "churn") -> DataFrame:
    """Rows per stored key text and label; NULL keys form their own group."""
    return df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("count"))


def means_by(df: DataFrame, cols: list[str], by: str = "churn", prefix: str = "avg_") -> DataFrame:
    """Mean of the non-NULL values of each column per group, named `<prefix><column>`."""
    return df.groupBy(by).agg(*[F.avg(F.col(c)).alias(f"{prefix}{c}") for c in cols])


def top_segments(df: DataFrame, keys: list[str], k: int = 20, label: str = "churn") -> DataFrame:
    """The k largest (keys, label) segments by row count, ranked 1..k.

    Ties are broken by the keys and then the label, ascending with NULL first. The top-k
    is a distributed TakeOrderedAndProject: each task keeps k rows, so only k rows per
    task reach the final merge.
    """
    order = [F.col("count").desc()] + [F.col(c).asc_nulls_first() for c in keys + [label]]
    top = segment_counts(df, keys, label).orderBy(*order).limit(k)
    # The window below spans at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def churn_rate_by(df: DataFrame, key: str, positive: str = S.CHURN_YES) -> DataFrame:
    """Rows, churned rows and their ratio per stored key text."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(_is_churned("churn", positive)).alias("churned"))
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("customers").cast("double"))
    )


def state_churn_rank(df: DataFrame) -> DataFrame:
    """States ranked by churn rate, highest first (dense rank), with each state's share of rows.

    Rows with a NULL state are left out of both the ranking and the share.
    """
    checkpoint_root(df.sparkSession)
    # Read once: the totals per state serve the share, the ranking and the result.
    rates = churn_rate_by(df.where(F.col("state").isNotNull()), "state").checkpoint()
    total = rates.agg(F.sum("customers").alias("_rows")).withColumn("_k", F.lit(1))
    with_share = (
        rates.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")  # a global aggregate: exactly one row
        .withColumn("share_of_rows", F.col("customers").cast("double") / F.col("_rows").cast("double"))
        .drop("_k", "_rows")
    )
    ranked = dense_rank_global(with_share, "churn_rate", "rate_rank", descending=True)
    return ranked.select("state", "customers", "churned", "churn_rate", "rate_rank", "share_of_rows")


def plan_cube(df: DataFrame, positive: str = S.CHURN_YES) -> DataFrame:
    """Churn counts and rates over all 16 subsets of plan flags and usage/service buckets.

    `level` is the bitmask of dropped dimensions: intl_plan 8, vmail_plan 4,
    usage_category 2, custserv_category 1, as Spark's grouping_id numbers them.
    """
    dims = df.select(
        E.flag("intl_plan", S.PLAN_YES).alias("intl_plan"),
        E.flag("vmail_plan", S.PLAN_YES).alias("vmail_plan"),
        E.usage_category(E.total(S.MINS)).alias("usage_category"),
        E.custserv_category("custserv_calls").alias("custserv_category"),
        _is_churned("churn", positive).alias("_churned"),
    )
    return (
        dims.cube("intl_plan", "vmail_plan", "usage_category", "custserv_category")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_churned")).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("customers").cast("double"))
    )


def token_variants(df: DataFrame) -> DataFrame:
    """Each distinct stored value of the plan and label columns, its row count and encoding.

    The three columns are unpivoted inside the scan and counted in one aggregation.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
            for c in ["intl_plan", "vmail_plan", "churn"]
        ]
    )
    counted = (
        df.select(F.inline(pairs))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    is_plan = F.col("column_name") != F.lit("churn")
    yes = F.when(is_plan, F.lit(S.PLAN_YES)).otherwise(F.lit(S.CHURN_YES))
    no = F.when(is_plan, F.lit(S.PLAN_NO)).otherwise(F.lit(S.CHURN_NO))
    raw = F.col("raw_value")
    return counted.select(
        "column_name",
        "raw_value",
        "row_count",
        F.coalesce((raw == yes) | (raw == no), F.lit(False)).alias("is_token"),
        F.when(raw == yes, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("encoded"),
    )


def churn_by_custserv(df: DataFrame, bound: int = S.CUSTSERV_BOUND) -> DataFrame:
    """Rows per service-call bucket ('High' at `bound` calls or more) and stored label."""
    bucketed = df.select(E.bucket("custserv_calls", bound, inclusive=True).alias("custserv_category"), "churn")
    return segment_counts(bucketed, ["custserv_category"])


def churn_rate_by_band(df: DataFrame, col: str, width: int, positive: str = S.CHURN_YES) -> DataFrame:
    """Rows, churned rows and churn rate per band of `width` values of a positive integer column.

    Bands are 1..width, width+1..2*width and so on, named like '1-50'; NULL values form a
    NULL band. Values below 1 fall in bands that start at or below 0.
    """
    start = (F.floor((F.col(col) - F.lit(1)) / F.lit(width)) * F.lit(width) + F.lit(1)).cast("int")
    banded = df.select(start.alias("band_start"), "churn")
    return (
        banded.groupBy("band_start")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(_is_churned("churn", positive)).alias("churned"))
        .select(
            F.concat_ws("-", F.col("band_start"), F.col("band_start") + F.lit(width - 1)).alias("band"),
            "band_start",
            "customers",
            "churned",
            (F.col("churned").cast("double") / F.col("customers").cast("double")).alias("churn_rate"),
        )
        .withColumn("band", F.when(F.col("band_start").isNotNull(), F.col("band")))
    )
