"""Churn over extract days: daily KPIs, a rolling trend, load timeliness and dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E


def daily_kpis(df: DataFrame, day: str = "extract_date", positive: str = S.CHURN_YES) -> DataFrame:
    """Rows, churned rows and churn rate per day; late loads count for their own day."""
    return (
        df.groupBy(day)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("churn") == F.lit(positive)).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("customers").cast("double"))
    )


def _calendar(daily: DataFrame, day: str, name: str) -> DataFrame:
    """Every calendar day from the first to the last day of `daily`, one row each."""
    bounds = daily.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def rolling_churn(df: DataFrame, days: int = 7, day: str = "extract_date",
                  positive: str = S.CHURN_YES) -> DataFrame:
    """Churn over a trailing window of `days` days ending on each calendar day, gaps filled.

    Each day's totals are fanned out to the `days` days whose window holds it and summed
    again, so the trend is two small aggregations and needs no ordered window.
    """
    daily = daily_kpis(df, day, positive).select(day, "customers", "churned")
    spread = daily.select(
        F.explode(F.sequence(F.col(day), F.date_add(F.col(day), days - 1))).alias("day"),
        "customers",
        "churned",
    )
    sums = spread.groupBy("day").agg(
        F.sum("customers").alias(f"customers_{days}d"), F.sum("churned").alias(f"churned_{days}d")
    )
    calendar = _calendar(daily, day, "day")
    out = calendar.join(sums, "day", "left").na.fill(0, [f"customers_{days}d", f"churned_{days}d"])
    return out.select(
        "day",
        F.col(f"customers_{days}d").cast("bigint"),
        F.col(f"churned_{days}d").cast("bigint"),
        F.try_divide(
            F.col(f"churned_{days}d").cast("double"), F.col(f"customers_{days}d").cast("double")
        ).alias(f"churn_rate_{days}d"),
    )


def late_loads(df: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per extract day: rows, rows loaded at or after midnight `late_after_days` days later,
    and the largest delay from the start of the extract day in hours."""
    start = E.day_start("extract_date")
    deadline = E.day_start(F.date_add("extract_date", late_after_days))
    return df.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("loaded_at") >= deadline).alias("late_rows"),
        F.max(E.hours_between(start, F.col("loaded_at"))).alias("max_delay_hours"),
    )


def cumulative_kpis(df: DataFrame, day: str = "extract_date", positive: str = S.CHURN_YES) -> DataFrame:
    """For each day d that occurs, the KPIs over all rows with day <= d.

    Rows are first reduced to one row per day; the running totals are then a window over
    those daily rows, whose number grows with the calendar and not with the data.
    """
    daily = daily_kpis(df, day, positive).select(F.col(day).alias("run_date"), "customers", "churned")
    upto = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "run_date",
        F.sum("customers").over(upto).cast("bigint").alias("total_customers"),
        F.sum("churned").over(upto).cast("bigint").alias("churned_customers"),
    ).withColumn(
        "churn_rate", F.col("churned_customers").cast("double") / F.col("total_customers").cast("double")
    )


def snapshot_as_of(df: DataFrame, run_date, day: str = "extract_date", positive: str = S.CHURN_YES) -> DataFrame:
    """The KPIs of one run date: every row with day <= run_date, as one row."""
    covered = df.where(F.col(day) <= F.lit(run_date).cast("date"))
    return covered.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("churn") == F.lit(positive)).alias("churned_customers"),
    ).select(
        F.lit(run_date).cast("date").alias("run_date"),
        "total_customers",
        "churned_customers",
        F.try_divide(
            F.col("churned_customers").cast("double"), F.col("total_customers").cast("double")
        ).alias("churn_rate"),
    )
