"""The run log of the daily report jobs: per job and date, what ran and what must run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LAST_TRY = ["try_number", "started_at", "run_id"]


def run_history(runs: DataFrame) -> DataFrame:
    """One row per (dag_name, logical_date): tries, final state, first start, last end.

    The last try has the highest try_number, then the latest started_at, then the
    largest run_id; `max_by` picks it inside the aggregation.
    """
    last = F.struct(*[F.col(c) for c in _LAST_TRY])
    out = runs.groupBy("dag_name", "logical_date").agg(
        F.count(F.lit(1)).cast("int").alias("tries"),
        F.max_by("state", last).alias("final_state"),
        F.min("started_at").alias("first_started_at"),
        F.max_by("ended_at", last).alias("last_ended_at"),
    )
    return out.withColumn(
        "retried_to_success", (F.col("final_state") == F.lit("success")) & (F.col("tries") > F.lit(1))
    )


def rerun_plan(runs: DataFrame) -> DataFrame:
    """Job dates to run again: no try at all, or a last try that failed.

    Dates span the smallest to the largest logical_date of the whole log, for every job
    in it. The calendar is one row per job and day, joined to the per-date summary.
    """
    # One row per job; the overall date range is spread over those few rows.
    every = Window.partitionBy()
    jobs = runs.groupBy("dag_name").agg(F.min("logical_date").alias("_lo"), F.max("logical_date").alias("_hi"))
    spans = jobs.select("dag_name", F.min("_lo").over(every).alias("_lo"), F.max("_hi").over(every).alias("_hi"))
    calendar = spans.select(
        "dag_name", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("logical_date")
    )
    history = run_history(runs).select("dag_name", "logical_date", "tries", "final_state")
    plan = calendar.join(history, ["dag_name", "logical_date"], "left")
    return plan.where(F.col("tries").isNull() | (F.col("final_state") == F.lit("failed"))).select(
        "dag_name",
        "logical_date",
        F.coalesce(F.col("tries"), F.lit(0)).cast("int").alias("tries"),
        F.col("final_state").alias("last_state"),
    )
