"""Queries over the run log of the daily report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention.operators import runs
from retention.sources.tables import read_job_runs


def run_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_history(read_job_runs(spark, data_dir))


def rerun_plan_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.rerun_plan(read_job_runs(spark, data_dir))


_LAST = """
  SELECT *, row_number() OVER (PARTITION BY dag_name, logical_date
                               ORDER BY try_number DESC, started_at DESC, run_id DESC) AS k,
         count(*) OVER (PARTITION BY dag_name, logical_date) AS n,
         min(started_at) OVER (PARTITION BY dag_name, logical_date) AS first_start
  FROM job_runs
"""

RUN_HISTORY_LATEST_SQL = f"""
WITH r AS ({_LAST})
SELECT dag_name, logical_date, CAST(n AS INTEGER) AS tries, state AS final_state,
  first_start AS first_started_at, ended_at AS last_ended_at,
  (state = 'success' AND n > 1) AS retried_to_success
FROM r WHERE k = 1
"""

RERUN_PLAN_FROM_RUNS_SQL = f"""
WITH r AS ({_LAST}),
last AS (SELECT dag_name, logical_date, n, state FROM r WHERE k = 1),
cal AS (
  SELECT d.dag_name, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS logical_date
  FROM (SELECT DISTINCT dag_name FROM job_runs) d,
       (SELECT min(logical_date) AS lo, max(logical_date) AS hi FROM job_runs) b
)
SELECT cal.dag_name, cal.logical_date, CAST(COALESCE(last.n, 0) AS INTEGER) AS tries, last.state AS last_state
FROM cal LEFT JOIN last USING (dag_name, logical_date)
WHERE last.n IS NULL OR last.state = 'failed'
"""
