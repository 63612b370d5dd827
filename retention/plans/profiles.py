"""Profiles of the cleaned account table: summary, numeric profile and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention import schema as S
from retention.operators import prepare, profiling
from retention.sources.tables import read_accounts


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.cleaned_numbers(read_accounts(spark, data_dir))


def describe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _cleaned(spark, data_dir)
    return profiling.describe_table(df, S.ACCOUNT_COLUMNS + ["total_mins", "total_charge"])


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile(_cleaned(spark, data_dir), S.NUMERIC)


def corr_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_correlations(_cleaned(spark, data_dir), S.NUMERIC, nulls="zero")


def corr_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_correlations(_cleaned(spark, data_dir), S.CORR_FEATURES, nulls="skip")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_cleaned(spark, data_dir), S.MODEL_FEATURES)


_TOTALS = """
  ((day_mins + eve_mins) + night_mins) + intl_mins AS total_mins,
  ((day_charge + eve_charge) + night_charge) + intl_charge AS total_charge"""
_CLEANED_SQL = f"""
SELECT *, CASE WHEN churn = 'True.' THEN 1.0 ELSE 0.0 END AS label, {_TOTALS}
FROM subscriber_accounts
"""


def _pearson_sql(x: str, y: str) -> str:
    sxx, syy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})"
    return (f"CASE WHEN {sxx} * {syy} > 0 THEN regr_sxy({y}, {x}) / sqrt({sxx} * {syy}) END")


def _corr_sql(cols: list[str], zero: bool) -> str:
    parts = []
    for c in cols:
        x = f"COALESCE(CAST({c} AS DOUBLE), 0.0)" if zero else f"CAST({c} AS DOUBLE)"
        parts.append(f"SELECT '{c}' AS feature, {_pearson_sql(x, 'label')} AS correlation FROM t")
    return f"WITH t AS ({_CLEANED_SQL})\n" + "\nUNION ALL ".join(parts)


CORR_ZERO_FILLED_SQL = _corr_sql(S.NUMERIC, zero=True)
CORR_PAIRWISE_SQL = _corr_sql(S.CORR_FEATURES, zero=False)

NUMERIC_PROFILE_SQL = f"WITH t AS ({_CLEANED_SQL})\nSELECT " + ",\n  ".join(
    f"avg({c})::DOUBLE AS avg_{c}, min({c}) AS min_{c}, max({c}) AS max_{c}, stddev_samp({c})::DOUBLE AS stddev_{c}"
    for c in S.NUMERIC
) + "\nFROM t"


def _matrix_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_pearson_sql(xa, xb)} AS correlation, "
                f"CAST(regr_count({xb}, {xa}) AS BIGINT) AS n FROM t"
            )
    return f"WITH t AS ({_CLEANED_SQL})\n" + "\nUNION ALL ".join(parts)


FEATURE_CORRELATION_MATRIX_SQL = _matrix_sql(S.MODEL_FEATURES)


def _describe_sql() -> str:
    parts = []
    for c in S.ACCOUNT_COLUMNS + ["total_mins", "total_charge"]:
        if c in S.TEXT_COLUMNS and c not in S.PLANS + ["churn"]:
            v = (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                 f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")
            lo_hi = f"NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min({c}) AS min_str, max({c}) AS max_str"
        else:
            v = f"CAST({c} AS DOUBLE)"
            lo_hi = f"min({v}) AS min_num, max({v}) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({v})::DOUBLE AS mean, "
            f"stddev_samp({v})::DOUBLE AS stddev, {lo_hi} FROM t"
        )
    cleaned = f"""
SELECT {', '.join(c for c in S.ACCOUNT_COLUMNS if c not in S.PLANS + ['churn'])},
  CASE WHEN intl_plan = 'yes' THEN 1 ELSE 0 END AS intl_plan,
  CASE WHEN vmail_plan = 'yes' THEN 1 ELSE 0 END AS vmail_plan,
  CASE WHEN churn = 'True.' THEN 1 ELSE 0 END AS churn, {_TOTALS}
FROM subscriber_accounts"""
    return f"WITH t AS ({cleaned})\n" + "\nUNION ALL ".join(parts)


DESCRIBE_SUMMARY_SQL = _describe_sql()
