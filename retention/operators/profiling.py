"""Column profiles and correlations computed from one long-form aggregation per table.

Rows are unpivoted inside the scan into (column, value) pairs and grouped by column:
partial aggregation keeps one small buffer per column and task, so the generated code
stays small however many columns are profiled, and one pass serves the summary, the
numeric profile, the label correlations and the class counts. Text minimum and maximum
(which need string buffers) come from a second, no-key aggregate over the text
columns only, so together the two read each column once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def _types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def profiled_columns(df: DataFrame, cols: list[str] | None = None) -> list[str]:
    """Numeric and text columns, in order; boolean, date and timestamp columns are left out."""
    types = _types(df)
    return [c for c in (cols or df.columns) if types[c] in _NUMERIC_TYPES or types[c] == "string"]


def long_form(df: DataFrame, cols: list[str], *keep) -> DataFrame:
    """A row for each row and column of `df`: column_name, present (not NULL) and value, the number it holds.

    A text value counts as a number only if, trimmed, it is a plain decimal.
    """
    types = _types(df)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).isNotNull().alias("present"),
            (E.plain_decimal(c) if types[c] == "string" else F.col(c).cast("double")).alias("value"),
        )
        for c in cols
    ]
    return df.select(*keep, F.inline(F.array(*entries)))


def column_stats(df: DataFrame, cols: list[str], label: str | None = None, by: list[str] = []) -> DataFrame:
    """One row per column: count of non-NULL values and, over the numbers it holds, mean,
    sample stddev, min, max and sum; with a label, Pearson's r against it with NULL read
    as 0 (`corr_zero`) and with NULL pairs skipped (`corr_skip`). With `by`, the same for each
    group of rows, in the same pass; groups without rows have none here.

    A text value counts as a number only if, trimmed, it is a plain decimal.
    """
    y = [F.col(label).cast("double").alias("_y")] if label else []
    long = long_form(df, cols, *by, *y)
    aggs = [
        F.count_if(F.col("present")).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_num"),
        F.max("value").alias("max_num"),
        F.sum("value").alias("total"),
    ]
    if label:
        aggs += [
            E.pearson(F.coalesce(F.col("value"), F.lit(0.0)), F.col("_y")).alias("corr_zero"),
            E.pearson(F.col("value"), F.col("_y")).alias("corr_skip"),
        ]
    grouped = long.groupBy(*by, "column_name").agg(*aggs)
    if by:
        return grouped
    # Every requested column gets a row, also when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(grouped, "column_name", "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    )


def text_extremes(df: DataFrame, cols: list[str], by: list[str] = []) -> DataFrame:
    """Code-point minimum and maximum of text columns, one row per column, or per group and column."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, min_str string, max_str string")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_lo{i}").alias("min_str"), F.col(f"_hi{i}").alias("max_str"))
          for i, c in enumerate(cols)]
    )
    return df.groupBy(*by).agg(*aggs).select(*by, F.inline(pairs))


def describe_from(stats: DataFrame, extremes: DataFrame, text_cols: list[str]) -> DataFrame:
    """Shape column statistics as the summary: a typed row per column."""
    is_text = F.col("column_name").isin(text_cols) if text_cols else F.lit(False)
    return stats.join(extremes, "column_name", "left").select(
        "column_name",
        F.col("count").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.when(~is_text, F.col("min_num")).cast("double").alias("min_num"),
        F.when(~is_text, F.col("max_num")).cast("double").alias("max_num"),
        F.when(is_text, F.col("min_str")).cast("string").alias("min_str"),
        F.when(is_text, F.col("max_str")).cast("string").alias("max_str"),
    )


def describe_table(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev and min/max of numeric and text columns, a typed row per column.

    min_num/max_num are filled for numeric columns, min_str/max_str (code point order)
    for text columns. Boolean, date and timestamp columns are left out.
    """
    cols = profiled_columns(df, cols)
    text = [c for c in cols if _types(df)[c] == "string"]
    return describe_from(column_stats(df, cols), text_extremes(df, text), text)


def profile_from(stats: DataFrame, cols: list[str], types: dict[str, str]) -> DataFrame:
    """One wide row: avg_x, min_x, max_x, stddev_x per column; min and max keep the column type."""
    wide = []
    for c in cols:
        this = F.col("column_name") == F.lit(c)
        wide += [
            F.max(F.when(this, F.col("mean"))).alias(f"avg_{c}"),
            F.max(F.when(this, F.col("min_num"))).cast(types[c]).alias(f"min_{c}"),
            F.max(F.when(this, F.col("max_num"))).cast(types[c]).alias(f"max_{c}"),
            F.max(F.when(this, F.col("stddev"))).alias(f"stddev_{c}"),
        ]
    return stats.where(F.col("column_name").isin(cols)).agg(*wide)


def numeric_profile(df: DataFrame, cols: list[str] = S.NUMERIC) -> DataFrame:
    """Mean, min, max and sample stddev of each column as one wide row."""
    return profile_from(column_stats(df, cols), cols, _types(df))


def correlations_from(stats: DataFrame, cols: list[str], nulls: str = "skip") -> DataFrame:
    if nulls not in ("skip", "zero"):
        raise ValueError("nulls must be 'skip' or 'zero'")
    r = "corr_zero" if nulls == "zero" else "corr_skip"
    return stats.where(F.col("column_name").isin(cols)).select(
        F.col("column_name").alias("feature"), F.col(r).cast("double").alias("correlation")
    )


def label_correlations(df: DataFrame, cols: list[str], label: str = "churn", nulls: str = "skip") -> DataFrame:
    """Pearson's r of each column with the (encoded) label, as (feature, correlation) rows.

    nulls="skip" leaves out rows where the feature is NULL; nulls="zero" reads NULL as 0.
    r is NULL with fewer than two rows or a constant side.
    """
    return correlations_from(column_stats(df, cols, label), cols, nulls)


def label_counts_from(stats: DataFrame, label: str = "churn") -> DataFrame:
    """Rows per 0/1 label value that occurs, from the label column's count and sum."""
    row = stats.where(F.col("column_name") == F.lit(label))
    ones = F.col("total").cast("bigint")
    pairs = F.array(
        F.struct(F.lit(0).alias(label), (F.col("count") - ones).alias("count")),
        F.struct(F.lit(1).alias(label), ones.alias("count")),
    )
    return row.select(F.inline(pairs)).where(F.col("count") > 0).select(
        F.col(label).cast("int"), F.col("count").cast("bigint")
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson's r and the pair count for every ordered pair of columns, diagonal included.

    Each unordered pair becomes one (a, b, x, y) row per input row and is aggregated once
    over rows where both are non-NULL; the matrix is then mirrored.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = F.array(
        *[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                   F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
          for a, b in pairs]
    )
    found = df.select(F.inline(entries)).groupBy("feature_a", "feature_b").agg(
        E.pearson("x", "y").alias("correlation"), F.regr_count("y", "x").cast("bigint").alias("n")
    )
    # Every pair gets its rows, also when the table is empty.
    names = df.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string")
    half = names.join(found, ["feature_a", "feature_b"], "left").fillna(0, "n")
    mirrored = F.when(
        F.col("feature_a") == F.col("feature_b"),
        F.array(F.struct("feature_a", "feature_b", "correlation", "n")),
    ).otherwise(
        F.array(
            F.struct("feature_a", "feature_b", "correlation", "n"),
            F.struct(F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), "correlation", "n"),
        )
    )
    return half.select(F.inline(mirrored))


def approx_quantiles_by(df: DataFrame, value: str, by: str, probs: list[float],
                        names: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of `value` per group, with n the count of non-NULL values.

    percentile_approx keeps a bounded sketch per group and merges sketches across tasks,
    so a group with most of the rows costs no more memory than a small one. The rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy)
    grouped = df.groupBy(by).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return grouped.select(
        by, "n", *[F.element_at(F.col("_q"), i + 1).alias(nm) for i, nm in enumerate(names)]
    )


def approx_distinct_by(df: DataFrame, value: str, by: str, name: str, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per group.

    The relative standard error is about 1.04 / sqrt(2 ** precision), below 1% at 14. A sketch
    grows with what its group holds, so many small groups take little memory.
    """
    return df.groupBy(by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)).alias(name))
