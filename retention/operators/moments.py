"""Column statistics for any number of dates from one pass over the rows.

Each day's rows are reduced to moments: counts, means, sums of squares about the mean, and sums of
products with the label. Moments of different days can be merged exactly, so the statistics of
everything up to a date are a running merge over days: a small table, whatever the days hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.operators.profiling import long_form


def daily_moments(df: DataFrame, cols: list[str], label: str, day: str) -> DataFrame:
    """One row per day and column: mergeable moments of its numbers and of its products with the label.

    Names ending in 0 stand for the column with NULL read as 0, as the label correlation wants it.
    """
    value, zero, y = F.col("value"), F.coalesce("value", F.lit(0.0)), F.col("_y")
    rows = F.count(F.lit(1))
    return long_form(df, cols, F.col(day).alias("day"), F.col(label).cast("double").alias("_y")).groupBy("column_name", "day").agg(
        rows.alias("rows"), F.count_if("present").alias("count"), F.count(value).alias("numbers"),
        F.min(value).alias("min_num"), F.max(value).alias("max_num"), F.sum(value).alias("total"),
        F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("squares"),
        F.avg(zero).alias("mean0"), (F.var_pop(zero) * rows).alias("squares0"),
        F.avg(y).alias("mean_y"), (F.var_pop(y) * rows).alias("squares_y"), (F.covar_pop(zero, y) * rows).alias("products0"))


def stats_up_to(daily: DataFrame, dates: DataFrame, cols: list[str]) -> DataFrame:
    """For each `run_date` of `dates` and each of `cols`, the statistics of all days up to it, as `column_stats` names them.

    A date before the first day has counts of 0 and no other values. The windows hold one row for
    each day and run date.
    """
    marks = dates.distinct().select(F.explode(F.lit(cols)).alias("column_name"), F.col("run_date").alias("day"), F.lit(True).alias("mark"))
    days = daily.withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    column = Window.partitionBy("column_name")
    so_far = column.orderBy("day", "mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def centred(mean: str, number: str) -> Column:
        """How far a day's mean lies from that of all days: small numbers, whose squares lose no digits."""
        return F.col(mean) - F.try_divide(F.sum(F.col(mean) * F.col(number)).over(column), F.sum(number).over(column))

    days = days.withColumns({
        "centre": F.try_divide(F.sum(F.col("mean") * F.col("numbers")).over(column), F.sum("numbers").over(column)),
        "off": centred("mean", "numbers"), "off0": centred("mean0", "rows"), "off_y": centred("mean_y", "rows")})

    def merged(within: str, off_a: str, off_b: str, number: str) -> Column:
        weighted = lambda value: F.sum(value * F.col(number)).over(so_far)
        between = weighted(F.col(off_a) * F.col(off_b)) - F.try_divide(weighted(F.col(off_a)) * weighted(F.col(off_b)), F.sum(number).over(so_far))
        return F.sum(within).over(so_far) + between

    low, high, numbers, rows = (f(name).over(so_far) for f, name in ((F.min, "min_num"), (F.max, "max_num"), (F.sum, "numbers"), (F.sum, "rows")))
    # Rounding may leave a trace of spread in a column that has none.
    constant = low == high
    constant0 = numbers.isNull() | (numbers == 0) | (constant & ((numbers == rows) | (low == 0)))
    ones = F.sum(F.col("mean_y") * F.col("rows")).over(so_far)
    constant_y = (F.round(ones) == 0) | (F.round(ones) == rows)
    squares = F.when(constant, 0.0).otherwise(merged("squares", "off", "off", "numbers"))
    both = merged("squares0", "off0", "off0", "rows") * merged("squares_y", "off_y", "off_y", "rows")
    return days.select(
        "mark", F.col("day").alias("run_date"), "column_name",
        F.coalesce(F.sum("count").over(so_far), F.lit(0)).alias("count"),
        F.when(constant, low).otherwise(F.col("centre") + F.try_divide(F.sum(F.col("off") * F.col("numbers")).over(so_far), numbers)).alias("mean"),
        F.when(numbers > 1, F.sqrt(squares / (numbers - 1))).alias("stddev"),
        low.alias("min_num"), high.alias("max_num"), F.sum("total").over(so_far).alias("total"),
        F.when(~constant0 & ~constant_y, F.try_divide(merged("products0", "off0", "off_y", "rows"), F.sqrt(both))).alias("corr_zero"),
    ).where("mark").drop("mark")
