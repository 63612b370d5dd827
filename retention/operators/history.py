"""Accounts over time: the versions each customer's record went through, and how long customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from retention import schema as S
from retention.functions import expressions as E
from retention.operators.ranking import running_totals


def account_versions(accounts: DataFrame) -> DataFrame:
    """One row per version of a customer's record: valid from its extract date up to, but not including, the next's.

    Each extract date counts with the row that was loaded last (of those, the largest by its columns in
    order); a date whose record equals the one before starts no version. Rows without a customer_id are
    left out. Rows are reduced to one for each customer and date before any are compared.
    """
    fields = S.ACCOUNT_COLUMNS[1:]
    daily = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "extract_date").agg(
        F.max(F.struct("loaded_at", *fields)).alias("_row")).select("customer_id", "extract_date", F.struct(*(f"_row.{c}" for c in fields)).alias("_row"))
    in_order = Window.partitionBy("customer_id").orderBy("extract_date")
    # The first date has no record before it, which differs from one with only NULL fields.
    changed = F.lag("extract_date").over(in_order).isNull() | ~F.col("_row").eqNullSafe(F.lag("_row").over(in_order))
    versions = daily.withColumn("_new", changed).where("_new").withColumn("valid_to", F.lead("extract_date").over(in_order))
    return versions.select("customer_id", "_row.*", F.col("extract_date").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def retention_curve(accounts: DataFrame) -> DataFrame:
    """The share of customers retained up to each account length, with and without the international plan.

    The Kaplan-Meier estimate: customers who haven't left count as at risk up to their own account length.
    Each customer counts once, by the latest row. The windows hold one row for each plan and account length.
    """
    label, plan = E.churn_flag("churn").alias("label"), E.flag("intl_plan", S.PLAN_YES).alias("plan")
    latest = accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("extract_date", "loaded_at", "account_length", label, plan)).alias("_row")).select("_row.*")
    lengths = latest.where(F.col("account_length").isNotNull()).groupBy(F.col("plan").alias("intl_plan"), "account_length").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("label").alias("churned"))
    by_length = Window.partitionBy("intl_plan").orderBy("account_length")
    at_risk = F.sum("customers").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = lengths.withColumn("at_risk", at_risk).where("churned > 0")
    stay = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.select("intl_plan", "account_length", "at_risk", "churned", stay.alias("retained_share"))


def drift(sample: DataFrame, reference: DataFrame, by: str, cols: list[str]) -> DataFrame:
    """How far the values of each group of `sample` lie from those of `reference`, per column.

    `distance` is the largest difference between the shares of values up to any number (Kolmogorov-Smirnov),
    NULL if a side has no values; `null_share` and `reference_null_share` are the shares of missing ones. Both
    sides are reduced to counts per value first, and these are added up over range partitions, however many values
    differ. `by` has few values, such as months.
    """
    def counts(rows: DataFrame, *keep: str) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols))
        return rows.select(*keep, F.inline(cells)).groupBy(*keep, "feature", "value").agg(F.count(F.lit(1)).alias("n"))

    zero = F.lit(0).cast("long")
    own = counts(sample, by).select(by, "feature", "value", F.col("n").alias("own"), zero.alias("other")).checkpoint()
    kind = sample.schema[by].dataType
    groups = F.array(*(F.lit(group).cast(kind) for (group,) in own.select(by).distinct().collect())).cast(ArrayType(kind))
    other = counts(reference).select(F.explode(groups).alias(by), "feature", "value", zero.alias("own"), F.col("n").alias("other"))
    both = own.unionByName(other).groupBy(by, "feature", "value").agg(F.sum("own").alias("own"), F.sum("other").alias("other")).checkpoint()

    found = F.col("value").isNotNull()
    missing = lambda side: F.try_divide(F.sum(F.when(~found, F.col(side)).otherwise(0)), F.sum(side))
    sizes = both.groupBy(F.struct(by, "feature").alias("of"), by, "feature").agg(
        F.sum("own").alias("row_count"), missing("own").alias("null_share"), missing("other").alias("reference_null_share"),
        F.sum(F.when(found, F.col("own"))).alias("all_own"), F.sum(F.when(found, F.col("other"))).alias("all_other"))
    placed = running_totals(both.where(found), [by, "feature"], "value", {"own": "own_so_far", "other": "other_so_far"})
    # One row for each group and column from here on, but for the running totals.
    totals = sizes.select("of", "all_own", "all_other").where("all_own > 0 AND all_other > 0")
    gap = F.abs(F.col("own_so_far") / F.col("all_own") - F.col("other_so_far") / F.col("all_other"))
    gaps = placed.join(totals, F.struct(by, "feature").eqNullSafe(F.col("of"))).groupBy(F.col("of").alias("at")).agg(F.max(gap).alias("distance"))
    return sizes.join(gaps, F.col("of").eqNullSafe(F.col("at")), "left").select(by, "feature", "row_count", "null_share", "reference_null_share", "distance")
