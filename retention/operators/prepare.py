"""Cleaning and derived columns of the account table.

Each operator is a lazy projection, filter or one aggregation over a DataFrame; none
caches or collects. Tokens, bounds and column lists are parameters with the defaults
the reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import schema as S
from retention.functions import expressions as E


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by the snake_case rule; applying it twice changes nothing."""
    return df.withColumnsRenamed({c: S.normalize_name(c) for c in df.columns})


def encode_flags(df: DataFrame, cols: list[str] = S.PLANS, positive: str = S.PLAN_YES) -> DataFrame:
    """Replace each text column by 1 when it is exactly `positive`, else 0."""
    return df.withColumns({c: E.flag(c, positive) for c in cols})


def encode_label(df: DataFrame, col: str = "churn", positive: str = S.CHURN_YES) -> DataFrame:
    return encode_flags(df, [col], positive)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to int or double; text that is not a number becomes NULL.

    Text is parsed strictly (an optional minus, digits and for doubles an optional
    fraction), so a bad cell never fails the row, with or without ANSI mode.
    """
    out = {}
    for c, t in types.items():
        source = df.schema[c].dataType.simpleString()
        if source == "string":
            out[c] = E.strict_number(F.col(c), t)
        else:
            out[c] = F.col(c).try_cast(t)
    return df.withColumns(out)


def add_total(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Add the left-to-right double sum of `cols`; NULL if any term is NULL."""
    return df.withColumn(name, E.total(cols))


def add_bucket(df: DataFrame, name: str, col: str, bound: float, inclusive: bool) -> DataFrame:
    return df.withColumn(name, E.bucket(col, bound, inclusive))


def with_totals(df: DataFrame) -> DataFrame:
    return df.withColumns({"total_mins": E.total(S.MINS), "total_charge": E.total(S.CHARGES)})


def usage_features(df: DataFrame, keep: list[str] = S.ROW_ID) -> DataFrame:
    """Total minutes, total charge and the usage bucket of each row."""
    return with_totals(df).select(
        *keep, "total_mins", "total_charge", E.usage_category("total_mins").alias("usage_category")
    )


def churned(df: DataFrame, positive: str = S.CHURN_YES) -> DataFrame:
    """Rows whose stored label is exactly `positive`; NULL labels are dropped."""
    return df.filter(F.col("churn") == F.lit(positive))


def clean_accounts(df: DataFrame) -> DataFrame:
    """The enriched account table: flags and label encoded, totals and both buckets added.

    Column order is the input's, then total_mins, total_charge, usage_category and
    custserv_category. Each column is encoded once, in one projection.
    """
    derived = {c: E.flag(c, S.PLAN_YES) for c in S.PLANS}
    derived["churn"] = E.churn_flag("churn")
    out = df.withColumns(derived)
    out = with_totals(out)
    return out.withColumns(
        {
            "usage_category": E.usage_category("total_mins"),
            "custserv_category": E.custserv_category("custserv_calls"),
        }
    )


def cleaned_numbers(df: DataFrame, keep: list[str] = []) -> DataFrame:
    """The EDA cleaning: the record fields with flags and label encoded, plus the two totals.

    Tables in the older layout have no customer_id; their reports go without it. The columns
    `keep` come first, as they are.
    """
    derived = {c: E.flag(c, S.PLAN_YES) for c in S.PLANS}
    derived["churn"] = E.churn_flag("churn")
    return with_totals(df.select(*keep, *S.fields_of(df.columns)).withColumns(derived))


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One copy of each row that is identical in all columns (NULL equals NULL).

    A hash aggregation on all columns: copies collapse map-side before the shuffle, so a
    row repeated many times costs no more than one.
    """
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str = "customer_id",
                   order: list[str] = ["extract_date", "loaded_at"]) -> DataFrame:
    """The row with the largest `order` tuple for each non-NULL key, all columns as stored.

    Written as a `max_by` aggregation rather than a ranking window: partial aggregation
    keeps one candidate per key and partition before the shuffle, so a key holding many
    rows never gathers them into one task. The key is taken from the grouping: it travels
    once, and joins or groupings by it that follow need no other shuffle.
    """
    rank, others = F.struct(*order), [c for c in df.columns if c != key]
    # A table of keys and ranks only needs no row beside the rank.
    newest = F.max_by(F.struct(*others), rank) if set(others) - set(order) else F.max(rank)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(newest.alias("_row"))
        .select(*[F.col(key) if c == key else F.col("_row").getField(c).alias(c) for c in df.columns])
    )


def label_changes(df: DataFrame, key: str = "customer_id", positive: str = S.CHURN_YES) -> DataFrame:
    """Customers whose encoded label differs between their first and latest delivery.

    First and latest are by (extract_date, loaded_at), the label breaking exact ties. Rows
    that all came at one time are one delivery and no change.
    One `min_by`/`max_by` aggregation per customer, so partial aggregation keeps one
    candidate per customer and task before the shuffle.
    """
    label = E.flag("churn", positive)
    order = F.struct(F.col("extract_date"), F.col("loaded_at"), label)
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.struct(F.col("extract_date"), "loaded_at", label.alias("churn")), order).alias("_first"),
        F.max_by(F.struct(F.col("extract_date"), "loaded_at", label.alias("churn")), order).alias("_latest"),
    )
    later = ~(F.col("_first.extract_date").eqNullSafe(F.col("_latest.extract_date")) & F.col("_first.loaded_at").eqNullSafe(F.col("_latest.loaded_at")))
    return per_key.where(later & (F.col("_first.churn") != F.col("_latest.churn"))).select(
        key,
        "deliveries",
        F.col("_first.extract_date").alias("first_extract"),
        F.col("_latest.extract_date").alias("latest_extract"),
        F.col("_first.churn").alias("first_churn"),
        F.col("_latest.churn").alias("latest_churn"),
    )
