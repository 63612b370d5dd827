"""Positions in a total order over a whole table, computed without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task. Here the
rows are range-partitioned on the full sort key instead (Spark samples the key, so a hot
leading value is split by the later keys), sorted within partitions and checkpointed to
the shared checkpoint folder. The row counts of the earlier partitions then give each
partition's offset, and a row's position is its offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.sources.tables import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_SALTS = 16


def row_number_global(df: DataFrame, order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row in `order` (ties broken arbitrarily).

    `order` should be a total order (add a unique key last) when positions must be
    reproducible. The number of range partitions defaults to the session's shuffle
    partitions. The offsets are a table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in df.columns if c != name]
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).select(*kept)
    # The checkpoint fixes partition contents and order, so the counts and the row
    # indices below see the same rows, and it survives the loss of an executor.
    checkpoint_root(spark)
    place = F.monotonically_increasing_id()
    placed = ordered.checkpoint(eager=True).withColumn("_place", place).withColumn(
        "_part", F.shiftright("_place", _INDEX_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    index = F.col("_place").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return placed.join(offsets, "_part").select(*kept, (F.col("_before") + index + 1).cast("bigint").alias(name))


def running_total_global(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add `name`, the sum of `value` over the rows before this one in `order`, a total order.

    Works as `row_number_global` does: range partitions, their sums as offsets, and a window inside each.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0))).join(offsets, "_part").withColumn(
        name, F.col(name) + F.col("_offset")).drop("_part", "_offset")


def running_totals(df: DataFrame, groups: list[str], order: str, values: dict[str, str]) -> DataFrame:
    """For each column of `values`, add the sum up to and including each row in its group, under the name given.

    Rows of a group differ in `order`. A group of any size is spread over range partitions, as above; the offsets
    are a table with one row for each group and partition.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *groups, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*groups).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(F.struct(*groups).alias("_group"), F.col("_part").alias("_of"), *groups).agg(
        *(F.sum(value).alias(f"_{name}") for value, name in values.items()))
    offsets = offsets.select("_group", "_of", *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in values.values()))
    inside = Window.partitionBy(*groups, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({name: F.sum(value).over(inside) for value, name in values.items()})
    same = (F.col("_part") == F.col("_of")) & F.struct(*groups).eqNullSafe(F.col("_group"))
    return summed.join(offsets, same).select(*df.columns, *((F.col(name) + F.col(f"_{name}")).alias(name) for name in values.values()))


def dense_rank_global(df: DataFrame, value: str, name: str, descending: bool = True) -> DataFrame:
    """Add `name`, the dense rank of `value` (equal values share a rank; no gaps).

    Distinct values are numbered with `row_number_global`, then joined back on the value. Each
    rank is there once per salt, so rows that share one value are joined in several tasks.
    """
    values = df.select(value).where(F.col(value).isNotNull()).distinct()
    key = F.col(value).desc() if descending else F.col(value).asc()
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    ranked = row_number_global(values, [key], name).select(value, F.col(name).cast("int").alias(name), salts.alias("_salt"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_SALTS)).cast("int"))
    return salted.join(ranked, on=[value, "_salt"], how="left").drop("_salt")
