"""Structured Streaming jobs over account rows and delivery files landing in a folder.

Every job reads a landing folder with the file stream source (files are taken oldest
first, each exactly once, as recorded in the checkpoint) and writes its result table
from `foreachBatch` as a numbered version: batch N writes version N from version N-1.
(The current-accounts job writes only a batch's changes; readers merge them.)
After a stop, Spark replays the unfinished batch with the same id and the same files,
which rewrites the same version, so no row is lost or counted twice. Readers take the
newest complete version.

Stateful jobs keep only small per-key aggregates in the state store; event-time state
is dropped once the watermark on `loaded_at` passes the end of its window.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retention import schema as S
from retention.functions import expressions as E
from retention.sources import feed
from retention.sources.tables import filesystem
from retention.sources.versioned import read_current, read_merged, replace_version, write_changes

# Spark skips files much older than the newest one; a copied file can carry any date since 1970.
_ANY_AGE = "100000d"
# A batch costs some seconds however little it holds, so batches are cut by size and not by files.
BATCH_BYTES = 1 << 30


def _batch_limit(files: int | None, size: int) -> dict[str, int]:
    """The file source's option for a batch of at most `files` files if given, else of about `size` bytes."""
    return {"maxFilesPerTrigger": files} if files else {"maxBytesPerTrigger": size}


def account_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                   bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Account rows from Parquet files landing in a folder, oldest file first.

    `event_time` is loaded_at as an instant, the type Spark's watermarks and time windows
    take. It reads the clock as UTC, so windows start on the local hour and day in any session
    time zone; they are turned back into local times on output. Files of any age are read.
    """
    rows = (
        spark.readStream.schema(S.STORED_SCHEMA)
        .options(**_batch_limit(files_per_batch, bytes_per_batch))
        .option("maxFileAge", _ANY_AGE)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )
    return rows.withColumn("event_time", E.clock_to_instant(F.col("loaded_at")))


def _run(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _merge_by_keys(updates: DataFrame, path: str, keys: list[str], version: int) -> None:
    """Version N: the rows of version N-1 whose keys were not updated, plus the updates."""
    current = read_current(updates.sparkSession, path, before=version)
    updates = updates.persist()  # read twice; a batch's updates are a few counts
    try:
        merged = updates if current is None else current.join(
            updates.select(*keys), keys, "left_anti"
        ).unionByName(updates)
        replace_version(merged, path, version)
    finally:
        updates.unpersist()


# --- headline KPIs --------------------------------------------------------------------

def start_churn_kpis(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the running row and churned-row counts; each batch replaces the result table."""
    counts = stream.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("churn") == F.lit(S.CHURN_YES)).alias("churned_customers"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: replace_version(df, out, batch_id)
    )
    return _run(writer, checkpoint, trigger)


def read_churn_kpis(spark: SparkSession, out: str) -> DataFrame:
    current = read_current(spark, out)
    rate = F.try_divide(F.col("churned_customers").cast("double"), F.col("total_customers").cast("double"))
    return current.select(
        F.col("total_customers").cast("bigint"),
        F.col("churned_customers").cast("bigint"),
        rate.alias("churn_rate"),
        F.round(rate * F.lit(100.0), 2).alias("churn_pct"),
    )


# --- daily KPIs, late rows dropped ----------------------------------------------------

def start_daily_kpis(stream: DataFrame, out: str, checkpoint: str, late_after_days: int = 2,
                     trigger: dict | None = None) -> StreamingQuery:
    """Daily KPIs counting only rows loaded before midnight `late_after_days` after their day.

    Rows are counted per extract day and per load day (a one-day window on loaded_at).
    Since a counted row loads before its day's deadline, a day is final once the
    watermark on loaded_at passes that deadline; its windows then leave the state store.
    The result does not depend on where batches start and end.
    """
    deadline = E.day_start(F.date_add("extract_date", late_after_days))
    counted = stream.where(F.col("loaded_at") < deadline)
    partial = (
        counted.withWatermark("event_time", "1 hour")
        .groupBy("extract_date", F.window("event_time", "1 day").alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("churn") == F.lit(S.CHURN_YES)).alias("churned"),
        )
        .select("extract_date", F.col("load_day.start").cast("timestamp_ntz").alias("load_day"), "customers", "churned")
    )
    writer = partial.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _merge_by_keys(df, out, ["extract_date", "load_day"], batch_id)
    )
    return _run(writer, checkpoint, trigger)


def read_daily_kpis(spark: SparkSession, out: str) -> DataFrame:
    partial = read_current(spark, out)
    return (
        partial.groupBy("extract_date")
        .agg(F.sum("customers").cast("bigint").alias("customers"), F.sum("churned").cast("bigint").alias("churned"))
        .withColumn("churn_rate", F.col("churned").cast("double") / F.col("customers").cast("double"))
    )


# --- hourly loads ---------------------------------------------------------------------

def start_hourly_loads(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows and churned rows per clock hour of loaded_at, as tumbling one-hour windows."""
    hourly = (
        stream.withWatermark("event_time", "1 hour")
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("churn") == F.lit(S.CHURN_YES)).alias("churned"),
        )
        .select(E.instant_to_clock(F.col("w.start")).alias("window_start"), "row_count", "churned")
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _merge_by_keys(df, out, ["window_start"], batch_id)
    )
    return _run(writer, checkpoint, trigger)


def read_hourly_loads(spark: SparkSession, out: str) -> DataFrame:
    return read_current(spark, out).select(
        F.col("window_start").cast("timestamp_ntz"), F.col("row_count").cast("bigint"), F.col("churned").cast("bigint")
    )


# --- current accounts -----------------------------------------------------------------

def start_latest_accounts(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          compact_every: int = 20) -> StreamingQuery:
    """Upsert each batch into the current-accounts table keyed by customer_id.

    A batch writes its own customers only; the whole table is rewritten once every
    `compact_every` batches.
    """
    rows = stream.drop("event_time")
    writer = rows.writeStream.foreachBatch(
        lambda df, batch_id: write_changes(df, out, batch_id, compact_every=compact_every)
    )
    return _run(writer, checkpoint, trigger)


def read_latest_accounts(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, out).select(*S.STORED_COLUMNS)


# --- delivery files -------------------------------------------------------------------

def feed_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                     bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Lines of the files landing in the delivery folder, with each line's file and block.

    Lines split at '\\n' only, so a carriage return stays part of its line.
    """
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .options(**_batch_limit(files_per_batch, bytes_per_batch))
        .option("maxFileAge", _ANY_AGE)
        .option("recursiveFileLookup", True)
        .load(landing)
    )
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def number_lines(batch: DataFrame, root_uri: str) -> DataFrame:
    """Give each line its 1-based number within its file and its path relative to the folder.

    Within a read block, rows keep file order, so a row's index in its block follows
    from monotonically_increasing_id. Earlier blocks of the same file supply an offset
    from one small count per block.
    """
    tagged = batch.withColumn("_id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(blocks.select("file_path", "block_start", "_first", "_offset"),
                           ["file_path", "block_start"])
    # Hadoop writes a local path as file:/ or file:///, depending on how it was given.
    prefix = re.sub("^file:/+", "file:/", root_uri.rstrip("/")) + "/"
    path = F.regexp_replace("file_path", "^file:/+", "file:/")
    return numbered.select(
        F.when(path.startswith(prefix), F.substring(path, F.lit(len(prefix) + 1), F.length(path)))
        .otherwise(F.col("file_path")).alias("file_name"),
        (F.col("_id") - F.col("_first") + F.col("_offset") + 1).cast("int").alias("line_no"),
        "line",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def ingest_batch(lines: DataFrame, accounts: str, quarantined: str, batch_id: int) -> None:
    """Parse one batch of delivered lines; append typed rows and quarantined lines.

    Both tables are partitioned by a batch column (typed rows under extract_date first);
    dynamic partition overwrite replaces only this batch's partitions, so a replayed
    batch writes the same files again instead of adding a second copy.
    """
    parsed = feed.parse_feed(lines)
    typed = feed.typed_rows(parsed).withColumn("batch_id", F.lit(batch_id))
    bad = feed.quarantine(parsed).withColumn("batch_id", F.lit(batch_id))
    for df, path, parts in ((typed, accounts, ["extract_date", "batch_id"]), (bad, quarantined, ["batch_id"])):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(path))


def start_feed_ingest(spark: SparkSession, landing: str, accounts: str, quarantined: str, checkpoint: str,
                      files_per_batch: int | None = None, trigger: dict | None = None,
                      bytes_per_batch: int = BATCH_BYTES) -> StreamingQuery:
    """Ingest delivery files as they land: each file once, typed rows and quarantine appended."""
    fs, root = filesystem(spark, landing)
    root_uri = fs.makeQualified(root).toUri().toString()

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, root_uri).persist()  # one batch, read for headers, rows and quarantine
        try:
            ingest_batch(lines, accounts, quarantined, batch_id)
        finally:
            lines.unpersist()

    writer = feed_file_stream(spark, landing, files_per_batch, bytes_per_batch).writeStream.foreachBatch(handle)
    return _run(writer, checkpoint, trigger)


def read_feed_accounts(spark: SparkSession, accounts: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(accounts).select(*feed.INGEST_COLUMNS)
