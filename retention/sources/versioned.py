"""A keyed table kept as numbered versions, for upserts without a table format.

Version N lives in `<path>/version=N/` and is complete once Spark has written its
`_SUCCESS` marker; readers take the newest complete one. An upsert writes only the rows it
brings, to `<path>/changes=N/`, and readers merge the newest version with the changes after
it. A streaming batch numbers its changes by its batch id, so a replayed batch writes the
same changes again.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators.prepare import latest_per_key
from retention.sources.tables import filesystem


def _committed(spark: SparkSession, path: str, kind: str) -> list[int]:
    fs, root = filesystem(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = re.fullmatch(rf"{kind}=(\d+)", status.getPath().getName())
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions under `path`, ascending."""
    return _committed(spark, path, "version")


def _next_version(spark: SparkSession, path: str) -> int:
    return max(committed_versions(spark, path), default=-1) + 1


def version_path(path: str, version: int) -> str:
    return posixpath.join(path, f"version={version}")


def _changes_path(path: str, batch: int) -> str:
    return posixpath.join(path, f"changes={batch}")


def read_current(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (below `before` when given), or None if there is none."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


def write_changes(updates: DataFrame, path: str, batch: int, key: str = "customer_id",
                  order: list[str] = ["extract_date", "loaded_at"], compact_every: int = 20) -> None:
    """Add a batch to the keyed table by writing its own latest rows only, to `<path>/changes=N/`.

    Readers merge the newest version with the changes after it (`read_merged`). Every
    `compact_every` batches the merged table is written as a version, which bounds what they
    merge. A replayed batch writes the same changes, and the same version, again.
    """
    latest_per_key(updates, key, order).write.mode("overwrite").parquet(_changes_path(path, batch))
    if (batch + 1) % compact_every == 0:
        replace_version(read_merged(updates.sparkSession, path, key, order, batch), path, batch)


def read_merged(spark: SparkSession, path: str, key: str = "customer_id",
                order: list[str] = ["extract_date", "loaded_at"], batch: int | None = None,
                columns: Sequence[str] = ("*",)) -> DataFrame:
    """The keyed table after `batch` (by default the newest): the version before it and all changes since.

    `columns` must hold the key and the order; only they are read and merged.
    """
    versions = [v for v in committed_versions(spark, path) if batch is None or v < batch]
    base = versions[-1] if versions else -1
    since = [n for n in _committed(spark, path, "changes") if n > base and (batch is None or n <= batch)]
    paths = [version_path(path, base)] * (base >= 0) + [_changes_path(path, n) for n in since]
    rows = spark.read.parquet(*paths).select(*columns)
    return latest_per_key(rows, key, order) if since else rows


def upsert_latest(updates: DataFrame, path: str, key: str = "customer_id",
                  order: list[str] = ["extract_date", "loaded_at"], compact_every: int = 20) -> DataFrame:
    """Add to the keyed table the latest row per key of `updates`, where it is newer than the one the table holds.

    Only these rows are written, as the table's next changes, so a rerun over the same rows adds none. A row
    for an older extract never replaces a newer one, whatever order the updates arrive in.

    Returns the latest row per key of `updates`, whatever the table holds. The first upsert writes just
    these rows, so they are read back and not sought again.
    """
    spark = updates.sparkSession
    done = committed_versions(spark, path) + _committed(spark, path, "changes")
    if not done:
        write_changes(updates, path, 0, key, order, compact_every)
        return spark.read.schema(updates.schema).parquet(_changes_path(path, 0))
    latest = latest_per_key(updates, key, order)
    held = read_merged(spark, path, key, order, columns=[key, *order]).select(key, F.struct(*order).alias("_held"))
    newer = F.col("_held").isNull() | (F.struct(*order) > F.col("_held"))
    added = latest.join(held, key, "left").where(newer).select(updates.columns)
    write_changes(added, path, max(done) + 1, key, order, compact_every)
    return latest


def save_model(model, spark: SparkSession, path: str) -> None:
    """Save a fitted MLlib model as the next version under `path`."""
    target = version_path(path, _next_version(spark, path))
    model.write().save(target)
    fs, done = filesystem(spark, posixpath.join(target, "_SUCCESS"))
    fs.create(done).close()


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The newest model saved under `path`."""
    return PipelineModel.load(version_path(path, committed_versions(spark, path)[-1]))


def replace_version(df: DataFrame, path: str, version: int, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as version `version`, replacing a partial or earlier write of it."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(version_path(path, version))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the table's next version and return it read back.

    Readers see the earlier version until this one is complete, so a job that fails midway
    leaves the table as it was, and rows returned by an earlier run can still be read.
    """
    version = _next_version(df.sparkSession, path)
    replace_version(df, path, version, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version_path(path, version)).select(df.columns)
