"""Readers for the Parquet tables a job runs over, and the job's shared work folder."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

from retention import schema as S


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber account table with its declared schema: 22 record fields and 2 load columns.

    The schema is given rather than inferred, so the read binds every column by name and
    type and the scan reads only the columns a query uses.
    """
    return spark.read.schema(S.STORED_SCHEMA).parquet(table_path(data_dir, "subscriber_accounts"))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the files in the account delivery folder: file_name, line_no, line, received_at."""
    return read_table(spark, data_dir, "account_feed_lines")


def read_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    On a cluster the setting must be present. Only in local mode, where the machine's
    own disk is the shared disk, is a fresh temporary folder set when it is missing.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retention-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's own tables, under the cluster's shared checkpoint folder.

    The folder `spark.checkpoint.dir` names is used as it is, so a later session finds the
    tables again. (The context's own checkpoint folder below it is new in every session.)
    """
    root = checkpoint_root(spark)
    return posixpath.join((spark.conf.get("spark.checkpoint.dir", None) or root).rstrip("/"), "retention", *parts)


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A job folder specific to one input data folder, so runs over different inputs never mix."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, f"{posixpath.basename(data_dir.rstrip('/'))}-{tag}", *parts)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = filesystem(spark, path)
    return fs.exists(hadoop_path)
