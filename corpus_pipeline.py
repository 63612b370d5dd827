"""From crawled documents to a training mix, in stages that can be run and restarted one by one.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with their own columns; the last
one adds how often the mix repeats each document it takes. A null text counts as an empty one everywhere, an empty
table gives an empty table, and columns that a stage doesn't need pass through, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import decontamination, line_dedup, mixing, quality, simhash_dedup
from retention.sources.tables import dataset_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Without any good example in the labels nothing is rejected. Rows that repeat an id are judged one by one.
    """
    return quality.score(docs, read_table(spark, data_dir, "labels")).where("predicted = 1").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that five or more documents share from all but one of them, the one with the largest doc_id.

    Every document stays, even if no line does; n_chars is counted anew.
    """
    done = line_dedup.drop_repeated_lines(docs)
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id, and one of the rows that repeat it.

    All texts without words are copies of each other.
    """
    return simhash_dedup.keep_one_of_each(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items. Those without words stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that each source has its share of the mix.

    Adds size, source_size, target, taken and copies, in place of columns of those names. Documents without words
    aren't taken. A null source is one of its own.
    """
    mixed = mixing.mix(docs.drop("copies")).where("taken > 0")
    return mixed.withColumn("copies", (F.col("taken") / F.col("size")).cast("int"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written as Parquet to the shared folder and read again."""
    folder = dataset_dir(spark, data_dir, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
