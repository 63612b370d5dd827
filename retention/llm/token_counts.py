"""Token counts of documents, kept in a cache so that no text is ever tokenized twice.

The cache is a Parquet table of (tokenizer, content, n_tokens), keyed by digests of the tokenizer's file and of
the content. Each run joins it, encodes the distinct contents it lacks and appends them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.encoding import encoder, ignores_white_space, text_slices

_AT_ONCE = 8 << 20  # bytes of text
_CACHE = "tokenizer string, content binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 2048) -> DataFrame:
    """`docs` with n_bytes, n_tokens and over_limit (more than `limit` tokens), replacing columns of those names.

    `tokenizer_file` is a .json file of the tokenizers library or a .model file of sentencepiece. No begin, end or
    other special tokens are added, and nothing is truncated; special strings inside a text are handled as the
    library does by default. `cache_dir` is a folder that all executors reach. A null text is empty. An empty
    table gives an empty table.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    is_json = tokenizer_file.endswith(".json")
    version = hashlib.sha256(model).hexdigest()

    text = F.coalesce(F.col("text"), F.lit(""))
    if is_json and ignores_white_space(model):
        text = F.regexp_replace(text, r"[ \t-\r]+", " ")
    made = {"n_bytes", "n_tokens", "over_limit"}
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns if name.lower() not in made)).alias("row"), text.alias("normal"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).withColumn("content", F.unhex(F.sha2("normal", 256)))

    # One row for each content leaves every task, however many copies a text has.
    texts = rows.groupBy("content").agg(F.any_value("normal").alias("normal"))
    known = _cached(spark, cache_dir, version)
    missing = texts if known is None else texts.join(known, "content", "left_anti")
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value, is_json)
        for batch in batches:
            for part in text_slices(batch["normal"], _AT_ONCE):
                yield pa.RecordBatch.from_arrays([batch["content"][part], pa.array(count(batch["normal"][part]))], ["content", "n_tokens"])

    missing.mapInArrow(encode, "content binary, n_tokens long").select(
        F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_dir)

    # Made anew, the key hides that the counts are dealt by content already. So both sides of the join are shuffled for
    # it, and Spark can split the copies of a text that a large part of all rows share.
    counts = _cached(spark, cache_dir, version).select(F.substring("content", 1, 32).alias("content"), "n_tokens")
    n_tokens = F.col("n_tokens")
    return rows.join(counts, "content").select("row.*", "n_bytes", "n_tokens", (n_tokens > limit).alias("over_limit"))


def _cached(spark, cache_dir: str, version: str) -> DataFrame | None:
    try:
        cache = spark.read.schema(_CACHE).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # Runs at the same time may have added the same content.
    return cache.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _counter(model: bytes, is_json: bool) -> Callable[[pa.Array], np.ndarray]:
    if is_json:
        encode = encoder(model)
        return lambda texts: np.diff(encode(texts)[1], prepend=0)
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return lambda texts: np.array([len(ids) for ids in pieces.encode(texts.to_pylist(), num_threads=1)], np.int64)
