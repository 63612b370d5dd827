"""Ready-made runs of the text operators over the tables of a data folder: `f(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import (
    alignment, articles, decontamination, exact_dedup, language_model, line_dedup, mixing, packing, quality, simhash_dedup, substring_dedup,
    token_counts)
from retention.sources.tables import dataset_dir, read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines that five or more documents share stay in one only."""
    done = line_dedup.drop_repeated_lines(_texts(spark, data_dir))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in test items, in which ones, and whether it has to go."""
    found = decontamination.find_items(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    groups = simhash_dedup.components(_texts(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 20 words or more stay at their first place only."""
    done = substring_dedup.drop_repeated_passages(_texts(spark, data_dir))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    return exact_dedup.exact_groups(_texts(spark, data_dir)).withColumnRenamed("digest", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document reads, by a model fitted to the labelled ones."""
    return quality.score(_texts(spark, data_dir), read_table(spark, data_dir, "labels")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's length in tokens; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    return token_counts.count_tokens(_texts(spark, data_dir), path, dataset_dir(spark, data_dir, "token_counts")).drop("text")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = articles.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus, beside its words taken one by one."""
    return language_model.score(_texts(spark, data_dir)).drop("text")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a word-piece tokenizer's tokens align in each document, and how common its links are."""
    docs = _texts(spark, data_dir)
    aligned = alignment.align(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.with_corpus_counts(aligned.select("*", digest).drop("groups"), docs)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes when all are packed into training sequences without padding."""
    packed = packing.pack(_texts(spark, data_dir), _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
