import os

import pytest

import corpus_pipeline
from retention.llm import queries

COLUMNS = {
    queries.repeated_lines: "doc_id n_lines n_dropped kept_sha256",
    queries.benchmark_overlap: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.near_copies: "doc_id fingerprint component_id",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.exact_copies: "doc_id keep_id group_size kept text_sha256",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.source_mix: "doc_id size source_size target taken",
    queries.document_tokens: "doc_id n_bytes n_tokens over_limit",
    queries.page_articles: "page_id url text n_chars",
    queries.aligned_tokens: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    queries.document_likelihood: "doc_id held_out n_tokens n_known train_tokens base_score score",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_row_for_each_row_of_the_table(spark, query, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    result = query(spark, data)
    assert set(result.columns) == set(COLUMNS[query].split())
    table = "pages" if "page_id" in result.columns else "documents"
    assert result.count() == spark.read.parquet(f"{data}/{table}.parquet").count()


def test_packed_sequences_hold_every_document(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = queries.packed_sequences(spark, data)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    documents = spark.read.parquet(f"{data}/documents.parquet").count()
    assert packed.where("start = 0").count() == documents


def test_pipeline_keeps_the_documents_columns_and_drops_near_copies(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    mixed = corpus_pipeline.run(spark, data)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "source_size", "target", "taken", "copies"]
    ids = [row["doc_id"] for row in mixed.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids))
