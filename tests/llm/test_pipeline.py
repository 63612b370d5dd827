"""Each stage of the corpus pipeline on its own, over rows with everything that can go wrong."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string"
LONG = "This line stands in many documents and is long enough to count."
ITEM = "what is the name of the river that runs through the old town by the sea"
ROWS = [
    *((k, f"{LONG}\nOwn words of document {k} {'abcdefg'[k]} follow here, {k * 7919} of them.", "en", "a") for k in range(7)),
    (10, None, None, None), (11, "", "en", "b"), (12, " \n\t", "en", "b"), (13, f"So, {ITEM}? Nobody knew.", "en", "b"),
    (14, "the same text in two documents, word for word and line for line", "en", "a"),
    (15, "the same text in two documents, word for word and line for line", "en", "b"),
    (16, "a repeated row with a few more words in it", "en", "b"), (16, "a repeated row with a few more words in it", "en", "b"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels without a single good document, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(0, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("i1", ITEM), ("i2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, None if row[1] is None else len(row[1]), "own", "own") for row in ROWS], DOCUMENT).repartition(3)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_empty_table_and_columns(spark, folder, docs, stage):
    done = stage(spark, docs.limit(0), folder)
    assert done.collect() == []
    made = ["size", "source_size", "target", "taken", "copies"] if stage is corpus_pipeline.mix_sources else []
    assert done.columns == [name for name in docs.columns if name not in made] + made


def ids(table):
    return sorted(row["doc_id"] for row in table.select("doc_id").collect())


def test_without_good_examples_nothing_is_rejected(spark, folder, docs):
    assert ids(corpus_pipeline.keep_good(spark, docs, folder)) == ids(docs)


def test_shared_lines_stay_in_the_last_document(spark, folder, docs):
    done = corpus_pipeline.drop_shared_lines(spark, docs, folder)
    assert ids(done) == ids(docs)
    assert ids(done.where(F.contains("text", F.lit(LONG)))) == [6]
    assert done.where("n_chars <> length(text)").count() == 0
    assert done.where("doc_id = 10").first()["n_chars"] in (None, 0)


def test_one_of_each_group_of_copies_stays(spark, folder, docs):
    kept = ids(corpus_pipeline.drop_near_copies(spark, docs, folder))
    assert 14 in kept and 15 not in kept
    assert len({10, 11, 12} & {*kept}) == 1  # texts without words are copies
    assert kept.count(16) == 1 and {13} < {*kept}


def test_documents_with_test_items_go(spark, folder, docs):
    assert ids(corpus_pipeline.drop_test_items(spark, docs, folder)) == [k for k in ids(docs) if k != 13]


def test_documents_without_words_are_not_mixed_in(spark, folder, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.where("copies not in (1, 2) or taken <> copies * size").count() == 0
    assert not {10, 11, 12} & {*ids(mixed)}
