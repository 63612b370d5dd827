import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, spread over a few partitions."""

    def make(rows):
        full = [(i, text, "en", f"src{k % 3}", None if text is None else len(text)) for k, (i, text) in enumerate(rows)]
        return spark.createDataFrame(full, DOCUMENT).repartition(3)

    return make
