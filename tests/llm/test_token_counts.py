import os

import pytest
from pyspark.sql import functions as F

from retention.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "Hello  World\n\nagain", "Hello World again", "don't <|endoftext|> stop<|endoftext|>now", "Ünï ́ côde 你好 🙂", "x" * 40000, "a b " * 3000]


def expected(path, text):
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_file=path).encode(text))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_the_library_s_and_reused(make_docs, tmp_path, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), str(tmp_path / "cache")
    docs = make_docs([*enumerate(TEXTS), (3, TEXTS[3]), (None, "null id")]).withColumn("n_tokens", F.lit("old"))
    for _ in range(2):
        got = count_tokens(docs, path, cache).collect()
        assert len(got) == len(TEXTS) + 2
        for row in got:
            text = row["text"] or ""
            assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), expected(path, text))
            assert row["over_limit"] == (row["n_tokens"] > 2048)
        rows = docs.sparkSession.read.parquet(cache)
        assert rows.count() == rows.select("content").distinct().count() <= len(TEXTS)
    assert count_tokens(make_docs([]), path, cache).count() == 0
