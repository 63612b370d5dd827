import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retention.llm.packing import pack

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", None, " \n\t", "Don't panic, 42 times!", "naïve ÉTÉ — 汉字", "a<|endoftext|>b", "x" * 5000, "one two three " * 3000, "one two", "one two"]


@pytest.fixture(scope="module")
def packed(spark, make_docs):
    return pack(make_docs([*enumerate(TEXTS), (3, "same id again")]), WORDS).collect()


def test_pieces_give_each_document_back(packed):
    library = Tokenizer.from_file(WORDS)
    expected = {(k, *library.encode(text or "", add_special_tokens=False).ids, 1) for k, text in [*enumerate(TEXTS), (3, "same id again")]}
    documents = defaultdict(list)
    for row in packed:
        documents[row["doc_id"], row["doc_tokens"]].append(row)
    found = set()
    for (k, size), pieces in documents.items():
        pieces.sort(key=lambda row: row["start"])
        assert [row["start"] for row in pieces] == np.cumsum([0, *(row["length"] for row in pieces)])[:-1].tolist()
        ids = np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4")
        assert len(ids) == size
        found.add((k, *ids.tolist()))
    assert found == expected


def test_each_piece_is_a_sequence_without_padding(packed):
    assert len({row["sequence_id"] for row in packed}) == len(packed)
    assert all(row["offset"] == 0 and row["length"] in {1 << k for k in range(12)} and len(row["ids"]) == 4 * row["length"] for row in packed)
    lengths = [row["length"] for row in sorted(packed, key=lambda row: row["sequence_id"])]
    assert lengths == sorted(lengths)


def test_empty_table_and_wrong_length(spark, make_docs):
    assert pack(make_docs([]), WORDS).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack(make_docs([]), WORDS, longest=1000)
