import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retention.llm import alignment
from retention.llm.alignment import Sparse, align, product, with_corpus_counts

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spelled(texts):
    """(id, bytes) of all tokens of both tokenizers for each text, by the tokenizers' own libraries."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    shown = {}
    for byte, text in enumerate(bytes([k]) for k in range(256)):
        if byte < 128:
            shown[a.id_to_token(a.encode(text.decode(), add_special_tokens=False).ids[0])] = text
    for point in range(128, 0x800):  # two bytes each, so the first and second characters name them
        entry = "".join(a.id_to_token(k) for k in a.encode(chr(point), add_special_tokens=False).ids)
        shown |= {c: bytes([x]) for c, x in zip(entry, chr(point).encode(), strict=True)}
    for point in (0x800, 0x1000, 0x2010, 0x3010, 0x4010, 0x5010, 0x6010, 0x7010, 0x8010, 0x9010, 0xA010, 0xB010, 0xC010, 0xE010, 0xF010, 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000):
        entry = "".join(a.id_to_token(k) for k in a.encode(chr(point), add_special_tokens=False).ids)
        shown |= {c: bytes([x]) for c, x in zip(entry, chr(point).encode(), strict=True)}
    for text in texts:
        text = text or ""
        left = [(k, b"".join(shown[c] for c in a.id_to_token(k))) for k in a.encode(f" {text}", add_special_tokens=False).ids]
        right = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)]
        same = all(b"".join(piece for _, piece in side) == f" {text}".encode() for side in (left, right))
        yield (left, right) if text and same else ([], [])


def brute(texts):
    held, rows = Counter(), []
    for left, right in spelled(texts):
        ends = []
        for side in (left, right):
            ends.append(np.cumsum([len(piece) for _, piece in side]).tolist())
        links, at = [], 0
        for i, (a, piece) in enumerate(left):
            start = ends[0][i] - len(piece)
            links += [(a, b) for j, (b, other) in enumerate(right) if ends[1][j] - len(other) < ends[0][i] and start < ends[1][j]]
        groups = []
        for cut in sorted({*ends[0]} & {*ends[1]}):
            groups.append("|".join(",".join(str(k) for (k, _), end in zip(side, own, strict=True) if at < end <= cut) for side, own in zip((left, right), ends, strict=True)))
            at = cut
        held.update({*links})
        rows.append((len(left), len(right), len(groups), len(links), ";".join(groups), links))
    highest = defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    return [(*row[:5], sum(held[link] == highest[link[0]] for link in row[5]), sum(held[link] for link in row[5])) for row in rows]


def test_against_all_pairs_of_tokens(spark, make_docs, monkeypatch):
    monkeypatch.setattr(alignment, "_BUNDLE", 200)  # so that there are several
    pick = random.Random(3)
    words = ["naïve", "don't", "hello", "  ", "\n", "汉字", "👍", "<s>", "<|endoftext|>", "2024", "international", "<0x41>", "—", "ﬁ", "ñandú", "\x00", "é"]
    texts = ["", None, " ", "x▁y", "a" * 3000, *(" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(60))]
    docs = make_docs([*enumerate(texts), (5, texts[5])])
    found = with_corpus_counts(align(docs, A, B), docs).collect()
    expected = brute([*texts, texts[5]])
    names = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert sorted((row["doc_id"], *(row[name] for name in names)) for row in found) == sorted(zip([*range(len(texts)), 5], *zip(*expected, strict=True), strict=True))


def test_long_texts_are_aligned_in_blocks(spark, make_docs, monkeypatch):
    docs = make_docs([(k, "Hello — naïve world " * 50 * k) for k in range(5)])
    whole = align(docs, A, B).collect()
    a, b = (load(open(path, "rb").read()) for load, path in ((alignment._byte_level, A), (alignment._piece_model, B)))
    monkeypatch.setattr(alignment, "_BLOCK", 64)
    for row in whole:
        text = "Hello — naïve world " * 50 * row["doc_id"]
        again = alignment._align(alignment.pa.array([row["doc_id"]]), alignment.pa.array([text]), a, b).to_pylist()[0]
        assert again == {name: bytes(value) if isinstance(value, bytearray) else value for name, value in row.asDict().items()}


def test_product_of_any_matrices():
    pick = np.random.default_rng(5)
    for _ in range(50):
        left, right = pick.random((7, 9)) < 0.3, pick.random((9, 5)) < 0.3
        sparse = [Sparse(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (left, right)]
        found, expected = product(*sparse), (left.astype(int) @ right.astype(int)) > 0
        assert found.starts.tolist() == np.append(0, np.cumsum(expected.sum(1))).tolist()
        assert found.columns.tolist() == np.nonzero(expected)[1].tolist()


def test_empty_table(spark, make_docs):
    docs = make_docs([])
    assert with_corpus_counts(align(docs, A, B), docs).collect() == []


def test_a_bundles_pairs_are_counted_once(spark, make_docs):
    # Totals, highest counts and answers all come from the pairs that each bundle sends, so these are made once.
    docs = make_docs([(k, f"hello world {k}") for k in range(5)])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after the run
    try:
        plan = with_corpus_counts(align(docs, A, B), docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [plan.count(f"{node} ") for node in ("MapInArrow", "FlatMapGroupsInArrow", "FlatMapCoGroupsInArrow")] == [1, 1, 1]
