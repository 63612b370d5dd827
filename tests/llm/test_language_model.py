import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from retention.llm.elias_fano import EliasFano
from retention.llm.language_model import _dealt, _keys, score
from retention.llm.text import hashes


@pytest.mark.parametrize(("low_bits", "size"), [(1, 50), (7, 3000), (32, 3000), (58, 3000), (20, 1), (20, 0)])
def test_sequence_finds_its_numbers_and_no_others(low_bits, size):
    rng = np.random.default_rng(low_bits)
    top = 1 << min(63, low_bits + 12)
    values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
    asked = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64), values + np.uint64(1)])
    places = {v: k for k, v in enumerate(values.tolist())}
    assert EliasFano(values, low_bits).find(asked).tolist() == [places.get(v, -1) for v in asked.tolist()]


def brute(rows):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda text: [*(text or "").encode().lower().split(), b" end"]
    single, runs, after, kinds = Counter(), Counter(), Counter(), Counter()

    def contexts(text):
        """Each token with what stands before it: at most two tokens, the start among them."""
        line = [b" start", *tokens(text)]
        return [(tuple(line[max(0, k - 2) : k]), line[k]) for k in range(1, len(line))]

    for i, text in rows:
        if not held(i):
            single.update(tokens(text))
            runs.update((before[-n:], b) for before, b in contexts(text) for n in range(1, len(before) + 1))
    for (before, _), n in runs.items():
        after[before] += n
        kinds[before] += 1
    n, v = single.total(), len(single)

    def chance(before, b):
        if not before:
            return (single[b] + 1) / (n + v + 1)
        shorter = chance(before[1:], b)
        return (max(runs[before, b] - 0.75, 0) + 0.75 * kinds[before] * shorter) / after[before] if after[before] else shorter

    out = {}
    for i, text in rows:
        base, total = (sum(math.log10(chance(before[:most], b)) for before, b in contexts(text)) for most in (0, 2))
        out[i, text] = held(i), len(tokens(text)), sum(single[b] > 0 for b in tokens(text)), n, base, total
    return out


def test_scores_match_brute_force(make_docs, monkeypatch):
    monkeypatch.setattr("retention.llm.exchange.pieces", lambda docs, least_bytes: 5)
    rng = random.Random(6)
    steps = [int(rng.paretovariate(0.7)) for _ in range(4000)]
    words = [f"W{a if k % 3 == 0 else steps[k - k % 3] * 7 + k % 3}" for k, a in enumerate(steps)]  # the next two mostly follow from the first
    rows = [(i, " ".join(words[k : k + rng.randrange(60)])) for i, k in enumerate(rng.randrange(4000) for _ in range(150))]
    rows += [(900, None), (901, ""), (None, "W1 w2"), (902, "never seen"), (903, "w1 " * 5000)]
    want = brute(rows)
    got = score(make_docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        *exact, base, total = want[r["doc_id"], r["text"]]
        assert [r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]] == exact
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(total, abs=0.03 * r["n_tokens"])
    held = [r for r in got if r["held_out"] and r["n_tokens"] > 5]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_common_words_are_split_over_shards(make_docs, monkeypatch):
    monkeypatch.setattr("retention.llm.exchange.pieces", lambda docs, least_bytes: 8)
    rng = random.Random(3)
    rows = [(i, " ".join(f"the w{rng.randrange(900)}" for _ in range(rng.randrange(1, 60)))) for i in range(200)]
    want, got = brute(rows), score(make_docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        *exact, base, total = want[r["doc_id"], r["text"]]
        assert [r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]] == exact
        assert (r["base_score"], r["score"]) == (pytest.approx(base), pytest.approx(total, abs=0.03 * r["n_tokens"]))

    words = np.sort(hashes([b"the", *(b"w%d" % k for k in range(900))]))
    the = np.searchsorted(words, hashes([b"the"]))[0]
    pairs = _keys(np.full(900, the), np.sort(hashes([b"w%d" % k for k in range(900)]) >> np.uint64(32)))
    dealt = [len(below) for _, _, below, _ in _dealt((words[[the]], np.array([0.5])), words, pairs, pairs[:0], 8)]
    assert sum(dealt) == 900 and max(dealt) < 300


def test_two_words_before_tell_what_follows(make_docs):
    held = next(i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 7 == 2)
    rows = [(i, "red sky morning" if i % 2 else "blue sky evening") for i in range(100)]
    rows += [(held, "red sky morning"), (None, "none"), (held, "red sky evening")]
    score_of = {r["text"]: r["score"] for r in score(make_docs(rows)).collect() if r["doc_id"] == held}
    assert score_of["red sky morning"] > score_of["red sky evening"] + 1


def test_empty_table(make_docs):
    assert score(make_docs([])).count() == 0
