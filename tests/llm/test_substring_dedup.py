import random

import pytest

from retention.llm.substring_dedup import drop_repeated_passages


def brute(rows, window):
    seen, gone = set(), {}
    rows = sorted(rows, key=lambda x: (x[0] is None, x[0], x[1] or ""))
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        hit = set()
        for s in range(len(words) - window + 1):
            kind = tuple(words[s : s + window])
            if kind in seen:
                hit |= {*range(s, s + window)}
            seen.add(kind)
        out.append((i, b" ".join(w for k, w in enumerate(words) if k not in hit).decode(), len(words), len(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "bits"), [(20, 1 << 15), (7, 1 << 9)])
def test_matches_brute_force(make_docs, window, bits):
    rng = random.Random(window)
    words = [f"w{k}" for k in range(60)] + ["é", " x"]
    passages = [[rng.choice(words) for _ in range(rng.randrange(15, 60))] for _ in range(8)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(6)):
            part = rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(25)]
            text += part[rng.randrange(5) :]
        rows.append((i * 7 % 150, rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(900, "same " * 100), (901, "same " * 100), (None, rows[0][1]), (None, None), (902, ""), (902, rows[3][1]), (902, rows[3][1])]
    got = drop_repeated_passages(make_docs(rows), window, bits).select("doc_id", "text", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, window)


def test_empty_table(make_docs):
    assert drop_repeated_passages(make_docs([]), filter_bits=512).count() == 0
