import random

from retention.llm.quality import held_out, score


def rows_and_labels(n):
    """Made-up prose, good if in plain sentences and bad if shouted or stuttered."""
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("abcdeorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(8, 120))]
        good = rng.random() < 0.8
        if good:
            text = ". ".join(" ".join(words[k : k + 9]).capitalize() for k in range(0, len(words), 9))
        else:
            text = "!! ".join(words).upper() if rng.random() < 0.5 else " ".join(" ".join([w] * 8) for w in words[:9])
        docs.append((i, text))
        if rng.random() < 0.5:
            labels.append((i, int(good)))
    return docs, labels


def test_held_out_documents_are_told_apart(spark, make_docs):
    docs, labels = rows_and_labels(900)
    docs += [(2000, None), (2001, ""), (None, "no id"), (0, docs[0][1])]
    table = spark.createDataFrame([*labels, (None, 1), (5, None), labels[0]], "doc_id long, quality int")
    got = score(make_docs(docs), table).collect()
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    truth = dict(labels)
    tested = [(r["predicted"], truth[r["doc_id"]]) for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 100 and sum(a == b for a, b in tested) >= 0.95 * len(tested)


def test_labels_count_outside_the_sample_of_all_documents(spark, make_docs):
    docs, labels = rows_and_labels(900)
    outside = {r["id"] for r in spark.range(900).where(f"pmod(xxhash64(id), {1 << 30}) > {(1 << 30) // 3}").collect()}
    table = spark.createDataFrame([(i, quality) for i, quality in labels if i in outside], "doc_id long, quality int")
    got = score(make_docs(docs), table, sample_rows=300).collect()
    truth = dict(labels)
    good, bad = ([r["score"] for r in got if truth.get(r["doc_id"]) == quality] for quality in (1, 0))
    assert sum(good) / len(good) > sum(bad) / len(bad) + 0.5


def test_no_labels_and_empty_table(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in score(make_docs([(1, "a")]), none).collect()] == [0.5]
    assert score(make_docs([]), none).count() == 0
