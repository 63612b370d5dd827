import random
import re

from retention.llm.decontamination import drop_contaminated, find_items

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window=13):
    out = []
    for i, text in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            for s in range(max(1, len(theirs) - window + 1)) if theirs else ():
                part = theirs[s : s + window]
                for k in range(len(own) - len(part) + 1):
                    if own[k : k + len(part)] == part:
                        hit |= {*range(k, k + len(part))}
                        names |= {str(item_id)} - {"None"}
        out.append((i, len(own), len(hit), sorted(names), 0 < len(own) <= 20 * len(hit)))
    return sorted(out, key=str)


def test_matches_brute_force(spark, make_docs):
    rng = random.Random(4)
    vocabulary = ["The", "of", "Éa", "ün", "7", "x", "why", "not"]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(k, " ".join(say(n))) for k, n in enumerate([13, 14, 30, 60, 12, 9, 8, 13])]
    items += [(90, "?!"), (91, None), (3, items[0][1]), (None, items[1][1]), (92, "nowhere")]
    docs = []
    for i in range(80):
        text = say(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            part = words(rng.choice(items[:8])[1])
            text += part[rng.randrange(3) : rng.choice([None, -1])] + say(rng.randrange(200))
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(200, None), (201, ""), (None, items[2][1]), (202, items[0][1].upper()), (202, items[0][1].upper()), (202, "clean")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items)
    got = find_items(make_docs(docs), table, filter_bits=512).drop("text_key").collect()
    assert sorted(map(tuple, got), key=str) == want
    assert any(row[-1] for row in want) and any(row[2] and not row[-1] for row in want)
    kept = drop_contaminated(make_docs(docs), table).collect()
    assert len(kept) == sum(not row[-1] for row in want)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in find_items(make_docs([(1, "a b")]), none).collect()] == [0]
    assert find_items(make_docs([]), none).count() == 0
