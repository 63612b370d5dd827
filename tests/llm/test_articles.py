import random
import re
import time
from itertools import combinations
from os.path import commonprefix

from retention.llm import articles
from retention.llm.articles import extract, page_lines, shared_lines

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; <i>line</i> {n}</h1><p><b>First
  part<br>more<p>Second &lt;b&gt;<div class="ad">Buy</div><p>Last {n}</article>
<section id="comments"><p>I disagree</section><form><p>Name</form><footer>&copy; host</footer></body></html>"""


def test_article_of_marked_pages(spark):
    pages = [(k, f"http://h.example.org/en/{k}?x=1", PAGE.format(n=k // 2)) for k in range(20)]
    pages += [(90, None, None), (91, "not a url", ""), (92, "http://h.example.org/en/3", "<p>cut off in a ta"), (92, None, "<b>")]
    got = extract(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    text = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(pages)
    assert all(text[k] == f"Head & line {k // 2}\nFirst part more\nSecond <b>\nLast {k // 2}" for k in range(20))
    assert text[90] == text[91] == ""
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_without_marks_lose_what_neighbours_share(spark):
    page = "<div>Daily News</div><div>{0} came to town on Monday</div><p>{0} again</p><div>All rights reserved</div>"
    pages = [(f"http://h.org/{name}", page.format(name)) for name in ("one", "two")]
    got = extract(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r["url"][-3:]: (r["text"], r["corrected"]) for r in got} == {name: (f"{name} came to town on Monday\n{name} again", 0) for name in ("one", "two")}


def test_copies_without_marks_keep_their_article(spark):
    page = "<div>Daily News</div><p>{0} came to town on Monday.<p>{0} left again.<p>Read {1} times</p><div>All rights reserved</div>"
    copies = {"Ann": 1, "Bob": 2, "Cid": 40, "Dan": 1}
    pages = [(name, f"http{'s' * (k % 2)}://h.example.org/{name}?from={k}", page.format(name, k)) for name, n in copies.items() for k in range(n)]
    pages += [("Eve", f"http://only.example.org/{k}", "<p>Eve came alone.") for k in range(2)]
    got = extract(spark.createDataFrame(pages, "name string, url string, html string").coalesce(1)).collect()
    assert len(got) == len(pages)
    for r in got:
        kept = [line for line in r["text"].split("\n") if not line.startswith("Read ")]
        assert kept == (["Eve came alone."] if r["name"] == "Eve" else [f"{r['name']} came to town on Monday.", f"{r['name']} left again."])


def brute_force(pages):
    """Each page's text by looking at all pages of its host: (url, html) without markup."""
    parsed = [(re.sub(r"^\w+://|[?#].*$", "", url or ""), [line for line, _ in page_lines(html)]) for url, html in pages]
    longest = lambda lines: sorted({*lines}, key=lambda line: (-len(line), line))[:3]
    texts = []
    for address, lines in parsed:
        host = address.split("/")[0]
        groups = {}
        for other, theirs in parsed:
            if other.split("/")[0] == host:
                key = tuple(longest(theirs))
                groups[key] = min(groups.get(key, (other, theirs)), (other, theirs), key=lambda page: page[0])
        ordered = sorted(groups.items(), key=lambda item: item[1][0])
        place = [key for key, _ in ordered].index(tuple(longest(lines)))
        near = [ordered[k][1] for k in (place - 1, place + 1) if 0 <= k < len(ordered)]
        near.sort(key=lambda page: (-len(commonprefix([page[0], address])), page[0]))
        shared = shared_lines(lines, near[0][1]) if near else set()
        texts.append("\n".join(line for k, line in enumerate(lines) if k not in shared))
    return texts


def test_texts_do_not_depend_on_partitions(spark):
    # Made-up pages without marks, on a large host, a small one and no host at all, with copies.
    rng = random.Random(4)
    html = "<div>Site {0}</div><div>Menu</div><p>{1} went to the market this morning.<p>{1} and the others came home late.<p>The {1} story ends here today.<div>Contact</div>"
    hosts = ["big.org"] * 6 + ["small.org", None]
    pages = []
    for k in range(150):
        host, name = rng.choice(hosts), f"Writer{k % 110}"
        pages.append((host and f"https://{host}/{rng.choice('abc')}/{k:03}?x={k}", html.format(host, name)))
    pages = [(url, page) for url, page in pages if url] + [(None, html.format(None, "Nobody"))] * 3
    expected = sorted(zip([url or "" for url, _ in pages], brute_force(pages)))
    table = spark.createDataFrame(pages, "url string, html string")
    for partitions in (1, 8, 60):
        got = extract(table.repartition(partitions)).collect()
        assert sorted((r["url"] or "", r["text"]) for r in got) == expected


def test_time_stays_short_on_equal_lines_and_broken_tags():
    start = time.process_time()
    x, n = ["x"] * 5000, 10_000
    assert len(shared_lines(["a", *x, "b", *x, "c"], ["d", *x[:4000], "e", *x, *x[:1000], "f"])) == n
    for broken in ("<a ", "<a href='", "<!-- ", "</", "&amp", "<a <b>"):
        page_lines(f"<p>Text</p>{broken * (100_000 // len(broken))}")
    assert time.process_time() - start < 7


def test_shared_lines_are_a_longest_common_subsequence(monkeypatch):
    rng = random.Random(9)
    for k in range(300):
        monkeypatch.setattr(articles, "_MOST_BITS", 4 if k % 2 else 1 << 20)
        a, b = ([rng.choice("xyz") for _ in range(rng.randrange(8))] for _ in range(2))
        is_part = lambda part: all(x in rest for rest in [iter(b)] for x in part)
        longest = max(n for n in range(len(a) + 1) for part in combinations(a, n) if is_part(part))
        found = [a[k] for k in sorted(shared_lines(a, b))]
        assert len(found) == longest and is_part(found)
