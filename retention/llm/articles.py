"""HTML extraction: the article of a web page, found by comparing it with its nearest neighbour.

Pages of one host that are close by URL share their frame: menus, notices, footers. Copies of a page are put together
first, as they share its article too. What is left is ordered by host and path; each page is set beside the two next to
it, and loses the lines that it has in the same order as the one whose URL is more like its own.

The page's markup then corrects the result in three cases. Lines inside a marked article stay, even if the neighbour has
them too. With an article marked, lines outside it go. Lines in parts that never belong to an article (scripts, menus,
forms, and parts named so) go. `corrected` counts the lines that this changes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.operators.ranking import row_number_global

_ARTICLE, _OTHER, _FRAME = range(3)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NEVER = set("script style noscript template head title nav aside footer form button select textarea iframe object svg canvas dialog menu".split())
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|side-?bar|footer|header|masthead|breadcrumbs?|cookies?|consent|notice|"
    r"pop-?up|modal|newsletter|subscribe|share|sharing|social|related|recommended|comments?|replies|respond|disqus\w*|login|search)(?:$|[\s_-])", re.I)
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}


class _Lines(HTMLParser):
    """The text blocks of a page, one line each, with the part of the page that they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._text: list[str] = []
        self._open: list[tuple[str, int]] = [("", _OTHER)]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        part = self._part(tag, dict(attrs))
        if tag in _INLINE and part == self._open[-1][1]:
            return
        self.end_line()
        while self._open[-1][0] == "p" and tag not in _INLINE:  # a block ends an open paragraph
            self._open.pop()
            part = self._part(tag, dict(attrs))
        self._open.append((tag, part))

    def _part(self, tag: str, attrs: dict) -> int:
        around = self._open[-1][1]
        if around == _FRAME or tag in _NEVER or tag == "header" and around != _ARTICLE or "hidden" in attrs or (attrs.get("role") or "") in _ROLES:
            return _FRAME
        if tag in ("article", "main") or (attrs.get("role") or "") in ("article", "main"):
            return _ARTICLE
        if tag not in ("html", "body") and any(_NAMES.search(attrs.get(name) or "") for name in ("class", "id")):
            return _FRAME
        return around

    def handle_endtag(self, tag: str) -> None:
        if any(tag == name for name, _ in self._open[1:]):
            self.end_line()
            while self._open.pop()[0] != tag:
                pass
        elif tag not in _INLINE:
            self.end_line()

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def end_line(self) -> None:
        if line := " ".join("".join(self._text).split()):
            self.lines.append((line, self._open[-1][1]))
        self._text.clear()

def page_lines(html: str) -> list[tuple[str, int]]:
    """Each text block of a page and the part of the page that it stands in."""
    parser = _Lines()
    # No tag ends after the last ">", so the rest is text, which the parser needn't search for tags again and again.
    end = html.rfind(">") + 1
    parser.feed(html[:end])
    parser.close()
    if end < len(html):
        parser.handle_data(unescape(html[end:]))
    parser.end_line()
    return parser.lines


_MOST_BITS = 1 << 28  # that an alignment holds at once


def shared_lines(ours: list, theirs: list) -> set[int]:
    """The places in `ours` of a longest common subsequence of both."""
    start, end, least = 0, 0, min(len(ours), len(theirs))
    while start < least and ours[start] == theirs[start]:
        start += 1
    while end < least - start and ours[-1 - end] == theirs[-1 - end]:
        end += 1
    middle = _common(ours[start : len(ours) - end], theirs[start : len(theirs) - end])
    return {*range(start), *(start + k for k in middle), *range(len(ours) - end, len(ours))}


def _rows(ours: list, theirs: list) -> Iterator[int]:
    """For each of our lines, a number with a zero bit where the longest common subsequence up to that line grows
    with their next one. One addition treats all their lines at once."""
    places: dict = {}
    for k, line in enumerate(theirs):
        places[line] = places.get(line, 0) | 1 << k
    every = row = (1 << len(theirs)) - 1
    for line in ours:
        hit = row & places.get(line, 0)
        row = (row + hit | row - hit) & every
        yield row


def _common(ours: list, theirs: list) -> list[int]:
    if not ours or not theirs:
        return []
    if len(ours) > 1 and len(ours) * len(theirs) > _MOST_BITS:
        # Where a best alignment of the first half ends and one of the second begins.
        half = len(ours) // 2
        upto = _lengths(ours[:half], theirs)
        after = _lengths(ours[half:][::-1], theirs[::-1])
        cut = int(np.argmax(upto + after[::-1]))
        return _common(ours[:half], theirs[:cut]) + [half + k for k in _common(ours[half:], theirs[cut:])]
    rows, found = [*_rows(ours, theirs)], []
    i, j = len(ours), len(theirs)
    while i and j:
        bit = 1 << j - 1
        if rows[i - 1] & bit:
            j -= 1
        elif i > 1 and not rows[i - 2] & bit:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found


def _lengths(ours: list, theirs: list) -> np.ndarray:
    """The length of the longest common subsequence of `ours` and the first 0, 1, 2, ... of `theirs`."""
    row = 0
    for row in _rows(ours, theirs):
        pass
    bits = np.frombuffer(row.to_bytes(len(theirs) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, count=len(theirs), bitorder="little").astype(np.int64)))


def frame_lines(lines: list[tuple[str, int]], neighbour: list[int]) -> set[int]:
    """The places of the lines that a page shares with its neighbour (given by hashes), if that is no copy of it.

    Pages that share four fifths of their text outside marked frames are copies. Lines count by the square of their
    length: an article's are long, while menus, dates and counters are short.
    """
    shared = shared_lines(_hashes(lines).tolist(), neighbour)
    weight = lambda places: sum(len(lines[k][0]) ** 2 for k in places if lines[k][1] != _FRAME)
    return set() if shared and weight(shared) >= 0.8 * weight(range(len(lines))) else shared


def article_text(lines: list[tuple[str, int]], frame: set[int]) -> tuple[str, int]:
    """The lines outside the frame after the markup's corrections, and how many those are."""
    marked = any(part == _ARTICLE for _, part in lines)
    kept = [k for k, (_, part) in enumerate(lines) if part == _ARTICLE or part == _OTHER and not marked and k not in frame]
    return "\n".join(lines[k][0] for k in kept), len({*range(len(lines))} - frame ^ {*kept})


def extract(pages: DataFrame) -> DataFrame:
    """`pages` (url, html) with text, the main text of each page, in place of html, and corrected.

    Blocks are joined by \\n, with white space inside them turned into single spaces and character references
    decoded. A page without article text, and a null or empty html, gives an empty text. Pages without a URL count as
    one host. Copies are pages of a host with the same three longest lines; however many there are, all are compared
    with the same neighbours. A page whose neighbours are copies of it all the same, or that has none, is judged by its
    markup alone. Texts don't depend on how the pages are partitioned. An empty table gives an empty table.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    others = [name for name in pages.columns if name.lower() not in ("html", "text", "corrected")]
    rows = pages.select(F.struct(*(pages[name] for name in others)).alias("row"), "html", address.alias("address"),
                        F.substring_index(address, "/", 1).alias("host"))

    kinds = rows.select("host", "address", "html").mapInArrow(_outlines, "host string, address string, kind long, outline binary")
    firsts = kinds.groupBy("host", "kind").agg(F.min(F.struct("address", "outline")).alias("first")).select("host", "kind", "first.*")
    placed = row_number_global(firsts, [F.col(name) for name in ("host", "address", "kind")], "place")
    beside = placed.select(F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"), F.col("host").alias("of"), F.struct("address", "outline").alias("page"))
    near = placed.select("place", "host", "kind").join(beside, "place").where("host = of").groupBy("host", "kind").agg(F.collect_list("page").alias("near"))

    parsed = rows.mapInArrow(_parsed, rows.select("row", "host", "address").schema.add("kind", "long").add("lines", "binary").add("parts", "binary"))
    compared = parsed.join(near, ["host", "kind"], "left").select("row", "address", "lines", "parts", "near")
    done = compared.mapInArrow(_differ, compared.select("row").schema.add("text", "string").add("corrected", "long"))
    return done.select(*(F.col("row").getField(name).alias(name) for name in others), "text", "corrected")


def _hashes(lines: list[tuple[str, int]]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) >> 1 for line, _ in lines], np.int64)


def _kind(lines: list[tuple[str, int]]) -> int:
    """The same number for copies of a page: it comes from the three longest lines outside marked frames."""
    longest = sorted({line for line, part in lines if part != _FRAME}, key=lambda line: (-len(line), line))[:3]
    return xxhash.xxh64_intdigest("\n".join(longest).encode("utf-8", "replace")) >> 1


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_lines(html or "") for html in batch["html"].to_pylist()]
        found = pa.RecordBatch.from_arrays(
            [batch["host"], batch["address"], pa.array([*map(_kind, pages)], pa.int64()), pa.array([_hashes(lines).tobytes() for lines in pages], pa.binary())],
            ["host", "address", "kind", "outline"])
        yield found.filter(pa.array([bool(lines) for lines in pages], pa.bool_()))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_lines(html or "") for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["host"], batch["address"], pa.array([*map(_kind, pages)], pa.int64()),
             # No line holds a line break. Compressed here, the texts take less room in the shuffle than Spark's own codec gives them.
             pa.array([zstandard.compress("\n".join(line for line, _ in lines).encode("utf-8", "replace"), 3) for lines in pages], pa.binary()),
             pa.array([bytes(part for _, part in lines) for lines in pages], pa.binary())],
            ["row", "host", "address", "kind", "lines", "parts"])


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for address, packed, parts, near in zip(*(batch[name].to_pylist() for name in ("address", "lines", "parts", "near")), strict=True):
            texts = zstandard.decompress(packed).decode().split("\n") if parts else []
            lines, frame = [*zip(texts, parts, strict=True)], set()
            nearest = sorted(near or [], key=lambda page: (-len(commonprefix([page["address"], address])), page["address"], page["outline"]))
            for page in nearest:
                frame = frame or frame_lines(lines, np.frombuffer(page["outline"], np.int64).tolist())
            found.append(article_text(lines, frame))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array([text for text, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["row", "text", "corrected"])
