"""Extract the main text of web pages by comparing each with its nearest neighbour.

Pages of one host are put in order of their URL path. A page is compared with the
neighbour whose path begins most like its own: their lines are aligned by longest common
subsequence, and lines that both have are the site's furniture and go. Lines inside an
``article`` or ``main`` element are the page's own even if a neighbour quotes them, and
are not compared. Elements that are never main text (menus, forms, adverts, comments and
the like, by tag or by class) go in any case.

Only the neighbours decide, so pages are compared in ranges of their order, and a hot host
spreads over many tasks. Each range also gets the page before its first and the one after
its last, so the result does not depend on how the ranges are cut.

Defined cases: a null or empty page, or one without text, gives ''; a null URL is a host
of its own kind, whose pages are not compared; a neighbour with the very same compared
lines is a copy and tells nothing; repeated rows are each extracted; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_batches import text_slices
from sluice.sources.tables import read_table

#: Pages are ordered by these columns; ``place`` is the id, or the smallest number without one.
KEY = ["host", "path", "place"]
OWN = {"article", "main"}
NEVER = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "iframe", "button", "select", "textarea", "svg", "dialog"}
#: Words in a class, id or role that mark an element as not belonging to the main text.
_WORDS = (r"(ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|newsletter|menu|navigation|navbar|nav|"
          r"breadcrumbs?|sidebar|footer|comments?|replies|share|social|related|popup|modal)")
FURNITURE = re.compile(rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])", re.I)
#: Inside an article only whole names count, so that a paragraph about ``share-price`` stays.
ARTICLE_FURNITURE = re.compile(rf"(?:^|\s){_WORDS}(?:$|\s)", re.I)
BLOCKS = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr", "td", "th", "thead", "tbody", "caption",
          "section", "article", "main", "header", "footer", "nav", "aside", "form", "blockquote", "pre", "figure", "figcaption", "hr", "body", "address"}
#: Elements whose end tag may be missing, with the open elements that each of them ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
EMPTY = {"br", "hr", "img", "meta", "link", "input", "wbr", "area", "base", "col", "embed", "source", "track", "param"}


class _Lines(HTMLParser):
    """Blocks of text as (line, own), ``own`` telling whether it stands in an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.held: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, hidden, own

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def flush(self) -> None:
        if line := " ".join("".join(self.held).split()):
            self.lines.append((line, self._state()[1]))
        self.held = []

    def end_open(self, tag: str) -> None:
        """End the open element that a new ``tag`` closes without an end tag."""
        ended = ENDS.get(tag, {"p"})
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                del self.open[i:]
                return
            if self.open[i][0] in BLOCKS and self.open[i][0] not in ("p", *ENDS):
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
            self.end_open(tag)
        if tag == "br":
            self.held.append(" ")
        if tag in EMPTY:
            return
        hidden, own = self._state()
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = hidden or tag in NEVER or (tag == "header" and not own) or bool(
            marks and tag not in OWN | {"body", "html"} and (ARTICLE_FURNITURE if own else FURNITURE).search(marks))
        if (hidden, own or tag in OWN) != self._state() or tag in BLOCKS:
            self.open.append((tag, hidden, own or tag in OWN))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self._state()[0]:
            self.held.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends, tails, links = [], [], []  # least end in b of a run of each length; its link; links (position, earlier link)
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            links.append((i, tails[k - 1] if k else None))
            if k == len(ends):
                ends.append(j)
                tails.append(len(links) - 1)
            else:
                ends[k], tails[k] = j, len(links) - 1
    found, at = set(), tails[-1] if tails else None
    while at is not None:
        found.add(links[at][0])
        at = links[at][1]
    return found


def main_text(page: dict, neighbours: list[dict]) -> str:
    """The lines of ``page`` that its nearest neighbour does not share."""
    outer = [line for line, own in page["lines"] if not own]
    near = [n for n in neighbours if n["host"] == page["host"] and page["host"] and n["outer"] != outer]
    shared: set[int] = set()
    if near and outer:
        nearest = max(near, key=lambda n: len(commonprefix([n["path"], page["path"]])))
        shared = common_lines(outer, nearest["outer"])
    kept, at = [], 0
    for line, own in page["lines"]:
        if own or at not in shared:
            kept.append(line)
        at += not own
    return "\n\n".join(kept)


def page_order(pages: DataFrame) -> tuple[list[tuple], dict[tuple, int], dict[tuple, int]]:
    """The first key of each range of pages, then the ranges that also need the page of a key,
    as what comes after them and before them. Both grow with the number of partitions alone."""
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = pages.select(F.struct(*KEY).alias("key")).repartitionByRange(partitions, "key").groupBy(F.spark_partition_id())
    ends = sorted((_key(r.first), _key(r.last)) for r in keys.agg(F.min("key").alias("first"), F.max("key").alias("last")).collect())
    firsts = [first for first, _ in ends]
    return firsts, {key: i - 1 for i, key in enumerate(firsts) if i}, {last: i + 1 for i, (_, last) in enumerate(ends[:-1])}


def _key(row) -> tuple:
    host, path, place = row
    return host.encode(), path.encode(), place  # Spark compares the bytes of texts


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: page_id, url, text and n_chars."""
    url, number = F.col(url_col), F.col(id_col).cast("bigint")
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    slim = pages.select(number.alias("page_id"), url.alias("url"), F.lower(part(r"^[a-zA-Z]+://([^/?#]*)")).alias("host"),
                        part(r"^[a-zA-Z]+://[^/?#]*([^?#]*)").alias("path"), F.coalesce(number, F.lit(-(1 << 63))).alias("place"), F.col(html_col).alias("html"))
    firsts, after, before = page_order(slim)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            keys = [_key(k) for k in zip(*(batch[c].to_pylist() for c in KEY), strict=True)]
            ranges = [(i, r, near) for i, k in enumerate(keys)
                      for r, near in ((bisect_right(firsts, k) - 1, False), (after.get(k), True), (before.get(k), True)) if r is not None]
            found = [page_lines(h) for h in batch["html"].to_pylist()]
            rows, numbers, near = zip(*ranges, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows)) for c in batch.columns[:-1]), pa.array([[x for x, _ in found[i]] for i in rows], pa.list_(pa.string())),
                 pa.array([[o for _, o in found[i]] for i in rows], pa.list_(pa.bool_())), pa.array(numbers, pa.int32()), pa.array(near)],
                names=["page_id", "url", *KEY, "line", "own", "range", "near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, page, done = None, None, []
        for after in chain(_rows(batches), [None]):
            if page is not None and not page["near"]:
                text = main_text(page, [n for n in (before, after) if n and n["range"] == page["range"]])
                done.append((page["page_id"], page["url"], text, len(text)))
                if len(done) == 500:
                    yield _batch(done)
                    done = []
            before, page = page, after
        if done:
            yield _batch(done)

    parsed = slim.mapInArrow(parse, "page_id bigint, url string, host string, path string, place bigint, line array<string>, own array<boolean>, range int, near boolean")
    ordered = parsed.repartitionByRange(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "range").sortWithinPartitions("range", *KEY, "line")
    return ordered.mapInArrow(compare, "page_id bigint, url string, text string, n_chars bigint")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Pages with their lines as (line, own), and the compared lines as ``outer``."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            for r in batch.slice(at, 200).to_pylist():
                lines = list(zip(r.pop("line"), r.pop("own"), strict=True))
                yield r | {"lines": lines, "outer": [x for x, own in lines if not own]}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=["page_id", "url", "text", "n_chars"])


def page_text_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
