"""Main text of web pages, with each site's template removed.

Menus, notices and banners of a site repeat from page to page. Every block element outside a marked article is hashed
with all it contains, the hashes are counted per host in Spark, and blocks that recur on many different pages of a host
are deleted. Elements that say what they are (navigation, footers, forms, adverts, reader comments) go on any page,
also on sites of which only one page is known. Where a page marks its article, the article is kept as it is and nothing else.

Copies of one page must not make its text look like a template: what counts is on how many different articles' pages a
block is, by the prose around it. Its own length does not matter. A paragraph that recurs among others that do not is part of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.llm.text import stored, table
from tablestage.llm.url_filter import host
from tablestage.operators.shipping import ship_package

#: A block is part of a site's template if it is on so many different pages of the host, and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.3
#: On so many different pages a block is a template whatever its share: parts of a very large host have their own.
MANY_PAGES = 1000

#: Shorter lines (dates, counters, links) do not tell one article from another.
PROSE_WORDS = 8

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that are parts of a running text, list or table rather than parts of a page.
PARAGRAPHS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
#: An opening tag of one of these also closes an open one of the same kind.
SELF_CLOSING = frozenset("li dd dt td th tr option".split())
NOT_CONTENT = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
#: Words in an element's class or id that mark it as something beside the article.
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies "
    "share sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split()
)
NOT_CONTENT_ROLES = frozenset("banner complementary contentinfo dialog form menu menubar navigation search".split())


class PageParser(HTMLParser):
    """Text pieces of a page with the block each belongs to, and the range of pieces under every element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.blocks: list[int] = []
        self.block = 0
        self.owners: list[int] = []  # for every piece the number of the innermost block element around it
        self.parents: list[int] = [0]  # for every numbered block element that of the one around it
        self.open: list[tuple] = []  # tag, first piece, and of the innermost block element: digest so far, number
        self.elements: list[tuple[int, int, int, str, int]] = []  # of block elements: hash, first piece, end, tag, number
        self.dropped: list[tuple[int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self.mains: list[tuple[int, int]] = []
        self.drops: list[bool] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close("p", ("article", "main", "div", "td", "section"))
            self.block += 1
        if tag in SELF_CLOSING:
            self._close(tag, ("table", "ul", "ol", "dl", "select"))
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        names = dict(attrs)
        words = set(re.split(r"[^a-z0-9]+", f"{names.get('class') or ''} {names.get('id') or ''}".lower()))
        inside = any(o[0] in ("article", "main") for o in self.open)
        drop = (
            tag in NOT_CONTENT
            or (tag == "header" and not inside)
            or (tag not in ("html", "body", "main") and not words.isdisjoint(NOT_CONTENT_NAMES))
            or names.get("role") in NOT_CONTENT_ROLES
            or "hidden" in names
            or names.get("aria-hidden") == "true"
        )
        digest, number = self.open[-1][2:] if self.open else (blake2b(digest_size=8), 0)
        if tag in BLOCKS:
            self.parents.append(number)
            digest, number = blake2b(tag.encode(), digest_size=8), len(self.parents) - 1
        self.open.append((tag, len(self.pieces), digest, number))
        self.drops.append(drop)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        self._close(tag, ())

    def _close(self, tag: str, within: tuple[str, ...]) -> None:
        """Close the innermost open ``tag`` and what is open in it, looking no further out than ``within``."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self._end()
                return
            if self.open[at][0] in within:
                return

    def _end(self) -> None:
        tag, first, digest, number = self.open.pop()
        span = (first, len(self.pieces))
        if self.drops.pop():
            self.dropped.append(span)
        elif tag in ("article", "main"):
            (self.articles if tag == "article" else self.mains).append(span)
        if tag in BLOCKS:
            value = digest.digest()
            if span[1] > first:
                self.elements.append((int.from_bytes(value, "little", signed=True), *span, tag, number))
            if self.open:
                self.open[-1][2].update(value)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        self.blocks.append(self.block)
        self.owners.append(self.open[-1][3] if self.open else 0)
        if self.open:
            self.open[-1][2].update(" ".join(data.split()).encode("utf-8", "replace"))

    def finish(self, html: str) -> PageParser:
        self.feed(html)
        self.close()
        while self.open:
            self._end()
        return self

    def content(self) -> tuple[np.ndarray, bool]:
        """Which pieces are in the article (or the whole page) and not in anything beside it, and whether one is marked."""
        kept = np.ones(len(self.pieces), dtype=bool)
        for first, end in self.dropped:
            kept[first:end] = False
        for spans in (self.articles, self.mains):
            inside = np.zeros(len(self.pieces), dtype=bool)
            for first, end in spans:
                inside[first:end] = True
            if (kept & inside).any():
                return kept & inside, True
        return kept, False

    def surroundings(self) -> tuple[int, dict[int, int]]:
        """A hash of the page's prose, and for every block outside a marked article one of the prose around it.

        Blocks without prose around them are left out: nothing tells their page from a copy.
        """
        kept, marked = self.content()
        prose = np.zeros(len(self.pieces) + 1, dtype=np.int64)  # the hash of each line at its first piece
        for first, line in self.lines(kept):
            if len(line.split()) >= PROSE_WORDS:
                prose[first + 1] = _hash(line)
        sums = np.cumsum(prose).tolist()
        count = np.cumsum(prose != 0).tolist()
        article = np.cumsum([0, *(kept & marked)]).tolist()
        words = np.cumsum([0, *(bool(p.strip()) for p in self.pieces)]).tolist()
        around = {}
        for value, first, end, _, _ in self.elements:
            if article[first] == article[end] and words[first] < words[end] and count[end] - count[first] < count[-1]:
                around[value] = _signed(sums[-1] - sums[end] + sums[first])
        return sums[-1], around

    def template_spans(self, templates: set[int], kept: np.ndarray) -> Iterator[tuple[int, int]]:
        """The outermost recurring blocks, without single paragraphs that belong to a text which does not recur."""
        outermost = []
        begin = len(self.pieces)
        for value, first, end, tag, number in reversed(self.elements):  # outer elements come before those in them
            if value in templates and end <= begin:
                outermost.append((first, end, tag, number))
                begin = first
        unique = kept & np.array([bool(p.strip()) for p in self.pieces], dtype=bool)
        for first, end, _, _ in outermost:
            unique[first:end] = False
        beside: dict[int, list[int]] = {}  # places of other text in a block or in the paragraphs just below it
        for i in np.flatnonzero(unique).tolist():
            for number in {self.owners[i], self.parents[self.owners[i]]}:
                beside.setdefault(number, []).append(i)
        for first, end, tag, number in outermost:
            others = beside.get(self.parents[number], [])
            lines = {self.blocks[i] for i in range(first, end) if self.pieces[i].strip()}
            between = bool(others) and others[0] < first < others[-1]
            if not others or not (tag in PARAGRAPHS or (between and len(lines) == 1)):
                yield first, end

    def text(self, templates: set[int]) -> str:
        kept, marked = self.content()
        if templates and not marked:
            for first, end in self.template_spans(templates, kept.copy()):
                kept[first:end] = False
        return "\n".join(line for _, line in self.lines(kept))

    def lines(self, kept: np.ndarray) -> Iterator[tuple[int, str]]:
        """The first piece and the text of every block of text in ``kept`` pieces."""
        lines: dict[int, list[int]] = {}
        for i in np.flatnonzero(kept).tolist():
            lines.setdefault(self.blocks[i], []).append(i)
        for places in lines.values():
            if line := " ".join("".join([self.pieces[i] for i in places]).split()):
                yield places[0], line


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _signed(value: int) -> int:
    """``value`` as a 64-bit number that wraps around."""
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


_TYPES = ("int64", "object", "int64", "Int64")


def _elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for key, name, html in batch.itertuples(index=False):
            whole, around = PageParser().finish(html).surroundings()
            found.append((key, name, whole, None))
            found += [(key, name, article, value) for value, article in around.items()]
        columns = zip(*found, strict=True) if found else [()] * 4
        yield pd.DataFrame({c: pd.array(v, t) for c, v, t in zip(("key", "host", "article", "element"), columns, _TYPES, strict=True)})


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        templates = [set() if t is None else set(t) for t in batch.pop("templates")]
        pages = zip(batch.pop("html"), templates, strict=True)
        yield batch.assign(text=[PageParser().finish(html).text(found) for html, found in pages])


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Blocks are joined by line breaks and hold single spaces. Null or empty ``html`` gives empty text. Pages without
    a host are taken for one site. Repeated rows are kept. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.xxhash64("url", "html").alias("key"))
    read = keyed.select("key", host(F.col("url")).alias("host"), "html")
    found = read.mapInPandas(_elements, "key bigint, host string, article bigint, element bigint")
    elements = stored(found, "page-elements")
    # Pages with the same article count once; both steps combine on the map side, so a large host does not pile up.
    different = elements.select("host", "element", "article").distinct()
    counted = different.groupBy("host", "element").agg(F.count(F.lit(1)).alias("n"))
    sites = counted.where("element is null").select("host", F.col("n").alias("pages"))  # the row of each page as a whole
    enough = F.greatest(F.lit(min_pages), F.least(F.lit(min_share) * F.col("pages"), F.lit(MANY_PAGES)))
    templates = counted.where(F.col("element").isNotNull() & (F.col("n") >= min_pages)).join(sites, "host").where(F.col("n") >= enough)
    templates = templates.select("host", "element")
    hits = elements.join(templates, ["host", "element"]).groupBy("key").agg(F.collect_set("element").alias("templates"))
    texts = keyed.join(hits, "key", "left").select("page_id", "url", "html", "templates")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return texts.mapInPandas(_texts, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
