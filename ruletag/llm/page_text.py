"""Main text of web pages, found by the ratio of text to tags.

Parser events build up a page's lines: a line is the text between two block-level tags, with white space as single
spaces. A line's ratio is its length by its number of tags; text in links doesn't count. Ratios are smoothed by a
Gaussian over neighbouring lines, and lines above a threshold, the standard deviation, are content.

Single lines chosen that way would miss short paragraphs, so content lines vote for a region of the page: the heaviest ``article``,
else the heaviest ``main``, else the innermost element that holds most of the content in several lines. The result is all
of the region's text, however short its lines. What isn't part of an article is left out wherever it stands: scripts,
styles, menus, headers and footers of pages, sidebars, forms, notices, adverts and reader comments, known by their element, role, class
or id, unless they enclose an article themselves; hidden elements; and outside of articles, boxes that are mostly links.

Null, empty and textless pages give an empty text. Pages are parsed whole, with unclosed and stray tags. Very long pages take
memory in proportion to their own length. Equal rows give equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruletag.llm.characters import text_runs
from ruletag.llm.tables import read_table


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


VOID = _names("area base br col embed hr img input link meta param source track wbr")
BLOCKS = _names(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"""
)
#: Elements in the head of a page; any other starts its body.
HEAD = _names("base head html link meta noscript script style template title")
#: Elements that close an open one of the given kinds, up to the list or table they stand in.
IMPLIED = {
    "li": (("li",), _names("ul ol menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), _names("dl"))),
    **dict.fromkeys(("td", "th"), (("td", "th"), _names("tr table"))),
    "tr": (("tr",), _names("table")),
}
#: End tags of other elements don't reach through these.
WALLS = _names("article body main td th")
#: Elements that can be the content region.
BOXES = _names("html body main article section div td blockquote center")
#: Never part of an article.
NEVER = _names("script style noscript template svg math iframe object canvas audio video head title select textarea button dialog")
#: Around an article, unless they enclose one.
AROUND = _names("nav footer aside form menu")
ROLES = _names("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar")
AROUND_WORDS = _names(
    """ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies
    disclaimer disqus gdpr menu modal nav navbar navigation newsletter notice notices outbrain pagination paywall popup promo promotion
    recommended related respond share sharing sidebar signup skyscraper social sponsor sponsored subscribe taboola toolbar"""
)
#: Likewise, but not within an article, which can have a header of its own.
PAGE_WORDS = _names("header footer masthead topbar")
#: A name that starts so describes the rest of the page, as in "has-sidebar".
ABOUT_OTHERS = _names("has with without no not is")
SIGMA = 2.0
#: The share of a region's content that an element in it needs to take its place.
MOST = 0.7


@dataclass
class Region:
    tag: str
    parent: int
    left_out: bool = False
    encloses_article: bool = False
    never: bool = False


@dataclass
class Line:
    region: int
    parts: list[tuple[int, str]] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


def beside_article(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element stands around an article, by what it says of itself."""
    if tag in AROUND or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article") and not in_article:
        return False
    if (attributes.get("role") or "").lower() in ROLES:
        return True
    words = AROUND_WORDS if in_article else AROUND_WORDS | PAGE_WORDS
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = [w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if parts and parts[0] not in ABOUT_OTHERS and not words.isdisjoint(parts):
            return True
    return False


class PageLines(HTMLParser):
    """The lines of a page and the tree of its regions."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.regions = [Region("", 0)]
        self.lines = [Line(0)]
        self.open: list[tuple[str, int]] = []  # each open element with the region it lies in or is
        self.count: Counter[str] = Counter()

    def _region(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _next_line(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(self._region()))
        self.lines[-1].region = self._region()

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.count[tag] -= 1
        del self.open[at:]

    def _close_last(self, tags: tuple[str, ...], walls: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` with all in it, unless one of ``walls`` lies between."""
        for known in tags:
            if self.count[known]:
                break
        else:
            return
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag in tags:
                self._close(at)
                return
            if tag in walls:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and self.count["head"]:
            self._close_last(("head",))
        if tag in BLOCKS:
            self._close_last(("p",), BLOCKS)
            if tag in IMPLIED:
                self._close_last(*IMPLIED[tag])
            self._next_line()
        self.lines[-1].tags += 1
        if tag == "br":
            self.lines[-1].parts.append((self._region(), " "))
        if tag in VOID:
            return
        region, never, around = self._region(), tag in NEVER, tag in AROUND or tag == "header"
        if attrs or around:
            attributes = dict(attrs)
            never |= "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()
            around = not never and beside_article(tag, attributes, self.count["article"] > 0)
        if never or around or tag in BOXES:
            self.regions.append(Region(tag, region, never or around, never=never))
            region = len(self.regions) - 1
            if tag in ("article", "main") and not around:
                outer = self.regions[region].parent
                while outer and not self.regions[outer].encloses_article:
                    self.regions[outer].encloses_article = True
                    outer = self.regions[outer].parent
        self.open.append((tag, region))
        self.count[tag] += 1
        if tag in BLOCKS:
            self.lines[-1].region = region

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash doesn't close an HTML element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._close_last((tag,), frozenset() if tag in BOXES else WALLS)
            self._next_line()
        else:
            self._close_last((tag,), BLOCKS)
        self.lines[-1].tags += 1

    def handle_data(self, data: str) -> None:
        line = self.lines[-1]
        line.parts.append((self._region(), data))
        if self.count["a"]:
            line.linked += len(data)


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Weighted means over neighbours, with Gaussian weights; missing neighbours don't count."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total, present = (np.convolve(x, weights)[reach : reach + len(ratios)] for x in (ratios, np.ones(len(ratios))))
    return total / present


def content_region(regions: list[Region], out: list[bool], owners: np.ndarray, sizes: np.ndarray, content: np.ndarray) -> int:
    """The region that holds the article; lines are given by region, length and whether they are content."""
    weight, lines = np.zeros(len(regions)), np.zeros(len(regions), np.int64)
    # Without content lines, or between regions without any, length decides.
    np.add.at(weight, owners, np.where(content, sizes, 1e-6 * sizes))
    np.add.at(lines, owners, 1)
    for i in range(len(regions) - 1, 0, -1):
        weight[regions[i].parent] += weight[i]
        lines[regions[i].parent] += lines[i]
    for tag in ("article", "main"):
        own = [i for i, r in enumerate(regions) if r.tag == tag and not out[i] and weight[i] > 0]
        if own:
            return max(own, key=lambda i: (weight[i], -i))
    chosen = 0
    # Inner regions follow outer ones.
    for i in range(1, len(regions)):
        if regions[i].parent == chosen and not out[i] and lines[i] > 1 and weight[i] >= MOST * weight[chosen]:
            chosen = i
    return chosen


def main_text(html: str) -> str:
    """The article of a page, a line per block."""
    page = PageLines()
    page.feed(html)
    page.close()
    regions = page.regions
    out = [False] * len(regions)
    for i, r in enumerate(regions[1:], 1):
        out[i] = out[r.parent] or (r.left_out and (r.never or not r.encloses_article))
    lines, texts = [], []
    for line in page.lines:
        text = " ".join("".join(t for region, t in line.parts if not out[region]).split())
        if text:
            lines.append(line)
            texts.append(text)
    if not texts:
        return ""
    owners, sizes = np.array([x.region for x in lines]), np.array([len(t) for t in texts])
    linked = np.minimum([x.linked for x in lines], sizes)
    ratios = smoothed((sizes - linked) / np.array([x.tags for x in lines]))
    chosen = content_region(regions, out, owners, sizes, ratios >= ratios.std())

    within = np.zeros(len(regions), bool)
    within[chosen] = True
    total, links = np.zeros(len(regions)), np.zeros(len(regions))
    np.add.at(total, owners, sizes)
    np.add.at(links, owners, linked)
    named = regions[chosen].tag in ("article", "main")
    for i in range(chosen + 1, len(regions)):
        within[i] = within[regions[i].parent] and (named or 2 * links[i] <= total[i])
    return "\n".join(t for t, region in zip(texts, owners, strict=True) if within[region])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, pages in text_runs(batch, "html"):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(map(main_text, pages), pa.string())], names=[*part.schema.names[:-1], "text"])


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and the main ``text`` of each page, given as ``html``."""
    rows = pages.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(keep)), "html")
    kinds = ", ".join(f"_{i} {rows.schema[i].dataType.simpleString()}" for i in range(len(keep)))
    return rows.mapInArrow(_extract, f"{kinds}, text string").toDF(*keep, "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
