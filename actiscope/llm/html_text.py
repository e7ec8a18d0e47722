"""Main text of web pages from streamed parser events and text-to-tag ratios.

The parser's events cut a page into lines, one for each block of text. A line's ratio
is its text length over the tags met in it: high in an article, low in link lists.
The ratios are smoothed with a Gaussian, so that a short paragraph between long ones
counts as content, and lines above the page's deviation form the content cluster. The
element that holds all of the cluster is the content region, and all of its text is kept but
for parts that are marked as something else, such as menus, adverts and comments.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is no part of an article.
APART = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video nav header footer aside"
    " form button select textarea menu dialog".split()
)
#: The same, told by a word of the class or id, or by the role.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation"
    " breadcrumb breadcrumbs header footer sidebar aside widget cookie cookies consent notice notices gdpr popup modal overlay"
    " comment comments reply replies disqus share sharing social related recommended newsletter subscribe signup login search"
    " contentinfo complementary dialog alert pagination".split()
)
#: Elements that begin and end a block of text.
BLOCKS = APART | frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption"
    " blockquote pre figure figcaption address hr fieldset details summary hgroup center".split()
)
ARTICLES = frozenset(("article", "main"))
#: Elements that can hold a whole article, unlike a paragraph, a heading or a list.
CONTAINERS = frozenset("html body section div td center".split())
#: Elements without an end tag, and elements that are never taken for boilerplate by name.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WHOLE = frozenset(("html", "body", "article", "main"))
#: Elements that end open ones of some kinds, as their end tags may be left out, and what limits that.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th"}) | {"option": {"option"}}
LISTS = frozenset("ul ol menu dl table select".split())
#: Words that say what a marked part looks like, not what it is.
SHAPES = frozenset(
    "box bar block container wrapper wrap inner outer content section area group list item items links link button buttons icons"
    " top bottom left right main site page global primary secondary widget block form panel row col text title heading".split()
)
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.5


@lru_cache(1 << 14)
def _named_apart(name: str) -> bool:
    """Whether a class, id or role means a part beside the article: ``share-buttons`` does, ``price-alert`` doesn't."""
    words = set(re.findall("[a-z]+", name))
    return bool(words & APART_NAMES) and words <= APART_NAMES | SHAPES


class _Lines(HTMLParser):
    """Collects ``(text, tags, marked apart, enclosing elements)`` for each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []  # name, number, marked apart
        self.articles: set[int] = set()
        self.containers: set[int] = set()
        self.parts: list[str] = []
        self.tags = self.number = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            apart = any(x[2] for x in self.open)
            self.lines.append((text, max(1, self.tags), apart, tuple(x[1] for x in self.open)))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            if self.open and self.open[-1][0] == "p":  # a block ends an open paragraph
                self.open.pop()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in LISTS:
                    break
                if self.open[i][0] in ENDS.get(tag, ()):
                    del self.open[i:]
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        apart = tag in APART
        if attrs and not apart and tag not in WHOLE:
            known = dict(attrs)
            names = " ".join(known.get(x) or "" for x in ("class", "id", "role")).lower()
            apart = "hidden" in known or known.get("aria-hidden") == "true" or any(map(_named_apart, names.split()))
        if apart or tag in BLOCKS:
            self.number += 1
            self.open.append((tag, self.number, apart))
            if tag in ARTICLES:
                self.articles.add(self.number)
            elif tag in CONTAINERS:
                self.containers.add(self.number)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in WHOLE and self.open and self.open[-1][0] == tag and tag in ("svg", "math"):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)

    def read(self, page: str) -> list[tuple[str, int, bool, tuple[int, ...]]]:
        self.feed(page)
        self.close()
        self._end_line()
        return self.lines


def smoothed(ratios: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """The ratios after a Gaussian filter, which at both ends counts only lines that exist."""
    reach = int(3 * deviation)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[middle] / np.convolve(np.ones(len(ratios)), weights)[middle]


def main_text(page: str | None) -> str:
    """The page's article: its blocks in order, one line each; empty where there is none."""
    if not page:
        return ""
    parser = _Lines()
    lines = parser.read(page)
    if not any(not apart for _, _, apart, _ in lines):
        return ""
    ratios = smoothed(np.array([len(text) / tags for text, tags, _, _ in lines]))
    content = [not line[2] and ratio >= ratios.std() for line, ratio in zip(lines, ratios, strict=True)]
    if not any(content):
        content = [not line[2] for line in lines]
    # The region: articles that hold content, else the innermost container of all content. An
    # element with a single line is a paragraph, whatever its name.
    held = [set(line[3]) for line, chosen in zip(lines, content, strict=True) if chosen]
    region = parser.articles & set().union(*held)
    if not region:
        sizes = Counter(e for _, _, apart, within in lines if not apart for e in within)
        region = {max((e for e in parser.containers.intersection(*held) if sizes[e] > 1), default=0)}
    return "\n".join(
        text for text, _, apart, within in lines if not apart and (region == {0} or not region.isdisjoint(within))
    )


def extracted_text(html: Column) -> Column:
    """The main text of each page of a column; null and pages without an article give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(html, F.lit("")))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
