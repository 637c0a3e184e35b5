"""Main text of raw web pages from text-to-tag ratios."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
OUTSIDE = frozenset(
    "applet audio button canvas datalist embed head iframe input meter noframes noscript object option"
    " progress script select style svg template textarea title video".split()
)
#: Elements that stand around an article, unless they hold it.
BESIDE = frozenset("aside dialog fieldset footer form menu nav".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role attributes that name what stands around an article.
AROUND = frozenset(
    "ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter"
    " notice notices pager pagination popup promo promos promotion related replies respond share sharing sidebar social"
    " sponsor sponsored sponsors subscribe toolbar widget widgets".split()
)
#: Words that only say what kind of box or place such a name stands for.
BOXES = frozenset(
    "area articles bar block bottom box button buttons container form global header holder inner item items left link links"
    " list main outer page panel post posts primary reader right row secondary section signup site slot stories thread top"
    " unit user wrap wrapper".split()
)
_NAME_WORD = re.compile(r"[^\W\d_]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def stands_around(names: str) -> bool:
    """Does one of these names, as a whole, say that an element stands around an article?

    `comment-list`, `siteFooter` and `ad_2` do.  `share-price`, `ad-hoc`, `related-work`
    and `has-sidebar` don't: each has a word that is about something else."""
    for name in names.split():
        words = {w.lower() for w in _NAME_WORD.findall(_CAMEL.sub(" ", name))}
        if words & AROUND and words <= AROUND | BOXES:
            return True
    return False


#: Elements that may hold an article as a whole.
REGIONS = ("article", "main")


class PageLines(HTMLParser):
    """Lines of a page from the parser's events: text, tags, and the region each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []  # text, tags in it, region, elements around an article
        self.stack: list[tuple[str, bool, int, tuple[int, ...]]] = []  # element, never article text, region, the same
        self.text: list[str] = []
        self.tags = self.regions = self.around = 0
        self.named: set[int] = set()  # regions that are an <article> or <main>

    def cut(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.tags, *(self.stack[-1][2:] if self.stack else (0, ()))))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.cut()
        if tag == "p" and self.stack:  # a new paragraph ends an open one, with what was left open in it
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == "p":
                    del self.stack[i:]
                    break
                if self.stack[i][0] in BLOCKS:
                    break
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, outside, region, around = self.stack[-1] if self.stack else ("", False, 0, ())
        if not outside:
            marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            header = tag == "header" and not any(x[0] in REGIONS for x in self.stack)
            hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            outside = tag in OUTSIDE or hidden
            if tag in BESIDE or header or tag not in ("html", "body", *REGIONS) and stands_around(marks):
                self.around += 1
                around = (*around, self.around)
            if tag in (*REGIONS, "section", "div", "td"):
                inner = region in self.named
                if not inner:
                    self.regions += 1
                    region = self.regions
                    if tag in REGIONS:
                        self.named.add(region)
        self.stack.append((tag, outside, region, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.cut()
        self.tags += 1
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in ("article", "main", "body", "table") and tag not in ("body", "html", *REGIONS):
                return  # a stray end tag doesn't close what holds it

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)


def _smooth_ratios(lines: list[tuple[str, int, int, tuple[int, ...]]]) -> np.ndarray:
    """Characters per tag of each line, smoothed with a Gaussian."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _, _ in lines])
    reach = np.arange(-2, 3)
    weight = np.exp(-(reach**2) / 2)
    return np.convolve(np.pad(ratio, 2, mode="edge"), weight / weight.sum(), mode="valid")


def _without_surroundings(lines: list[tuple[str, int, int, tuple[int, ...]]], named: set[int]) -> list[tuple[str, int, int, tuple[int, ...]]]:
    """Lines outside the elements that stand around an article; one that holds most of the dense text is no such element."""
    if any(x[2] in named and not x[3] for x in lines):
        return [x for x in lines if not x[3]]
    article = [x for x in lines if x[2] in named] or lines
    smooth = _smooth_ratios(article)
    dense = [x for x, high in zip(article, smooth >= min(smooth.std(), smooth.max())) if high]
    held = Counter()
    for text, _, _, around in dense:
        held.update(dict.fromkeys(around, len(text)))
    half = sum(len(x[0]) for x in dense) / 2
    return [x for x in lines if all(held[i] > half for i in x[3])]


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in order, joined by two line breaks."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.cut()
    if not parser.lines:
        return ""
    lines = _without_surroundings(parser.lines, parser.named)
    if not lines:
        return ""
    if parser.named & {x[2] for x in lines}:
        lines = [x for x in lines if x[2] in parser.named]
    smooth = _smooth_ratios(lines)
    regions = np.array([region for _, _, region, _ in lines])
    # Two clusters of regions: those with a line as dense as the page's deviation, and the rest.
    content = set(regions[smooth >= min(smooth.std(), smooth.max())].tolist())
    return "\n\n".join(text for text, _, region, _ in lines if region in content)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the column `text`: the article of each page, without what stands around it.

    Parser events give one line for each block of a page with its ratio of text
    to tags.  The ratios are smoothed with a Gaussian, and a threshold of one
    standard deviation picks the regions that hold content; all their lines are
    kept, short ones too.  Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and comments are left out by their elements and whole
    names, but not an element that holds the article or most of the dense text.

    NULL, empty and text-free pages give an empty text.  All rows and other
    columns stay; an existing column `text` is replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text, extract(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of `pages`, with its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_main_text(pages)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
