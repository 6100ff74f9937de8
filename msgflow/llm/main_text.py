"""The main text of web pages, found by text density.

A page is read into a tree of its elements. Menus, forms, adverts and the like
are taken out by their tags, roles and names. What is left is judged by its
density: the characters outside links for each tag. The children of an article's
element are dense, so the element whose children's densities add up to the most
holds the article, or the largest part of it. If it stands in an element marked
as article or main part, that whole element is the text. Otherwise the
path from it up to the body gives a threshold, the lowest density on the way,
and blocks beside the path that reach it belong to the text too, as does the page's
first-level heading.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that have no content, and those whose content is no part of an article.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("head title script style template noscript noframes iframe object svg canvas audio video select textarea button datalist dialog nav footer aside menu".split())
HEAD_ONLY = set("base link meta noscript script style template title".split())
WHOLE = {"html", "body", "main"}  # never boilerplate themselves
# Elements that stand in a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# An opening tag ends an open element of these kinds, unless one of the others was opened since.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "p": ({"p"}, {"td", "th", "caption", "button"}),
}
# Words in classes, ids and roles of elements that are no part of the article.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup modal overlay newsletter "
    "subscribe subscription signup sidebar complementary nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar widget widgets share sharing "
    "social related recommended search login form dialog footer contentinfo copyright skip".split()
)
COMMENT_WORDS = set("comment comments commentlist disqus respond replies reply".split())
PAGE_TOP_WORDS = set("header masthead banner topbar".split())
# Names like has-sidebar tell of the page's layout, not of what the element holds.
LAYOUT_WORDS = set("has with without no is show hide".split())


# A comment, a tag or another declaration; those cut off by the end of the page reach up to it.
MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
          | (/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)(?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
TELLING = re.compile(r"class|id|role|hidden|style", re.I)
# Up to their closing tag, whatever these hold is text and no markup.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style textarea title xmp iframe noframes".split()}


def _attributes(text: str) -> tuple[set[str], bool]:
    """The words in an element's names and roles, and whether it is hidden."""
    words, hidden = set(), False
    for key, value in ATTRIBUTE.findall(text):
        key, value = key.lower(), unescape(value.strip("\"'"))
        if key in ("class", "id", "role"):
            for name in value.split():
                found = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
                if found and found[0] not in LAYOUT_WORDS:
                    words.update(found)
        elif key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            hidden = True
    return words, hidden


class PageTree:
    """The elements of a page in the order in which they open, and its texts."""

    def __init__(self, html: str):
        self.tags, self.parents, self.dropped, self.doubtful = ["html"], [-1], [False], [False]
        self.texts: list[tuple[int, str]] = []  # element and text; an empty text stands for the border of a block
        self.path, self.open = [0], {"html": 1}
        done = 0
        while found := MARKUP.search(html, done):
            self._text(html[done : found.start()])
            done = found.end()
            closing, tag, attributes = found.groups()
            if tag:
                tag = tag.lower()
                if closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
                    if tag in RAW:
                        end = RAW[tag].search(html, done)
                        done = end.start() if end else len(html)
        self._text(html[done:])

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self.path[-1], unescape(text) if "&" in text else text))

    def _start(self, tag: str, attributes: str) -> None:
        whole, inline = tag in WHOLE, tag in INLINE
        if whole and tag != "main" and self.open.get(tag):
            return
        if self.open.get("head") and tag not in HEAD_ONLY:
            self._end("head")
        if not inline:
            if tag in ENDS:
                self._end_before(*ENDS[tag])
            self._end_before(*ENDS["p"])
            self.texts.append((self.path[-1], ""))
        words, hidden = _attributes(attributes) if TELLING.search(attributes) else (set(), False)
        place = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.path[-1])
        gone = tag in UNREAD or hidden or bool(words & COMMENT_WORDS)
        if tag == "header" or words & PAGE_TOP_WORDS:
            gone = gone or not (self.open.get("article") or self.open.get("main"))
        self.dropped.append(gone and not whole)
        self.doubtful.append(not whole and (tag == "form" or bool(words & SIDE_WORDS)))
        if tag == "br":
            self.texts.append((place, " "))
        elif tag not in VOID:
            self.path.append(place)
            self.open[tag] = self.open.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if self.open.get(tag) and tag not in ("html", "body"):
            while self._leave() != tag:
                pass

    def _leave(self) -> str:
        tag = self.tags[self.path.pop()]
        self.open[tag] -= 1
        if tag not in INLINE:
            self.texts.append((self.path[-1], ""))
        return tag

    def _end_before(self, ended: set[str], since: set[str]) -> None:
        if any(map(self.open.get, ended)):
            for at in range(len(self.path) - 1, -1, -1):
                tag = self.tags[self.path[at]]
                if tag in since:
                    return
                if tag in ended:
                    while len(self.path) > at:
                        self._leave()
                    return


def extract_text(html: str | None) -> str:
    """The main text of a page, a line per block; empty if it has none.

    White space inside a block counts as one space. Nothing inside the article
    is left out but boilerplate.
    """
    page = PageTree(html or "")
    tags, parents, count = page.tags, page.parents, len(page.tags)

    # An element named like boilerplate stays if the article's heading or the main part of the page is in it.
    holds = [tag in ("h1", "main", "article") for tag in tags]
    for at in range(count - 1, 0, -1):
        if holds[at] and not page.dropped[at]:
            holds[parents[at]] = True
    dropped = page.dropped
    for at in range(1, count):
        dropped[at] = dropped[at] or dropped[parents[at]] or page.doubtful[at] and not holds[at]

    linked = [False] * count
    chars, inner = [0] * count, [1] * count
    for at in range(1, count):
        linked[at] = tags[at] == "a" or linked[parents[at]]
    for at, text in page.texts:
        if not dropped[at] and not linked[at]:
            chars[at] += len(text) - text.count(" ")
    for at in range(count - 1, 0, -1):
        if not dropped[at]:
            chars[parents[at]] += chars[at]
            inner[parents[at]] += inner[at]
    density = [0.0 if gone else own / tagged for gone, own, tagged in zip(dropped, chars, inner)]
    sums = [0.0] * count
    for at in range(1, count):
        sums[parents[at]] += density[at]

    best = max(range(count), key=lambda at: (not dropped[at] and tags[at] not in INLINE, sums[at]))
    path = [best]
    while parents[path[-1]] >= 0:
        path.append(parents[path[-1]])
    marked = [at for at in path if tags[at] == "article"] or [at for at in path if tags[at] == "main"]
    kept = [False] * count
    kept[marked[-1] if marked else best] = True
    if not marked:
        threshold, on_path = min(density[at] for at in path if tags[at] != "html" or at == best), set(path)
        for at in range(1, count):
            if parents[at] in on_path and at not in on_path and chars[at]:
                block = tags[at] in HEADINGS or tags[at] == "p" or sums[at] > 0
                kept[at] = kept[at] or tags[at] == "h1" or density[at] >= threshold and block
    for at in range(1, count):
        kept[at] = not dropped[at] and (kept[at] or kept[parents[at]])

    blocks, block = [], []
    for at, text in [*page.texts, (0, "")]:
        if text and kept[at]:
            block.append(text)
        elif not text and block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(filter(None, blocks))


@F.pandas_udf(T.StringType())
def main_text(html: pd.Series) -> pd.Series:
    """The main text of each page of a column; NULL counts as an empty page."""
    return html.map(extract_text)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters for every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    texts = pages.select(F.col("page_id").cast("long"), "url", main_text(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
