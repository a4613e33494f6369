"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each with the path of block-level elements
from the root to it.  Per path, the mean text length and the mean number of
punctuation marks of its blocks are taken, smoothed over neighbouring paths in
page order and multiplied.  Paths that reach a share of the best value select the
content: every block of the division that holds them all is kept, whatever its own
score, and of the whole ``article`` or ``main`` element if that division is in one.
Headings and paragraphs before it or right around it, such as a title or an
introduction, are kept too.  Menus, headers, footers, sidebars, notices, adverts,
forms and reader comments are not.

Null and empty pages give an empty text.  The whole page is read; nothing is cut.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("""script style noscript template title iframe object svg math canvas audio video select
textarea button datalist""".split())
RAW = frozenset("script style title textarea iframe".split())  # hold text only, up to their end tag
NESTING = frozenset("template object svg math".split())
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
ASIDE = frozenset("nav header footer aside form menu dialog search".split())
# Words of class, id and role values that mark elements beside the content.
ASIDE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
commentlist comments consent cookie cookies disqus disclaimer footer form gdpr header login masthead menu menubar modal
nav navbar navigation newsletter notice notices outbrain pager pagination popup promo promotion promotions related
replies reply share sharing sidebar signup social sponsor sponsored subscribe subscription taboola toolbar widget
complementary contentinfo search""".split())
# An opening tag ends open elements of these kinds, up to the nearest of the limits.
ENDS = {"li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",))}
DIVISIONS = frozenset("div section body html".split())
PROSE = frozenset("h1 h2 h3 h4 h5 h6 hgroup p blockquote".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，！？،؟]")


class _Element(NamedTuple):
    tag: str
    step: str  # the tag with its class, id and role words
    parts: bool  # its start and end part blocks of text
    beside: bool  # not content
    number: int


class _Blocks(HTMLParser):
    """Collects (open elements, text) of each block outside what is beside the content."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.page = page
        self.lines = [0, *(x.end() for x in re.finditer("\n", page))]
        self.open: list[_Element] = []
        self.unseen: list[str] = []
        self.blocks: list[tuple[tuple[_Element, ...], str]] = []
        self.text: list[str] = []
        self.count = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text and not any(x.beside for x in self.open):
            self.blocks.append((tuple(x for x in self.open if x.parts), text))

    def _closed(self, tag: str) -> bool:
        """Whether the element that starts here has an end tag of its own."""
        line, column = self.getpos()
        following = re.compile(rf"<(/?){tag}\b", re.IGNORECASE).search(self.page, self.lines[line - 1] + column + 1)
        return bool(following and (following[1] or tag in NESTING))

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.unseen.clear()
        if self.unseen:
            if tag not in VOID:
                self.unseen.append(tag)
            return
        if self.open and self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._end(("head",), ())
        if tag in UNSEEN:
            if tag in RAW or self._closed(tag):  # else nothing tells where it ends, and its text stays
                self.unseen.append(tag)
            return
        if tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag == "hr":
            self.flush()
        if tag in VOID:
            return
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        words = set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", marks).lower()))
        hidden = any(k == "hidden" or k == "style" and re.search(r"display\s*:\s*none", v or "") for k, v in attrs)
        beside = tag not in ("html", "head", "body") and (tag in ASIDE or hidden or not words.isdisjoint(ASIDE_WORDS))
        parts = tag in BLOCKS or beside
        if not parts and all(x.tag != tag for x in self.open):
            return  # an inline element that nothing depends on
        if parts:
            self.flush()
        if tag in BLOCKS:
            self._end(("p",), ("table",))
            if tag in ENDS:
                self._end(*ENDS[tag])
        self.count += 1
        self.open.append(_Element(tag, " ".join([tag, *sorted(words)]), parts, beside, self.count))

    def handle_endtag(self, tag):
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[len(self.unseen) - 1 - self.unseen[::-1].index(tag):]
                return
            if tag not in BLOCKS or all(x.tag != tag for x in self.open):
                return
            self.unseen.clear()  # the end of an element around it ends it too
        if tag in BLOCKS:
            self.flush()
        self._end((tag,), ())

    def _end(self, tags: tuple, limits: tuple) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                if any(x.parts for x in self.open[i:]):
                    self.flush()
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def path_scores(blocks: list[tuple[tuple[_Element, ...], str]]) -> dict[tuple[str, ...], float]:
    """Smoothed text ratio times smoothed punctuation ratio of each tag path."""
    texts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, text in blocks:
        texts[tuple(x.step for x in path)].append(text)
    if not texts:
        return {}
    length = _smooth([sum(map(len, t)) / len(t) for t in texts.values()])
    marks = _smooth([1 + sum(len(PUNCTUATION.findall(x)) for x in t) / len(t) for t in texts.values()])
    return {path: a * b for path, a, b in zip(texts, length, marks)}


def _content(path: tuple[_Element, ...]) -> tuple[int, int]:
    """Numbers of the element that holds the content, given what is around all
    passing blocks, and of the division around that element; 0 is the whole page."""
    at = next((i for tag in ("article", "main") for i, x in enumerate(path) if x.tag == tag), None)
    if at is None:
        at = next((i for i in range(len(path) - 1, -1, -1) if path[i].tag in DIVISIONS), None)
    if at is None:
        return 0, 0
    return path[at].number, next((x.number for x in reversed(path[:at]) if x.tag in ("div", "section", "main")), 0)


def main_text(html: str | None, share: float = 0.5) -> str:
    """The page's content blocks, joined by blank lines."""
    parser = _Blocks(html or "")
    parser.feed(parser.page)
    parser.close()
    parser.flush()
    blocks = parser.blocks
    scores = path_scores(blocks)
    least = share * max(scores.values(), default=0)
    passing = [path for path, _ in blocks if scores[tuple(x.step for x in path)] >= least]
    root, around = _content(tuple(commonprefix(passing)))
    inside = [root == 0 or any(x.number == root for x in path) for path, _ in blocks]
    first = inside.index(True) if blocks else 0

    def belongs(i: int, path: tuple[_Element, ...]) -> bool:
        near = i < first or around and any(x.number == around for x in path)
        return inside[i] or bool(near) and any(x.tag in PROSE for x in path)

    return "\n\n".join(text for i, (path, text) in enumerate(blocks) if belongs(i, path))


def extract(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each; a column named ``output`` is replaced."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn(output, texts(F.col(html)))
