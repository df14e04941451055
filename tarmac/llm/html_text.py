"""Extract the main text of web pages from their flat text blocks.

A page is a sequence of text blocks, cut at block-level tags.  A decision tree
looks at the word count and link density of a block and of its neighbours, and at the
kind of elements around it, and decides whether the block belongs to the article.
The tree is grown from a small table of labelled blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math mrow mi mo mn ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mspace mpadded semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("script style noscript template head title annotation annotation-xml svg object iframe canvas select option textarea button".split())
#: What a page's head may hold; any other element begins the body, whether or not the head was closed.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_FRAME = frozenset("nav footer aside form menu dialog".split())
_FRAME_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscribe|share|social|related|comments?|replies|disqus|pagination|pager|login|search|widget|toolbar|copyright)($|[\s_-])",
    re.I,
)
#: Names that tell of a page's layout or state, such as has-sidebar, no-sidebar and comments-open, not what the element holds.
_STATE_NAMES = re.compile(r"(^|[_-])(has|no|with|without|is|hide|show)[_-]|[_-](open|opened|closed|on|off|enabled|disabled)$", re.I)
#: Frames whose articles are not the page's own: comments, and teasers of other pages.
_OTHERS = frozenset("nav footer aside".split())
_OTHERS_NAMES = re.compile(r"(^|[_-])(related|comments?|replies|disqus|promo\w*|sponsor\w*|footer)($|[_-])", re.I)
_MAIN_NAMES = re.compile(r"(^|[\s_-])(article|content|main|post|story|entry|body)($|[\s_-])", re.I)
_WHITE = re.compile(r"\s+")


class Block(NamedTuple):
    text: str
    words: int
    linked: float  # share of its characters that lie in links
    framed: bool  # inside navigation, a footer, a form, an advert...
    main: bool  # inside an article or main element


def _frame(tag: str, names: list[str]) -> int:
    """Whether an element frames the article: 0 no, 1 unless an article lies in it, 2 even then."""
    if tag in ("html", "body"):
        return 0
    names = [n for n in names if _FRAME_NAMES.search(n) and not _STATE_NAMES.search(n)]
    if tag in _OTHERS or any(_OTHERS_NAMES.search(n) for n in names):
        return 2
    return int(tag in _FRAME or bool(names))


class _Blocks(HTMLParser):
    """Cuts a page into text blocks.  Unclosed and stray tags are put up with."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, unseen, framed as by _frame, main
        self.n_open: Counter[str] = Counter()  # by tag, so that stray end tags cost nothing
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.found: list[Block] = []

    def _state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def _end_block(self) -> None:
        text = _WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            _, framed, main = self._state()
            self.found.append(Block(text, text.count(" ") + 1, min(1.0, self.linked / len(text)), framed > 0, main))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
        if self.n_open["head"] and tag not in _IN_HEAD and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)
        if tag in _VOID:
            return
        if tag == "p":  # a paragraph ends an open one, with the inline elements left open in it
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == "p" or self.open[i][0] not in _INLINE), -1)
            if at >= 0 and self.open[at][0] == "p":
                self._close(at)
        unseen, framed, main = self._state()
        if tag == "a":
            self.links += 1
        elif tag not in _INLINE:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split()
            own = tag in ("article", "main") or any(_MAIN_NAMES.search(n) for n in names)
            if tag == "main" or tag == "article" and not main and framed < 2:
                framed = 0  # what lies around the article does not make it a frame
            # A page header is a frame; a header within the article is part of it.
            framed = max(framed, _frame(tag, names), int(tag == "header" and not main))
            main = main or own
        self.n_open[tag] += 1
        self.open.append((tag, unseen or tag in _UNSEEN, framed, main))

    def _close(self, at: int) -> None:
        self.links -= sum(t[0] == "a" for t in self.open[at:])
        self.n_open.subtract(t[0] for t in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        if not self.n_open[tag]:
            return
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None and (tag not in _INLINE or all(t[0] in _INLINE for t in self.open[at:])):
            self._close(at)

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; character references are decoded, white space is one space."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.found


def features(page: list[Block]) -> np.ndarray:
    """Word count and link density of each block, the one before and the one after, and the elements around it."""
    own = np.array([(b.words, b.linked) for b in page], float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    kinds = np.array([(b.framed, b.main) for b in page], float).reshape(-1, 2)
    return np.hstack([own, around[:-2], around[2:], kinds])


#: Labelled blocks, made up for training: words and link density of the block, the one before and the one after,
#: whether it lies in a frame, whether in a main element; then 1 for article text.
LABELLED_BLOCKS = [
    (6, 1.0, 0, 0.0, 5, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (12, 0.8, 1, 1.0, 40, 0.0, 1, 0, 0),
    (8, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0), (35, 0.0, 2, 0.0, 60, 0.1, 1, 0, 0), (14, 0.0, 80, 0.0, 0, 0.0, 1, 0, 0),
    (5, 0.2, 70, 0.0, 3, 0.0, 1, 0, 0), (60, 0.1, 3, 0.0, 4, 0.0, 1, 0, 0), (25, 0.0, 90, 0.0, 30, 0.0, 1, 1, 0),
    (3, 0.0, 60, 0.0, 50, 0.0, 1, 1, 0), (80, 0.0, 4, 0.0, 70, 0.0, 1, 1, 0), (2, 1.0, 40, 0.0, 2, 1.0, 1, 1, 0),
    (9, 0.0, 8, 0.0, 60, 0.0, 0, 1, 1), (70, 0.0, 9, 0.0, 80, 0.0, 0, 1, 1), (1, 0.0, 50, 0.0, 45, 0.0, 0, 1, 1),
    (2, 0.0, 3, 0.0, 30, 0.0, 0, 1, 1), (120, 0.1, 60, 0.0, 5, 0.2, 0, 1, 1), (4, 0.0, 110, 0.0, 10, 0.1, 0, 1, 1),
    (30, 0.3, 40, 0.0, 50, 0.0, 0, 1, 1), (6, 1.0, 60, 0.0, 40, 0.0, 0, 1, 1), (15, 0.0, 1, 1.0, 2, 0.0, 0, 1, 1),
    (3, 0.0, 2, 1.0, 3, 1.0, 0, 1, 1), (5, 0.0, 2, 0.0, 0, 0.0, 0, 1, 1), (4, 0.9, 3, 1.0, 5, 1.0, 0, 1, 1),
    (2, 1.0, 3, 0.0, 2, 0.5, 0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1), (300, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1),
    (60, 0.0, 8, 0.0, 70, 0.0, 0, 0, 1), (45, 0.1, 55, 0.0, 50, 0.0, 0, 0, 1), (25, 0.0, 60, 0.0, 30, 0.0, 0, 0, 1),
    (90, 0.0, 5, 1.0, 40, 0.0, 0, 0, 1), (7, 0.0, 50, 0.0, 65, 0.0, 0, 0, 1), (12, 0.0, 70, 0.0, 48, 0.0, 0, 0, 1),
    (35, 0.0, 30, 0.1, 4, 0.9, 0, 0, 1), (4, 0.9, 3, 1.0, 5, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0),
    (15, 0.9, 4, 1.0, 12, 0.8, 0, 0, 0), (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0), (4, 0.0, 3, 0.0, 2, 0.5, 0, 0, 0),
    (40, 0.8, 5, 0.9, 6, 1.0, 0, 0, 0), (5, 0.0, 2, 0.0, 0, 0.0, 0, 0, 0), (6, 0.5, 3, 0.9, 4, 0.8, 0, 0, 0),
    # Only and last blocks, then first ones and those between links, outside main elements.
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (12, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (300, 0.1, 0, 0.0, 0, 0.0, 0, 0, 1),
    (5, 1.0, 0, 0.0, 0, 0.0, 0, 0, 0), (60, 0.9, 0, 0.0, 0, 0.0, 0, 0, 0), (40, 0.0, 60, 0.0, 0, 0.0, 0, 0, 1),
    (9, 0.0, 80, 0.0, 0, 0.0, 0, 0, 1), (70, 0.1, 45, 0.1, 0, 0.0, 0, 0, 1), (60, 0.0, 3, 1.0, 0, 0.0, 0, 0, 1),
    (25, 0.0, 2, 0.0, 0, 0.0, 0, 0, 1), (30, 0.9, 50, 0.0, 0, 0.0, 0, 0, 0), (6, 1.0, 60, 0.0, 0, 0.0, 0, 0, 0),
    (3, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0), (60, 0.0, 0, 0.0, 50, 0.0, 0, 0, 1), (8, 0.0, 0, 0.0, 60, 0.0, 0, 0, 1),
    (45, 0.0, 4, 1.0, 5, 1.0, 0, 0, 1), (80, 0.1, 2, 1.0, 3, 1.0, 0, 0, 1), (70, 0.9, 60, 0.0, 50, 0.0, 0, 0, 0),
    (8, 1.0, 55, 0.0, 60, 0.0, 0, 0, 0), (50, 0.9, 4, 1.0, 70, 0.0, 0, 0, 0),
    # Short only blocks, and short paragraphs between long ones.
    (3, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (3, 0.0, 60, 0.0, 50, 0.0, 0, 0, 1), (1, 0.0, 45, 0.0, 70, 0.0, 0, 0, 1), (5, 0.0, 20, 0.0, 25, 0.0, 0, 0, 1),
]


def grow(x: np.ndarray, y: np.ndarray, depth: int = 7) -> tuple | bool:
    """A decision tree by least Gini impurity: ``(feature, threshold, up to it, above it)``, or a label at a leaf."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for t in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= t
            impurity = sum(s.sum() * y[s].mean() * (1 - y[s].mean()) for s in (low, ~low))
            best = min(best, (impurity, f, float(t)))
    _, f, t = best
    low = x[:, f] <= t
    if low.all() or not low.any():
        return bool(y.mean() >= 0.5)
    return f, t, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


@cache
def block_tree() -> tuple:
    """The tree grown from ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, float)
    return grow(table[:, :-1], table[:, -1] == 1)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a null or empty page and where nothing is article text."""
    page = blocks(html or "")
    kept = []
    for block, row in zip(page, features(page).tolist(), strict=True):
        node = block_tree()
        while isinstance(node, tuple):
            f, t, low, high = node
            node = low if row[f] <= t else high
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extracted(html: Column) -> Column:
    """``main_text`` as a column."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
