"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut at its block-level tags. What speaks for a block is its number of words, the share of them
in links, the same two figures of the blocks around it, and where it stands: inside an article, or inside
a part of the page that by tag, role or class holds no article text. A tree trained on the labelled blocks
below weighs these; it is grown anew in a few milliseconds wherever it is needed.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.corpus import steps

#: Labelled blocks: words, share in links, the same of the block before and after, in an article part,
#: in another part (menu, advert, form ...), and whether the block belongs to the main text.
LABELLED_BLOCKS = """
 12 0.0   0 0.0  80 0.0  1 0  1
  1 0.0   0 0.0   1 0.0  1 0  1
  1 0.0  60 0.0  45 0.0  1 0  1
  2 0.0   3 0.0   2 0.0  1 0  1
  4 0.0   1 1.0   9 0.0  1 0  1
 60 0.1  12 0.0  70 0.0  1 0  1
 25 0.4  70 0.0  60 0.0  1 0  1
  3 1.0  80 0.0  75 0.0  1 0  1
150 0.0  90 0.0   1 0.0  1 0  1
300 0.0   2 1.0   5 0.0  1 0  1
  5 0.0   8 0.0   0 0.0  1 0  1
  1 0.0   1 1.0   0 0.0  1 0  1
  3 1.0   4 1.0   3 1.0  1 0  0
  6 1.0   5 1.0   7 1.0  1 0  0
  1 1.0   1 1.0   1 1.0  0 1  0
  2 1.0   0 0.0   1 1.0  0 1  0
  8 0.0   1 1.0  12 0.0  0 1  0
 10 0.0  90 0.0   0 0.0  0 1  0
 60 0.0  70 0.0  80 0.0  0 1  0
200 0.0   3 0.0   2 0.0  0 1  0
  1 0.0   1 0.0  50 0.0  0 1  0
 40 0.2  60 0.0  30 0.1  1 1  0
 90 0.0  80 0.0  85 0.0  1 1  0
  5 0.0  70 0.0  60 0.0  1 1  0
  2 1.0  70 0.0   2 1.0  1 1  0
 70 0.0  60 0.0  80 0.0  0 0  1
 45 0.1   9 0.0  90 0.0  0 0  1
120 0.0   1 1.0   2 1.0  0 0  1
 30 0.0   2 1.0  40 0.0  0 0  1
  8 0.0   1 1.0  90 0.0  0 0  1
  6 0.0  80 0.0  75 0.0  0 0  1
  3 0.0  60 0.0  50 0.0  0 0  1
 20 0.0  70 0.0   3 0.0  0 0  1
  4 0.0   1 1.0   2 1.0  0 0  0
  7 0.0   2 1.0   5 0.0  0 0  0
  5 0.0   6 0.0   0 0.0  0 0  0
  9 1.0   8 1.0  60 0.0  0 0  0
 30 0.9  20 0.8  25 0.9  0 0  0
  2 1.0  60 0.0   3 1.0  0 0  0
 50 0.8   3 1.0   4 1.0  0 0  0
"""

#: Tags that begin and end a block.
BREAKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page. A head needs no end tag; what it holds is in this list.
SKIPPED = set("script style noscript template iframe object svg math canvas audio video select textarea button title".split())
#: Parts of a page that hold no article text, by tag, by role and by a word of a class or id.
OTHER_TAGS = {"nav", "aside", "footer", "form", "dialog", "menu"}
OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
OTHER_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer login menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "promotion recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names of a class that say an element holds the page or its text, and words by which a name tells of the
#: layout: "post comments-open" and "has-sidebar" are no comments and no sidebar.
TEXT_NAMES = set("article container content entry hentry layout main page post site story wrap wrapper".split())
LAYOUT_WORDS = {"has", "no", "with", "without"}
#: Heads of pages; the head of an article belongs to it.
HEADS = {"header", "masthead", "topbar"}

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
UNQUOTED_END = re.compile(r"""=\s*[^\s"']*\Z""")
#: Attributes that can tell what part of the page an element is.
TELLING = {"class", "id", "role", "hidden", "aria-hidden"}


@dataclass
class Block:
    text: str
    words: int
    linked: float
    article: bool
    other: bool


@dataclass(eq=False)
class Element:
    """An open or closed element. ``article`` and ``other`` also hold for all that is in it."""

    tag: str
    parent: Element | None = None
    #: Opens an article part, and stands in one.
    opens: bool = False
    article: bool = False
    #: Is another part by tag, role or being hidden, or stands in one.
    other: bool = False
    #: Words of its class or id that speak for another part, and how many elements from the root on have such.
    names: frozenset[str] = frozenset()
    level: int = 0
    #: Words outside links that no such element inside it holds.
    words: int = 0


def told(attributes: str) -> dict[str, str]:
    """The telling attributes of a tag; the first of a name counts."""
    found = {}
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() in TELLING:
            found.setdefault(name.lower(), value.strip("\"'").lower())
    return found


def opened(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    """The element that a start tag opens in ``parent``."""
    if tag in ("body", "html"):
        return Element(tag, parent, False, parent.article, parent.other, level=parent.level)
    role, names = attributes.get("role"), set()
    whole = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    for name in whole:
        words = set(re.split(r"[^a-z]+", name))
        if words.isdisjoint(LAYOUT_WORDS):
            names |= words
    heads = not parent.article and not names.isdisjoint(HEADS)
    names &= OTHER_WORDS
    if not TEXT_NAMES.isdisjoint(whole):
        names &= set(whole)
    other = tag in OTHER_TAGS or role in OTHER_ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true"
    other |= heads or (tag == "header" and not parent.article)
    opens = tag in ("article", "main") or role in ("main", "article")
    return Element(
        tag, parent, opens, parent.article or opens, parent.other or other, frozenset(names), parent.level + bool(names)
    )


def settle(blocks: list[Block], places: list[Element], articles: list[Element]) -> None:
    """Mark the blocks in parts that a class or id names as another part, such as comments.

    Such names don't count for the page's article and the elements around it. The article is that of
    ``articles`` in the fewest named parts, without those that have less than a tenth of the largest one's
    text. The first of ``articles`` is the page itself, whose text may stand in no article part.
    """
    if not any(place.level for place in places):
        return
    for block, place in zip(blocks, places):
        inside: Element | None = place
        while inside:
            inside.words += 0 if block.other else round(block.words * (1 - block.linked))
            inside = None if inside.names else inside.parent
    found = [e for e in articles if not e.other and e.words]
    most = max((e.words for e in found), default=0)
    found = [e for e in found if 10 * e.words >= most]
    best = min(found, key=lambda e: (e.level, -e.words), default=None)
    cleared = set()
    for article in found:
        # Pages with several articles name them alike.
        if article.level == best.level and article.names == best.names:
            inside = article
            while inside:
                cleared.add(inside)
                inside = inside.parent
    for block, place in zip(blocks, places):
        inside = place
        while inside and not block.other:
            block.other = bool(inside.names) and inside not in cleared
            inside = inside.parent


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order. Tags that are never closed, or never opened, do no harm."""
    blocks: list[Block] = []
    pieces: list[str] = []
    links: list[str] = []
    stack, places = [Element("")], []
    articles = stack[:]
    endless: set[str] = set()
    in_link, at = False, 0

    def add(text: str) -> None:
        pieces.append(text)
        if in_link:
            links.append(text)

    def close() -> None:
        words = html.unescape("".join(pieces)).split()
        if words:
            linked = len(html.unescape("".join(links)).split()) / len(words)
            blocks.append(Block(" ".join(words), len(words), min(1.0, linked), stack[-1].article, stack[-1].other))
            places.append(stack[-1])
        pieces.clear()
        links.clear()

    # Behind the last ">" no tag can end. Looking for one from every "<" there would take quadratic time.
    last = page.rfind(">") + 1
    while found := TOKEN.search(page, at, last):
        add(page[at : found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):  # a comment to the end of the page
            at = len(page)
        tag = (found[2] or "").lower()
        if tag in SKIPPED:
            if found[1] or tag in endless or (found[3].endswith("/") and not UNQUOTED_END.search(found[3])):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):  # code to the end of the page
                at = len(page)
            else:
                endless.add(tag)
        elif tag == "a":
            in_link = not found[1]
            if links:
                links.append(" ")
        elif tag == "br":
            add(" ")
        elif tag in BREAKS or tag == "menu":
            close()
            in_link = False
            if found[1]:
                start = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
                if start:
                    del stack[start:]
                continue
            if stack[-1].tag == "p":  # any block ends a paragraph
                stack.pop()
            attributes = told(found[3]) if found[3] else {}
            if attributes or tag not in ("p", "li", "hr", "td", "tr", "dt", "dd"):
                stack.append(opened(tag, attributes, stack[-1]))
                if stack[-1].opens:
                    articles.append(stack[-1])
                if tag == "hr":
                    stack.pop()
    add(page[at:].partition("<!--")[0])
    close()
    settle(blocks, places, articles)
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block, in the columns of LABELLED_BLOCKS."""
    own = np.array([(b.words, b.linked) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    places = np.array([(b.article, b.other) for b in blocks], dtype=float).reshape(-1, 2)
    return np.concatenate([own, before[: len(own)], after[: len(own)], places], axis=1)


class DecisionTree:
    """A binary tree that splits where the Gini impurity falls most."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6):
        self.keep = bool(labels.mean() >= 0.5)
        self.column = None
        best = labels.var() * len(labels) - 1e-9
        if not depth or best <= 0:
            return
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                left = rows[:, column] < cut
                impurity = labels[left].var() * left.sum() + labels[~left].var() * (~left).sum()
                if impurity < best:
                    best, self.column, self.cut = impurity, column, cut
        if self.column is not None:
            left = rows[:, self.column] < self.cut
            self.below = DecisionTree(rows[left], labels[left], depth - 1)
            self.above = DecisionTree(rows[~left], labels[~left], depth - 1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(rows), self.keep)
        left = rows[:, self.column] < self.cut
        kept = np.empty(len(rows), dtype=bool)
        kept[left], kept[~left] = self.below.predict(rows[left]), self.above.predict(rows[~left])
        return kept


def trained_tree() -> DecisionTree:
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], dtype=float)
    return DecisionTree(table[:, :-1], table[:, -1])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html), from the whole page.

    Returns page_id, url and text: the kept blocks in page order, joined by one space, with character
    references decoded and white space inside a block turned into single spaces. A null or empty page, and
    one without main text, gives an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = trained_tree()
        for batch in steps(batches, "html"):
            pages_ = [text_blocks(page) for page in batch["html"].to_pylist()]
            kept = tree.predict(np.concatenate([features(blocks) for blocks in pages_]))
            found, at = [], 0
            for blocks in pages_:
                found.append(" ".join(b.text for b, keep in zip(blocks, kept[at : at + len(blocks)]) if keep))
                at += len(blocks)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    known = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return known.mapInArrow(extract, "page_id long, url string, text string")
