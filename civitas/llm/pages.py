"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped into a list of text blocks in page order. Blocks of menus, headers, adverts and the like keep
their place but weigh nothing. Over a sliding window of blocks the summed weights surge where a stretch of the article
begins and dive where it ends, at its end or before a list of links or a box; all such stretches are kept whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import documents

#: Elements whose content is never page text.
HIDDEN = "script style noscript template svg head iframe object select textarea math canvas audio video"
#: Elements that hold page furniture.
FURNITURE = "nav header footer aside form menu dialog button"
#: Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = (
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
#: Elements that begin and end a block; all others run on within it.
BLOCKS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul"
)
#: Elements without an end tag.
VOID = "area base br col embed hr img input link meta source track wbr"

HIDDEN, FURNITURE, FURNITURE_NAMES, BLOCKS, VOID = (frozenset(names.split()) for names in (HIDDEN, FURNITURE, FURNITURE_NAMES, BLOCKS, VOID))
MAIN = frozenset({"article", "main"})
#: Elements that hold a part of a page, rather than a paragraph, list or table of it.
SECTIONS = frozenset({"article", "center", "div", "main", "section", "td"})
#: Elements that hold one text. A name such as ``market-share`` doesn't make them furniture, one such as ``share`` does.
TEXTS = frozenset({"blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"})
#: Hidden elements whose content is no markup.
RAW = frozenset({"script", "style", "textarea"})
#: Elements that end the one before them, if its end tag is left out: which ones, and the elements around both.
ENDED_BY_NEXT = {
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["tr", "table"])),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (["thead", "tbody", "tfoot"], ["table"])),
}

#: A tag ends before the next one begins, unless that stands in quotes; so a page of unfinished tags is read once.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

WINDOW, SURGE = 3, 80


def is_furniture(tag: str, attributes: str, article: bool = False) -> bool:
    """Whether an element is page furniture by its tag or names. The header of an ``article`` is not: it holds the title."""
    if tag in FURNITURE:
        return not (article and tag == "header")
    if tag in MAIN or tag == "body" or "=" not in attributes:
        return False
    names = [name for found in NAMED.findall(attributes) for value in found for name in value.split()]
    marks = FURNITURE_NAMES - {"header"} if article else FURNITURE_NAMES
    judge = all if tag in TEXTS else any
    return any(parts and judge(part.lower() in marks for part in parts) for parts in map(NAME_PARTS.findall, names))


class OpenElements:
    """The open elements of a page. Those whose end tag is left out end where HTML ends them.

    An article or main element is closed by its own end tag or that of another one around it only.
    """

    def __init__(self) -> None:
        self.tags: list[str] = []
        # The number of the innermost section at each depth, from that of the page itself on.
        self.sections, self.newest = [0], 0
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def last(self, tags: Iterable[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def open(self, tag: str) -> None:
        self.places[tag].append(len(self.tags))
        self.tags.append(tag)
        self.newest += tag in SECTIONS
        self.sections.append(self.newest if tag in SECTIONS else self.sections[-1])

    def cut(self, size: int) -> None:
        while len(self.tags) > size:
            self.places[self.tags.pop()].pop()
            self.sections.pop()

    def left_by(self, tag: str, opens: bool) -> int:
        """How many elements stay open at a start or end tag."""
        size = len(self.tags)
        if not opens:
            at = self.last([tag])
            return at if at >= 0 and (tag in MAIN or at > self.last(MAIN)) else size
        if size and (self.tags[-1] == "p" and tag in BLOCKS or self.tags[-1] == "head" and tag in BLOCKS and tag != "title"):
            size -= 1
        if tag in ENDED_BY_NEXT:
            siblings, around = ENDED_BY_NEXT[tag]
            if (at := self.last(siblings)) > max(self.last(around), self.last(MAIN)):
                size = min(size, at)
        return size


class Block(NamedTuple):
    """``own``: its characters outside links, 0 for furniture and lines of links; ``section``: the number of the element
    that holds it, 0 for the page itself; ``article``: whether it is in an article element."""

    text: str
    own: int
    section: int
    article: bool


def text_blocks(html: str) -> list[Block]:
    """The page's text blocks with white space collapsed. Furniture has no text, and no block in an article element.

    An element named like furniture that holds a main heading and most of the page's text is a wrapper around the article.
    """
    blocks, wrappers = read_blocks(html, frozenset())
    return read_blocks(html, wrappers)[0] if wrappers else blocks


def read_blocks(html: str, wrappers: frozenset[int]) -> tuple[list[Block], frozenset[int]]:
    """The text blocks, and where the tags of further wrappers begin; ``wrappers``: those that are known."""
    blocks: list[Block] = []
    # Text and main headings so far, and for each open section named like furniture: its depth, place, and both at its start.
    read = headings = 0
    suspects: list[tuple[int, int, int, int]] = []
    held: list[tuple[int, int]] = []
    part: list[str] = []
    linked = links = 0
    elements = OpenElements()
    # Where the outermost furniture block and the outermost element without page text lie among the open elements.
    furniture = hidden = None

    def close(paragraph: bool = False) -> None:
        nonlocal part, linked, read
        if text := " ".join(unescape("".join(part)).split()):
            article = elements.last(MAIN) >= 0
            own = max(len(text) - linked, 0)
            own = own if 2 * own > len(text) else 0
            read += own
            if furniture is None:
                # A div that holds nothing but a text is a paragraph of the element around it.
                blocks.append(Block(text, own, elements.sections[-2 if paragraph and own else -1], article))
            elif not article:
                blocks.append(Block("", 0, 0, False))
        part, linked = [], 0

    def leave(size: int) -> None:
        while suspects and suspects[-1][0] >= size:
            _, place, text_before, headings_before = suspects.pop()
            if headings > headings_before:
                held.append((place, read - text_before))

    at, opened = 0, False
    for found in MARKUP.finditer(html):
        if found.start() < at:
            continue
        if hidden is None:
            piece = html[at : found.start()]
            part.append(piece)
            linked += len(piece) if links else 0
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        opens = not found[1]
        left = elements.left_by(tag, opens)
        main = opens and tag in MAIN
        if hidden is not None and (main or left <= hidden):
            hidden = None
        if tag in BLOCKS and hidden is None:
            close(paragraph=opened and not opens and tag == "div" == elements.tags[-1])
            opened = opens and tag not in VOID
        if furniture is not None and (main or left <= furniture):
            furniture = None
        leave(left)
        elements.cut(left)
        if tag == "br":
            part.append(" ")
        elif tag == "a":
            links = int(opens)
        if not opens or tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        # Furniture within a line, such as a share button, is left out of the block around it.
        named = hidden is None and found.start() not in wrappers and is_furniture(tag, found[3], elements.last(MAIN) >= 0)
        if named and tag in SECTIONS:
            suspects.append((len(elements.tags), found.start(), read, headings))
        headings += tag == "h1" and hidden is None
        named = named and furniture is None
        if tag in HIDDEN or named and tag not in BLOCKS:
            hidden = len(elements.tags) if hidden is None else hidden
        elif named:
            furniture = len(elements.tags)
        if tag in BLOCKS or tag in HIDDEN or hidden is not None:
            elements.open(tag)
    if hidden is None:
        part.append(html[at:])
    close()
    leave(0)
    return blocks, frozenset(place for place, text in held if 2 * text > read)


def main_text(html: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The blocks of the page's content, joined by empty lines; "" if there are none.

    The text surges at the first weighted block of a window that sums to ``surge`` or more, and dives before a
    window that sums to nothing. In an article element each block weighs at least ``SURGE``, so that short paragraphs
    hold together. All stretches from surge to dive are content; if most text is in an article element, those with
    such text. Between and behind them, text of the same part of the page is content too, with the links in between.
    If no window surges, the stretch with the most text counts.
    """
    blocks = text_blocks(html or "")
    weight = np.array([max(b.own, SURGE) if b.article else b.own for b in blocks] + [0] * window)
    ahead = np.convolve(weight, np.ones(window, dtype=int))[window - 1 :]
    stretches: list[range] = []
    for low in (surge, 1):
        start = None
        for i in range(len(blocks) + 1):
            if start is None and i < len(blocks) and weight[i] and ahead[i] >= low:
                start = i
            elif start is not None and not ahead[i]:
                stretches.append(range(start, i))
                start = None
        if stretches:
            break
    else:
        return ""
    heaviest = max(stretches, key=lambda stretch: sum(blocks[i].own for i in stretch))
    if any(blocks[i].article for i in heaviest):
        kept = {i for stretch in stretches if any(blocks[i].article for i in stretch) for i in stretch}
    else:
        kept = {i for stretch in (stretches if low == surge else [heaviest]) for i in stretch}
        first = {blocks[i].section: i for i in sorted(kept, reverse=True) if blocks[i].own}
        last = {b.section: i for i, b in enumerate(blocks) if b.own}
        kept |= {i for i, b in enumerate(blocks) if b.section and b.section in first and first[b.section] <= i <= last[b.section]}
    return "\n\n".join(blocks[i].text for i in sorted(kept) if blocks[i].text)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` (replaced if there): the main text of each page.

    A null or empty page, or one without text, gives an empty string. Pages are read whole, each by itself, so
    repeated rows and other columns stay as they are; an empty table gives an empty result.
    """
    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(text, extracted(F.coalesce(html, F.lit(""))))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = extract_main_text(documents(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
