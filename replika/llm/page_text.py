"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one for each block of the page. The text lengths are summed over a
sliding window of lines: where the sum surges the article begins, where it dives to nothing the
article ends, and the text between is kept. Text in menus, adverts, forms and the like, found by
their tags and names, is removed first and leaves a gap in the distribution, as do the borders of a
marked article. If the largest surge lies in a marked article, the marks are the borders of what is
kept. Text in links does not count as length, so lists of links make no surge.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replika.llm.words import text_slices

WINDOW_LINES = 3
#: Characters in a window that start a part of the article besides the largest one.
SURGE = 80
#: A line that separates parts of a page.
BORDER = ("", 0, ())

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)>|<[!?][^>]*>""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[^a-z]+")
UNFINISHED_TAG = re.compile(r"</?[a-z][^>]*\Z", re.I)
#: Tags that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is never part of an article.
OUTSIDE = frozenset("nav header footer aside form menu dialog button select head".split())
#: Parts of class, id and role names that mark such text.
OUTSIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disclaimer disqus footer gdpr header login menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion promotions recommended related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar widget".split()
)
ARTICLE = frozenset(("article", "main"))
#: With one of these, a header belongs to the article and holds its title.
ARTICLE_NAMES = frozenset(("article", "content", "entry", "post", "story"))


def _outside(attributes: str) -> bool:
    """Whether the names of an element mark its text as no part of an article."""
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = set(NAME_PARTS.split(name))
            if parts & OUTSIDE_NAMES and not ("header" in parts and parts & ARTICLE_NAMES):
                return True
    return False


def page_lines(page: str, shown: frozenset[int] = frozenset()) -> tuple[list[tuple[str, int, tuple[int, ...]]], dict[int, int]]:
    """The lines of a page, and how many characters each part that was left out for its names has.

    A line is its text, its number of characters outside links, and the marked articles that it lies in. A part
    that is left out becomes empty lines, and so does each border of a marked article. Parts are known by where they
    begin in the page; those in ``shown`` are not left out.
    """
    lines: list[tuple[str, int, tuple[int, ...]]] = []
    text: list[str] = []
    linked: list[str] = []
    articles: list[int] = []
    left_out: dict[int, int] = {}
    links = at = part_at = 0
    hidden: list[str] = []

    def end_line() -> None:
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            if line:
                inner = " ".join(html.unescape("".join(linked)).split())
                lines.append((line, len(line) - len(inner), tuple(articles)))
            text.clear()
            linked.clear()

    def add(part: str) -> None:
        if part and not hidden:
            text.append(part)
            if links:
                linked.append(part)
        elif part_at in left_out:
            left_out[part_at] += len(part.strip())

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(token[2] or token[5]), token[4] or token[7] or ""
        block = tag in BLOCKS
        if hidden:
            if hidden[-1] == "p" and block:
                hidden.pop()
            elif closing and tag in hidden:
                del hidden[len(hidden) - 1 - hidden[::-1].index(tag) :]
                continue
            elif tag in ARTICLE and not closing and not attributes:
                hidden.clear()
            elif not closing and tag == hidden[0]:
                hidden.append(tag)
            if hidden:
                continue
        if block:
            end_line()
        elif tag == "br" or tag in ("td", "th"):
            add(" ")
        if tag == "a":
            links = 0 if closing else 1
        if tag in ARTICLE and len(articles) == closing:
            lines.extend([BORDER] * WINDOW_LINES)
        if closing:
            if tag in ARTICLE and articles:
                articles.pop()
            continue
        if tag in VOID or attributes.endswith("/"):
            continue
        named = tag not in OUTSIDE and tag not in ("html", "body") and (tag not in ARTICLE or "comment" in attributes)
        named = named and token.start() not in shown and _outside(attributes)
        if named or tag in OUTSIDE:
            end_line()
            lines.extend([BORDER] * WINDOW_LINES if not articles else [])
            hidden.append(tag)
            part_at = token.start()
            left_out.update({part_at: 0} if named else {})
        elif tag in ARTICLE:
            articles.append(token.start())
    add(UNFINISHED_TAG.sub("", page[at:]))
    end_line()
    return lines, left_out


def _visible_lines(page: str) -> list[tuple[str, int, tuple[int, ...]]]:
    """The lines of a page.

    A part whose names speak against it counts after all if hardly any text, and none of a marked article, is left without it.
    """
    shown: frozenset[int] = frozenset()
    while True:
        lines, left_out = page_lines(page, shown)
        largest = max(left_out, key=left_out.get, default=None)
        if largest is None or any(size and inside for _, size, inside in lines):
            return lines
        if sum(size for _, size, _ in lines) >= min(SURGE, left_out[largest]):
            return lines
        shown |= {largest}


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by an empty line; empty if there is none."""
    lines = _visible_lines(page or "")
    sizes = np.array([0, *(size for _, size, _ in lines), *[0] * WINDOW_LINES], np.int64)
    sums = np.convolve(sizes, np.ones(WINDOW_LINES, np.int64), "valid")
    surges = np.flatnonzero((sums[1:] > 0) & (sums[:-1] == 0))
    dives = np.flatnonzero((sums[1:] == 0) & (sums[:-1] > 0))
    if sums[0] > 0:
        surges = np.concatenate([[0], surges])
    if not len(surges):
        return "\n\n".join(line for line, _, inside in lines if inside and line)
    main = int(np.add.reduceat(sizes, surges + 1).argmax())
    firsts = [surge + int(np.flatnonzero(sizes[surge + 1 :])[0]) for surge in surges]
    if own := lines[firsts[main]][2]:
        return "\n\n".join(line for line, _, inside in lines if own[-1] in inside and line)
    # Parts that only lists of links set apart from the main one belong to it, however short they are.
    borders = np.flatnonzero([line == BORDER for line in lines])
    stretch = np.searchsorted(borders, firsts)
    kept: list[str] = []
    for at, (surge, dive, first) in enumerate(zip(surges, dives, firsts)):
        if stretch[at] == stretch[main] or sums[surge : dive + 1].max() >= SURGE:
            kept += [line for line, _, _ in lines[first:dive] if line]
    return "\n\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "html"):
            found = [main_text(page) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, pa.string())], ["row", "html"])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """One row (row, text) per row of ``pages``; ``row`` holds the page's other columns.

    Character references are decoded and white space inside a block becomes one space. A null or
    empty page, and one without an article, has an empty text.
    """
    others = [c for c in pages.columns if c != html_col]
    frame = pages.select(F.struct(*others).alias("row"), F.col(html_col).alias("html"))
    return frame.mapInArrow(_extract, frame.schema).withColumnRenamed("html", "text")
