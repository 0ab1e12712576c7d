"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never part of an article.
SKIPPED = {"nav", "footer", "aside", "head", "noscript", "iframe", "template", "svg", "button",
           "select", "dialog", "object", "canvas", "menu"}
# Words of class, id and role values that mark boilerplate containers.
SKIPPED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Those of them whose containers bring text of their own, which can be longer than a short article.
APART = {"comment", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "replies"}
# Elements of a form that are skipped where the form holds the article.
LABELS = {"label", "legend", "datalist"}
# Characters of a line block at which text begins.
SURGE = 86
# Elements that run inside a line of text; every other one starts a new line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[/!?][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.I | re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=2000)
def _marks(attrs: str) -> frozenset[tuple[str, str]]:
    """Boilerplate words in an element's class, id and role, each with the name that holds it."""
    names = [name for found in NAMES.findall(attrs) for name in "".join(found).split()]
    return frozenset((word.lower(), name) for name in names for word in WORD.findall(name) if word.lower() in SKIPPED_NAMES)


class Region:
    """A part of the page that its markup sets off: an article element, or a container with boilerplate marks."""

    def __init__(self, outer: Region | None = None, marks: frozenset[tuple[str, str]] = frozenset(), kind: str = ""):
        self.outer, self.marks, self.kind = outer, marks, kind
        self.all_marks: frozenset[tuple[str, str]] = marks | outer.all_marks if outer else marks
        self.size, self.hidden = 0, False  # size: characters outside links, without inner regions


def _held(regions: list[Region]) -> set[tuple[str, str]]:
    """Marks whose containers hold most of the regions' text."""
    sizes: Counter = Counter()
    for region in regions:
        for mark in region.all_marks:
            sizes[mark] += region.size
    total = sum(region.size for region in regions)
    return {mark for mark, size in sizes.items() if 2 * size > total and (mark[0] not in APART or total - size < min(SURGE, size))}


def hide_boilerplate(regions: list[Region]) -> None:
    """Set ``hidden`` for the regions that are boilerplate; outer regions come first.

    A name such as ``has-sidebar`` or ``elementor-widget`` can also mark what
    holds the article. So a name is no sign of boilerplate on a page where its
    containers hold the main element, most of the text outside links (of the
    page or of its article), or an article longer than all that is left without it.
    """
    content = _held(regions)

    def hide() -> int:
        """Hide by the marks that are not known to hold content; returns the characters left."""
        for region in regions:
            words = {word for word, _ in region.marks} - {word for word, _ in region.marks & content}
            region.hidden = bool(words) or region.outer is not None and region.outer.hidden
        return sum(region.size for region in regions if not region.hidden)

    # Comments and the like are no measure for the rest.
    rest = [region for region in regions if not any(word in APART for word, _ in region.all_marks - content)]
    content |= _held(rest)
    left = hide()

    totals = {region: region.size for region in regions}
    for region in reversed(regions):
        if region.outer is not None:
            totals[region.outer] += totals[region]
    sizes = {region: totals[region] for region in regions if region.kind}
    found = ([x for x in sizes if x.kind == "main" and sizes[x]] or [x for x in sizes if not x.hidden and sizes[x]]
             or [x for x in rest if x.kind and sizes[x] > left])
    if found:
        story = max(found, key=sizes.__getitem__)
        content |= story.all_marks
        inside = {story}
        for x in regions:
            if x.outer in inside:
                inside.add(x)
        content |= _held([x for x in regions if x in inside and not any(word in APART for word, _ in x.all_marks - content)])
        hide()


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """The page's lines with markup stripped: text, characters that count, inside an article element.

    A line is the text of one block element, and text inside links does not
    count. Boilerplate containers and nested tags leave no lines; empty ones
    come from line breaks and hard spaces, as a reader sees them.
    """
    lines: list[tuple[list[tuple[str, bool, Region]], bool]] = []
    opened: list[str] = []
    counts: Counter = Counter()  # opened elements by name
    around: list[Region] = []  # the region that each opened element is in
    parts: list[tuple[str, bool, Region]] = []  # text, inside a link, region
    region = Region()
    regions = [region]
    skip, article = None, None  # depth of the element that began it

    def end_line() -> None:
        nonlocal parts
        lines.append((parts, article is not None))
        parts = []

    def close(depth: int) -> None:
        nonlocal skip, article, region
        region = around[depth]
        counts.subtract(opened[depth:])
        del opened[depth:], around[depth:]
        skip = None if skip is not None and depth <= skip else skip
        article = None if article is not None and depth <= article else article

    def last(tag: str) -> int:
        """Depth of the innermost opened element of that name."""
        depth = len(opened) - 1
        while opened[depth] != tag:
            depth -= 1
        return depth

    for token in TOKEN.finditer(html):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text is not None:
            if skip is None:
                linked = counts["a"] > 0
                parts.append((text, linked, region))
                region.size += 0 if linked else len(text.strip())
            continue
        if not tag:
            continue
        if tag == "br" and skip is None:
            parts.append(("&nbsp;", False, region))
        if tag not in INLINE:
            end_line()
        if token["end"]:
            if counts[tag] > 0:
                close(last(tag))
            continue
        if tag not in INLINE and tag != "br" and counts["p"] > 0:
            close(last("p"))  # a new block ends an open paragraph
        if tag in ("li", "td", "tr", "dd", "dt", "option") and opened and opened[-1] == tag:
            close(len(opened) - 1)
        attrs = token["attrs"]
        if tag in VOID or attrs.endswith("/"):
            continue
        around.append(region)
        if skip is None:
            if tag in SKIPPED or tag == "header" and article is None or tag in LABELS and counts["form"] > 0:
                skip = len(opened)
            elif tag in ("article", "main") or "articleBody" in attrs:
                article = len(opened) if article is None else article
                region = Region(region, kind=tag)
                regions.append(region)
            elif tag not in ("html", "body"):
                marks = _marks(attrs) if attrs else frozenset()
                marks = marks | {("form", "")} if tag == "form" else marks
                if marks:
                    region = Region(region, marks)
                    regions.append(region)
        opened.append(tag)
        counts[tag] += 1
    end_line()
    if any(region.marks for region in regions):
        hide_boilerplate(regions)
    out = []
    for found, inside in lines:
        shown = [(text, linked) for text, linked, where in found if not where.hidden]
        text = "".join([text for text, _ in shown])
        if not text.strip(" \t\r\n\f"):
            continue
        line = " ".join(unescape(text).split())
        out.append((line, max(0, len(line) - sum([len(text) for text, linked in shown if linked])), inside))
    return out


def main_text(html: str | None, width: int = 3, surge: int = SURGE) -> str:
    """The text between the surge and dive points of the page's line blocks.

    A line block sums the counted characters of ``width`` lines. Text begins
    where a block's sum surges over ``surge`` characters and ends where the
    sum dives to nothing. If the page marks its article, only lines in it
    count, and any text there is a surge; on short pages half of the largest
    block is enough.
    """
    lines = page_lines(html or "")
    marked = any(inside and text for text, _, inside in lines)
    sizes = [(len(text) if inside else 0) if marked else counted for text, counted, inside in lines]
    blocks = [sum(sizes[at:at + width]) for at in range(len(sizes))]
    least = 1 if marked else min(surge, max(blocks, default=0) / 2)
    kept, begun = [], False
    for at, (text, _, inside) in enumerate(lines):
        begun = blocks[at] > 0 and (begun or blocks[at] >= least)
        if begun and text and (sizes[at] or not marked):
            kept.append(text)
    return " ".join(kept)


def extract_main_text(html: str | Column) -> Column:
    """Column with the main text of a column of whole HTML pages.

    Null and empty pages, and pages without text, give an empty string; broken
    or cut-off markup is read as far as it goes.
    """
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extracted(html)
