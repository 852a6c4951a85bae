"""The main text of web pages by minimum cut.

A page is cut into blocks of text. Each block gets a cost for being called content and one for
being called boilerplate, and neighbouring blocks a cost for being told apart. The cheapest
labelling of the whole page is a minimum cut of a small graph.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.llm.common import pages
from userpulse.session import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    # A tag with a stray quote ends at the next sign.
    r"|<(/?)([a-z][a-z0-9:-]*)(\s[^<>]*)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_HIDDEN = re.compile(r"hidden|display\s*:\s*none", re.I)
_DISPLAY = re.compile(r"\bdisplay\s*:\s*([a-z]+)")
_NAME_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag of the key closes open elements of the values first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PAGE_FURNITURE = frozenset("nav footer aside button select menu dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notification pagination popup promo promoted search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
# Lists of other pages, but sections of a text may be called that too.
LINK_LIST_NAMES = frozenset("recommended related".split())

# Costs, in units of evidence. One strong sign outweighs all smoothness edges of a block.
FURNITURE, ARTICLE, HEADING, PARAGRAPH, LINKS = 8.0, 3.0, 1.0, 0.5, 3.0
# An element with this share of a page's text is no part of its furniture.
WRAPPER_SHARE = 0.8
NEXT_BLOCK, SAME_PARENT, SAME_SECTION = 0.2, 0.4, 0.2


def _is_hidden(attributes: str) -> bool:
    """Whether there is an attribute ``hidden``, or a style that shows nothing."""
    return _HIDDEN.search(attributes) is not None and any(
        name.lower() == "hidden" or name.lower() == "style" and "none" in _DISPLAY.findall(value.lower())
        for name, value in _ATTRIBUTE.findall(attributes))


@dataclass
class _Element:
    """An element of a page, with what lies in it."""

    tag: str
    parent: int
    inside_article: bool
    # Above 0 for content. Signs that a wrapper of the main text may carry too are kept apart.
    evidence: float = 0.0
    doubtful: float = 0.0
    chars: int = 0
    linked: int = 0


def _element(tag: str, attributes: str, parent: int, inside_article: bool) -> _Element:
    element = _Element(tag, parent, inside_article or tag in ("article", "main"))
    if tag in PAGE_FURNITURE or tag == "header" and not inside_article:
        element.evidence = -FURNITURE
    elif tag in ("article", "main"):
        element.evidence = ARTICLE
    if attributes and _is_hidden(attributes):
        element.evidence = -FURNITURE
    elif tag == "form":
        element.doubtful = -FURNITURE
    elif attributes and tag not in ("html", "body"):
        names = _NAME_WORD.findall(" ".join(_NAMES.findall(attributes)).lower())
        if not FURNITURE_NAMES.isdisjoint(names):
            element.doubtful = -FURNITURE
        elif not LINK_LIST_NAMES.isdisjoint(names):
            element.doubtful = -LINKS
    return element


def _weigh(elements: list[_Element]) -> None:
    """Add up the evidence of each element and all around it.

    The main text is the longest article and the longest main element or, where a page has neither,
    whatever holds most of its text. A class word or a form doesn't count against it or anything
    around it. Names of link lists count only where there are links.
    """
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
        elements[element.parent].linked += element.linked
    around_main = set()
    for tag in ("article", "main"):
        longest = max((i for i, x in enumerate(elements) if x.tag == tag and x.chars), default=0,
                      key=lambda i: elements[i].chars)
        while longest:
            around_main.add(longest)
            longest = elements[longest].parent
    if not around_main:
        around_main = {i for i, x in enumerate(elements) if x.chars > WRAPPER_SHARE * elements[0].chars}
    for i, element in enumerate(elements):
        few_links = element.doubtful == -LINKS and element.linked <= 0.3 * element.chars
        if i not in around_main and not few_links:
            element.evidence += -FURNITURE if element.doubtful else 0.0
        if i:
            element.evidence += elements[element.parent].evidence


def blocks(page: str) -> list[tuple[str, float, int, int]]:
    """(text, evidence for content, parent, grandparent) of each block of text, in page order."""
    found, run, linked = [], [], 0
    elements = [_Element("", 0, False)]
    # Open elements, by number.
    stack = [0]
    end = 0

    def close_block() -> None:
        nonlocal run, linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            outer = [i for i in stack if elements[i].tag not in INLINE]
            evidence = PARAGRAPH - LINKS * (linked > 0.6 * len(text))
            if elements[outer[-1]].tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
                evidence += HEADING
            elements[outer[-1]].chars += len(text)
            elements[outer[-1]].linked += min(linked, len(text))
            found.append((text, evidence, outer[-1], outer[-2] if len(outer) > 1 else 0))
        run, linked = [], 0

    for token in _TOKEN.finditer(page):
        if token.start() > end:
            run.append(page[end : token.start()])
            if any(elements[i].tag == "a" for i in stack[-3:]):
                linked += token.start() - end
        end = token.end()
        closing, tag, attributes = token.group(2, 3, 4) if token[3] else token.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            run.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag not in INLINE:
            ends = CLOSES.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag in ends:
                    del stack[i:]
                    break
                if elements[stack[i]].tag not in INLINE:
                    break
        if tag in VOID or attributes.endswith("/") and tag not in INLINE:
            continue
        elements.append(_element(tag, attributes, stack[-1], elements[stack[-1]].inside_article))
        stack.append(len(elements) - 1)
    run.append(page[end:])
    close_block()
    _weigh(elements)
    return [(text, own + elements[parent].evidence, parent, outer) for text, own, parent, outer in found]


def content_side(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the content side of the minimum cut.

    Node i is tied to the content terminal with its evidence if that is positive, to the
    boilerplate terminal with its negative otherwise. Shortest augmenting paths find the flow.
    """
    left = list(evidence)
    near: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    while True:
        before = {i: -1 for i, value in enumerate(left) if value > 1e-9}
        queue, sink = deque(before), -1
        while queue and sink < 0:
            a = queue.popleft()
            for b, room in near[a].items():
                if room > 1e-9 and b not in before:
                    before[b] = a
                    if left[b] < -1e-9:
                        sink = b
                        break
                    queue.append(b)
        if sink < 0:
            return [i in before for i in range(len(left))]
        path, b = [], sink
        while before[b] >= 0:
            path.append((before[b], b))
            b = before[b]
        amount = min(left[b], -left[sink], *(near[x][y] for x, y in path))
        left[b] -= amount
        left[sink] += amount
        for x, y in path:
            near[x][y] -= amount
            near[y][x] += amount


def main_text(page: str) -> str:
    """The text of the content blocks of a page, joined by single spaces; may be empty."""
    found = blocks(page)
    edges, last = [], {}
    for i, (_, _, parent, section) in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK + SAME_PARENT * (found[i - 1][2] == parent)))
        if last.get(section, i - 1) != i - 1:
            edges.append((last[section], i, SAME_SECTION))
        last[section] = i
    content = content_side([x[1] for x in found], edges)
    return " ".join(x[0] for x, keep in zip(found, content, strict=True) if keep)


def extracted(spark: SparkSession, page: Column) -> Column:
    """The main text of a column of HTML; null counts as an empty page, which has no text."""
    ship_package(spark)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py() or "") for x in batch), pa.string())

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    df = pages(spark, tables_dir)
    df = df.select("page_id", "url", extracted(spark, F.col("html")).alias("text"))
    return df.withColumn("n_chars", F.length("text").cast("long"))
