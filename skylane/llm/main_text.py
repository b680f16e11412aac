"""Main text of web pages by the ratios of their tag paths.

Text on a page is reached by a path of tags from the root. For each path, the length of its text
and its punctuation are added up and set against the number of text nodes. Both ratios are
smoothed along the page, fused into one score and compared with a threshold that follows from the
page's own scores; this selects the paths that hold running text.

Tags that never hold an article (menus, scripts and so on) are left out from the start. So are
elements whose class, id or role marks them as surroundings, unless they are a wrapper that holds the
article: it may be named after the sidebar beside the text. The article lies in the innermost element
with most of the selected text. From there on it reaches from the title before the first selected
path to the last one, and keeps the short paragraphs in between.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from skylane.llm.texts import map_texts

#: A comment, a tag or a run of text. A "<" that starts no tag is text.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[/!?]?[A-Za-z](?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|<[!?/][^>]*>|[^<]+|<", re.S)
#: The same without regard to quotes, for what follows a tag that never ends.
PLAIN_TOKEN = re.compile(r"<[^<>]*+>|[^<]+|<")
TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9:-]*)")
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is no text of the page; their end is searched for as it is written.
RAW = frozenset("script style textarea title noscript template iframe svg select".split())
#: Elements that hold no article text.
OUTSIDE = frozenset("head nav header footer aside button dialog menu fieldset".split())
#: Words in an element's class, id or role that mark it as probably no part of the article. Forms are marked too.
OUTSIDE_LABELS = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo footer form header menu modal nav navbar navigation notice notices"
    " pagination search share sharing sidebar social toolbar widget".split()
)
#: Words that no wrapper around an article is named after.
NEVER_LABELS = frozenset(
    "ad ads advert advertisement comment comments consent cookie cookies disqus newsletter popup promo related replies reply"
    " sponsor sponsored subscribe subscription".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr img".split()
)
#: Elements that close an open one of the same group when they start.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCKS_OF_P = frozenset("address article blockquote div dl h1 h2 h3 h4 h5 h6 hr ol pre section table ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = ("article", "main")
#: Characters from which a block with punctuation counts as running text.
RUNNING = 80
#: Share of the selected text that the element of the article holds.
MOST = 0.8
PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")
SPACE = re.compile(r"\s+")


def _cleaned(pieces: Iterable[tuple[int, str]]) -> str:
    return SPACE.sub(" ", html.unescape("".join(piece for _, piece in pieces))).strip()


@dataclass
class Page:
    """Blocks of text and the elements that hold them. Elements are numbered in order, 0 is the page."""

    parents: list[int]
    tags: list[str]
    paths: list[int]  # number of each element's tag path
    blocks: list[tuple[int, str]]  # element and text


@dataclass
class Marked:
    """An element marked as surroundings, or (the first one) the page."""

    around: int  # the marked element around it
    never: bool  # its label names no wrapper
    within: bool  # it lies in an article
    holds: bool = False  # an article begins in it
    weight: int = 0  # of its text outside further marked elements
    running: bool = False  # that text has a sentence of some length


def parsed(page: str) -> Page:
    """The text of a page outside the parts that hold no article."""
    found, numbers = Page([0], [""], [0], []), {}
    pieces, buffer = [], []
    # Open elements: tag, number of the block element, innermost marked element or -1 if left out.
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    opened = Counter()
    marked = [Marked(0, False, False)]
    token, at = TOKEN, 0

    def flush() -> None:
        if buffer:
            pieces.append((stack[-1][1], buffer.copy()))
            buffer.clear()

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    while at < len(page):
        m = token.match(page, at)
        piece, at = m[0], m.end()
        if piece == "<" and token is TOKEN and re.match("[/!?]?[A-Za-z]", page[at : at + 2]):
            token = PLAIN_TOKEN
        mark = stack[-1][2]
        tag = TAG.match(piece)
        if tag is None:
            if mark >= 0 and not (piece.startswith("<") and len(piece) > 1):
                buffer.append((mark, piece))
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name not in INLINE and name not in RAW and mark >= 0:
            flush()
        if closing:
            if opened[name]:
                while stack[-1][0] != name:
                    close()
                close()
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID or piece.endswith("/>"):
            continue
        ends = CLOSES.get(name, {"p"} if name in BLOCKS_OF_P else ())
        while found.tags[stack[-1][1]] in ends:  # only inline elements are open inside it
            ended = stack[-1][1]
            while stack[-1][1] == ended:
                close()
        element, mark = stack[-1][1:]
        if name not in INLINE:
            found.parents.append(element)
            found.tags.append(name)
            found.paths.append(numbers.setdefault((found.paths[element], name), len(numbers) + 1))
            element = len(found.tags) - 1
        if name in OUTSIDE:
            mark = -1
        elif mark >= 0 and name not in ("html", "body"):
            labels = {w for label in LABEL.findall(piece) for w in re.split(r"[^a-z]+", "".join(label).lower())}
            if name == "form" or labels & (OUTSIDE_LABELS | NEVER_LABELS):
                marked.append(Marked(mark, bool(labels & NEVER_LABELS), any(opened[t] for t in ARTICLES)))
                mark = len(marked) - 1
            elif name in ARTICLES:
                marked[mark].holds = True
        stack.append((name, element, mark))
        opened[name] += 1
    flush()
    for _, parts in pieces:
        for mark, run in groupby(parts, itemgetter(0)):
            text = _cleaned(run)
            signs = len(PUNCTUATION.findall(text))
            marked[mark].weight += len(text) * (1 + signs)
            marked[mark].running |= signs > 0 and len(text) >= RUNNING
    shown = _shown(marked)
    found.blocks = [(e, text) for e, parts in pieces if (text := _cleaned(p for p in parts if shown[p[0]]))]
    return found


def _shown(marked: list[Marked]) -> list[bool]:
    """Which marked elements are wrappers of the article.

    One is if an article begins in it and none in the unmarked text around it. Without such tags, it is
    the weightiest one there, provided that the text around it has no running text.
    """
    totals, holds = [m.weight for m in marked], [m.holds for m in marked]
    largest: dict[int, int] = {}
    for i in range(len(marked) - 1, 0, -1):
        around = marked[i].around
        totals[around] += totals[i]
        holds[around] |= holds[i]
        if not marked[i].never and totals[i] >= totals[largest.get(around, i)]:
            largest[around] = i
    shown = [True]
    for i, m in enumerate(marked[1:], 1):
        around = marked[m.around]
        wraps = largest.get(m.around) == i and not around.running and (m.within or not holds[m.around])
        shown.append(shown[m.around] and (wraps or (holds[i] and not around.holds)))
    return shown


def _smoothed(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours on the page."""
    padded = [values[0], *values, values[-1]]
    return [sum(padded[i : i + 3]) / 3 for i in range(len(values))]


def _article(page: Page, selected: list[bool]) -> int:
    """The innermost element with most of the selected text; an article's own element is not entered.

    A single block is never the whole article: its neighbours belong to it.
    """
    weights, blocks = [0] * len(page.tags), [0] * len(page.tags)
    for (element, text), good in zip(page.blocks, selected, strict=True):
        weights[element] += len(text) * good
        blocks[element] += 1
    heaviest = [0] * len(page.tags)
    for i in range(len(page.tags) - 1, 0, -1):
        parent = page.parents[i]
        weights[parent] += weights[i]
        blocks[parent] += blocks[i]
        if not heaviest[parent] or weights[i] >= weights[heaviest[parent]]:
            heaviest[parent] = i
    at = 0
    while page.tags[at] not in ARTICLES and (child := heaviest[at]) and weights[child] >= MOST * weights[at]:
        if blocks[child] == 1 and not _holds_article(page, heaviest, child):
            break
        at = child
    return at


def _holds_article(page: Page, heaviest: list[int], at: int) -> bool:
    while at and page.tags[at] not in ARTICLES:
        at = heaviest[at]
    return at > 0


def main_text(html_text: str) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    page = parsed(html_text)
    if not page.blocks:
        return ""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    paths = [page.paths[element] for element, _ in page.blocks]
    for path, (_, text) in zip(paths, page.blocks, strict=True):
        total = sums[path]
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    lengths = _smoothed([sums[p][0] / sums[p][2] for p in paths])
    marks = _smoothed([(1 + sums[p][1]) / sums[p][2] for p in paths])
    scores = [a * b for a, b in zip(lengths, marks, strict=True)]
    threshold = min(max(scores), sum(scores) / len(scores)) * 0.5
    selected = [score >= threshold for score in scores]
    article = _article(page, selected)
    inside = [False] * article + [True] * (len(page.tags) - article)
    for i in range(article + 1, len(page.tags)):
        inside[i] = inside[page.parents[i]]
    # Running text in an element that says it is the article counts whatever its score.
    sure = page.tags[article] in ARTICLES
    good = {p for p, s in zip(paths, selected, strict=True) if s} | {p for p in paths if sure and sums[p][1]}
    own = [(path, element, text) for path, (element, text) in zip(paths, page.blocks, strict=True) if inside[element]]
    places = [i for i, (path, _, _) in enumerate(own) if path in good] or [*range(len(own))]
    first = places[0]
    while first and page.tags[own[first - 1][1]] in HEADINGS:
        first -= 1
    return "\n".join(text for _, _, text in own[first : places[-1] + 1])


def extracted_pages(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """Columns ``keep`` and the main text of every row's whole page.

    The text is empty for null and empty pages and for those without text. Equal rows give equal
    results, and an empty table an empty one. Other columns of ``pages`` are not looked at.
    """
    return map_texts(pages, html_col, keep, [("text", "string")], lambda: lambda texts: [[*map(main_text, texts)]])
