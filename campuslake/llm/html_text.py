"""Main text of web pages: boosted trees judge every element, decoding keeps the judgements consistent.

Each element is described by its subtree (text, links, blocks), its own attributes, its depth and its
siblings. The page's text is then chosen from the root down: an element that goes takes everything in it
along, so a menu's entry cannot stay when the menu goes.
"""

from __future__ import annotations

import bisect
import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.trees import Forest, fit_forest, predict

#: Pages the trees are fitted on at most.
MAX_TRAINING_PAGES = 400
#: Elements of either kind that the trees need; with fewer, the pages' own marks decide alone.
LEAST_EXAMPLES = 50
ROWS = 500

MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
# The end of a tag or the begin of a quoted value; quotes elsewhere are plain characters.
TAG_STOP = re.compile(r">|=\s*([\"'])")
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")

# Elements without content, with raw content, with content that is no text of the page, and within a line of text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe".split())
DROPPED = frozenset("noscript template svg select button".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A new one of these ends an open one of the same line.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS_ITSELF = frozenset("li dt dd tr td th option".split())
LISTS = frozenset("ul ol dl table menu".split())
# Their attributes tell what else is on the page ("has-sidebar"), not what they are.
PAGE_TAGS = frozenset(["html", "body"])

# Tags and attribute words by which pages themselves mark what is and is not the article.
ARTICLE_TAGS, OTHER_TAGS = frozenset(["article", "main"]), frozenset("nav header footer aside form menu dialog".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb comment comments consent cookie copyright dialog footer form header login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related replies search share sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
ARTICLE_START = re.compile(rf"<(?:{'|'.join(sorted(ARTICLE_TAGS))})[\s/>]", re.IGNORECASE)
# One split on the first feature: whether the element or one around it is marked as other than the article.
UNMARKED_STAYS = Forest(np.array([[0]]), np.array([[0.5]]), np.array([[4.0, -4.0]]), 0.0)


class Element:
    """An element that is not inline, with its text and child elements in page order."""

    __slots__ = ("tag", "words", "parent", "parts", "depth", "links")

    def __init__(self, tag: str, words: frozenset[str], parent: Element | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.parts: list[str | Element] = []
        self.depth = parent.depth + 1 if parent else 0
        self.links = 0


def tag_end(page: str, at: int) -> int:
    """Where the tag that ``at`` lies in ends; a quote that is never closed does not hide its end."""
    while stop := TAG_STOP.search(page, at):
        if not stop[1]:
            return stop.end()
        at = max(stop.end(), page.find(stop[1], stop.end()) + 1)
    return len(page)


def after(page: str, mark: str, at: int) -> int:
    """Behind the next ``mark``, or the page's end."""
    found = page.find(mark, at)
    return found + len(mark) if found >= 0 else len(page)


def parse(page: str) -> Element:
    """The page's tree; unclosed and stray tags are mended as browsers do, in time proportional to the page."""
    root = here = Element("", frozenset(), None)
    at, in_link, size = 0, False, len(page)
    opened: Counter[str] = Counter()

    def leave(element: Element) -> Element:
        """Close all elements up to this one; the one around it."""
        inner = here
        while inner is not element.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while at < size:
        match = MARKUP.search(page, at)
        text = page[at : match.start() if match else size]
        if text:
            here.parts.append(html.unescape(text))
            here.links += len(text) * in_link
        if not match:
            break
        closing, tag = match[2], (match[3] or "").lower()
        if not tag:
            at = after(page, "-->" if match[1] else ">", match.end())
            continue
        at = tag_end(page, match.end())
        attributes = page[match.end() : at - 1]
        empty = attributes.endswith("/")
        if empty and (tag == "svg" or tag in RAW and opened["svg"]):
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else size
        elif tag == "a":
            in_link = not closing
        elif tag in INLINE:
            continue
        elif tag in VOID:
            here.parts.append(" ")
        elif closing:
            in_link = in_link and tag in DROPPED
            if opened[tag]:
                above = here
                while above.tag != tag:
                    above = above.parent
                here = leave(above)
                if tag in DROPPED:  # only now: one that is never closed would take the text after it along
                    here.parts.pop()
        else:
            in_link = in_link and tag in DROPPED
            if tag in ENDS_PARAGRAPH and here.tag == "p":
                here = leave(here)
            elif tag in ENDS_ITSELF and opened[tag]:
                above = here
                while above.tag != tag and above.tag not in LISTS:
                    above = above.parent
                if above.tag == tag:
                    here = leave(above)
            words = frozenset(w for found in ATTRIBUTE.findall(attributes) for w in WORD.findall("".join(found).lower()))
            if tag in PAGE_TAGS:
                words = frozenset()
            child = Element(tag, words, here)
            here.parts.append(child)
            if not empty:
                here = child
                opened[tag] += 1
    return root


def in_order(root: Element) -> list[Element]:
    """All elements, parents first."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        waiting += [part for part in reversed(element.parts) if isinstance(part, Element)]
    return found


def describe(elements: list[Element]) -> np.ndarray:
    """Features of elements in page order."""
    place = {id(element): i for i, element in enumerate(elements)}
    parent = [place[id(e.parent)] if e.parent else 0 for e in elements]
    own = [sum(len(p.strip()) for p in e.parts if isinstance(p, str)) for e in elements]
    text, links, inside, marks = own[:], [e.links for e in elements], [1] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements):
        marks[i] = sum(p.count(".") + p.count(",") for p in e.parts if isinstance(p, str))
    for i in range(len(elements) - 1, 0, -1):
        for sums in (text, links, inside, marks):
            sums[parent[i]] += sums[i]
    siblings = np.bincount(parent[1:], minlength=len(elements)) if len(elements) > 1 else np.zeros(len(elements), int)
    seen, rows, other_above, article_above = [0] * len(elements), [], [0] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements):
        up = parent[i]
        seen[up] += 1
        other, article = e.tag in OTHER_TAGS or bool(e.words & OTHER_WORDS), e.tag in ARTICLE_TAGS or bool(e.words & ARTICLE_WORDS)
        other_above[i] = other or (i > 0 and other_above[up])
        article_above[i] = article or (i > 0 and article_above[up])
        rows.append(
            (
                other_above[i],  # attributes come first: of equally good splits the first is taken
                article_above[i],
                other,
                article,
                math.log1p(text[i]),
                own[i] / (text[i] + 1),
                links[i] / (text[i] + 1),
                text[i] / inside[i],
                marks[i] / (text[i] + 1),
                text[i] / (text[0] + 1),
                text[i] / (text[up] + 1),
                e.depth,
                siblings[up],
                seen[up] / (siblings[up] + 1),
            )
        )
    return np.array(rows, float)


def marked_labels(elements: list[Element]) -> np.ndarray:
    """1 for elements in or around what the page marks as article, 0 for marked others, NaN where nothing tells."""
    labels: dict[int, float] = {}
    for e in elements:
        above = labels.get(id(e.parent), math.nan)
        if e.tag in OTHER_TAGS or e.words & OTHER_WORDS or above == 0:
            labels[id(e)] = 0
        else:
            labels[id(e)] = 1 if e.tag in ARTICLE_TAGS else above
    for e in reversed(elements):
        if e.parent and labels[id(e)] == 1:
            labels[id(e.parent)] = 1
    return np.array([labels[id(e)] for e in elements])


def chosen_text(elements: list[Element], keep: np.ndarray) -> str:
    """Text of the most probable consistent choice: what goes takes all that lies in it along."""
    keep = np.clip(keep, 1e-4, 1 - 1e-4)
    stay, go = np.log(keep), np.log(1 - keep)
    place = {id(element): i for i, element in enumerate(elements)}
    for i in range(len(elements) - 1, 0, -1):
        up = place[id(elements[i].parent)]
        go[up] += go[i]
        stay[up] += max(stay[i], go[i])
    texts, blocks, waiting = [], [], [elements[0]]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            texts.append(part)
        elif part is None:
            blocks.append("".join(texts))
            texts.clear()
        elif part.parent is None or stay[place[id(part)]] > go[place[id(part)]]:
            waiting += [None, *reversed(part.parts), None]
    return " ".join(filter(None, (SPACE.sub(" ", block).strip() for block in blocks)))


def fit_pages(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Forest:
    """Learn from at most ``max_pages`` pages, chosen by hash among all that mark their article.

    With no or few examples, everything stays that is not marked as something else.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: list[tuple[int, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for place, row in sorted(zip(batch.column("place").to_pylist(), range(batch.num_rows), strict=True)):
                if len(chosen) == max_pages and place >= chosen[-1][0]:
                    break
                page = batch.column("html")[row].as_py()
                if not ARTICLE_START.search(page):  # spares parsing
                    continue
                elements = in_order(parse(page))
                labels = marked_labels(elements)
                told = ~np.isnan(labels)
                if (labels == 1).any():
                    bisect.insort(chosen, (place, labels[told], describe(elements)[told].ravel()), key=lambda example: example[0])
                    del chosen[max_pages:]
        if chosen:
            places, labels, x = zip(*chosen, strict=True)
            numbers = pa.list_(pa.float64())
            yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64()), "label": pa.array(labels, numbers), "x": pa.array(x, numbers)})

    rows = pages.where("html is not null").select(F.xxhash64("page_id").alias("place"), "html")
    found = rows.mapInArrow(examples, "place long, label array<double>, x array<double>").orderBy("place").limit(max_pages).toArrow()
    x, y = pc.list_flatten(found.column("x")).to_numpy().reshape(-1, 14), pc.list_flatten(found.column("label")).to_numpy()
    if min(y.sum(), len(y) - y.sum()) < LEAST_EXAMPLES:
        return UNMARKED_STAYS
    order = np.lexsort((*x.T, y))
    return fit_forest(x[order], y[order], trees=30)


def extract_text(pages: DataFrame, forest: Forest) -> DataFrame:
    """One row per page (page_id, url, html) with its main ``text``; empty for a null or empty page.

    White space within a block is one space, and so is the space between blocks. Repeated rows are treated alike.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            trees = [in_order(parse(page or "")) for page in batch.column("html").to_pylist()]
            keep = predict(forest, np.concatenate([describe(elements) for elements in trees]))
            ends = np.cumsum([len(elements) for elements in trees])
            texts = [chosen_text(elements, own) for elements, own in zip(trees, np.split(keep, ends[:-1]), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
