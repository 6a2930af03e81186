"""The main text of web pages, by boosted trees over the elements of each page.

A page becomes a tree of its block elements. Each element is described by
its text density, links, depth, siblings and the words in its tag, class and
id. Boosted regression trees score how likely it is main text. They are
trained on pages of the same table, whose own markup names some parts: what an
``article`` or ``main`` holds is main text, what a navigation bar, footer,
advert, form or comment section holds is not. Half of the training rows have
their names blanked, so that the trees also learn from shape alone.

Decoding picks the set of elements with the best total score in which no
element is kept without the elements around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.blocks import text_blocks

TRAINING_PAGES = 2000
TREES, DEPTH, RATE = 30, 3, 0.3

# A head needs no end tag. All that can stand in it is silent or void, so it needs no place in this list.
_SILENT = "script|style|title|template|textarea|select|iframe|object|noscript"
# Elements that end a drawing whose end tag is missing, unless they stand in its foreignObject.
_NOT_DRAWN = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|pre|ruby|s|small|span|strong|strike|sub|sup|table|tt|u|ul|var"
)
# A quote opens a value only right after the equals sign; elsewhere it is a character like others.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+"
_DRAWING = (
    rf"<svg(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>(?:[^<]++|<!--.*?-->|<foreignObject(?=[\s>]).*?</foreignObject\s*>|<(?!/svg|/?(?:{_NOT_DRAWN})[\s/>]))*+(?:</svg\s*>)?)"
)
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_DRAWING}|<({_SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>", re.S | re.I
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that flow within a line of text; all others begin and end blocks.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An open paragraph (list item, table cell) ends where one of these begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

MAIN_NAMES = set("article main content post entry story text body".split())
OTHER_NAMES = set(
    "nav navigation menu header footer aside sidebar ad ads advert advertisement banner promo sponsored cookie consent notice alert popup modal "
    "form login search comment comments reply respond discussion share social related subscribe newsletter breadcrumb breadcrumbs widget".split()
)


class Element(NamedTuple):
    """A block element: its parent's number, tag, names in its attributes, and depth."""

    parent: int
    tag: str
    names: set[str]
    depth: int


_BROKEN_TAG = re.compile(r"<[a-z/!?].*\Z", re.S | re.I)


def _is_open(found: re.Match) -> bool:
    """Whether a comment, drawing or silent element still lacks its end."""
    text = found[0].lower()
    if text.startswith("<!--"):
        return not text.endswith("-->")
    name = found[1] or ("svg" if text.startswith("<svg") else "")
    return bool(name) and not re.search(rf"</{name}\s*>\Z", text, re.I) and not (name == "svg" and text.endswith("/>"))


class _Block:
    """An open block element and the inline elements that are open right inside it."""

    def __init__(self, tag: str, element: int):
        self.tag, self.element = tag, element
        self.inline: list[str] = []
        self.open: Counter[str] = Counter()


def parse(page: str) -> tuple[list[Element], list[tuple[int, str, int]]]:
    """Block elements in page order, and the page's blocks of text: element, text, characters inside links.

    Each tag is opened and closed once, so the time follows the page's length however its tags are nested.
    """
    elements = [Element(-1, "", set(), 0)]
    blocks: list[tuple[int, str, int]] = []
    stack = [_Block("", 0)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((stack[-1].element, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            pieces.append(text)
            if links:
                linked += len(text)

    def close_block() -> str:
        nonlocal links
        block = stack.pop()
        opened[block.tag] -= 1
        links -= block.open["a"]
        return block.tag

    # After the last bracket there are no tags but one that is broken off.
    last = page.rfind(">") + 1
    for found in _MARKUP.finditer(page, 0, last):
        say(page[at : found.start()])
        at = found.end()
        if at == last and _is_open(found):
            at = len(page)
        tag = (found[3] or "").lower()
        if not tag or tag == "head":
            continue
        inline = tag in INLINE
        if found[2]:
            if inline:
                block = stack[-1]
                if block.open[tag]:
                    while (done := block.inline.pop()) != tag:
                        block.open[done] -= 1
                        links -= done == "a"
                    block.open[tag] -= 1
                    links -= tag == "a"
                continue
            flush()
            if opened[tag]:
                while close_block() != tag:
                    pass
            continue
        if inline:
            if tag == "br":
                pieces.append(" ")
            elif tag not in VOID:
                stack[-1].inline.append(tag)
                stack[-1].open[tag] += 1
                links += tag == "a"
            continue
        flush()
        if stack[-1].tag in ENDS.get(tag, set()) | {"p"}:
            close_block()
        if tag not in VOID:
            names = {x.lower() for m in _NAMES.finditer(found[4]) for x in _PART.findall(m[1] or m[2] or m[3] or "")}
            parent = stack[-1].element
            elements.append(Element(parent, tag, names, elements[parent].depth + 1))
            stack.append(_Block(tag, len(elements) - 1))
            opened[tag] += 1
    say(page[at:last])
    say(_BROKEN_TAG.sub("", page[max(at, last) :]))
    flush()
    return elements, blocks


def features(elements: list[Element], blocks: list[tuple[int, str, int]]) -> tuple[np.ndarray, np.ndarray]:
    """A row of numbers for each element, and the characters that stand in it directly."""
    n = len(elements)
    parent = np.array([e.parent for e in elements])
    own = np.zeros((n, 4))
    for element, text, linked in blocks:
        own[element] += (len(text), linked, 1, sum(text.count(c) for c in ".,;:!?"))
    below = np.column_stack([own, np.ones(n)])
    for i in range(n - 1, 0, -1):
        below[parent[i]] += below[i]
    main = np.array([(e.tag in MAIN_NAMES and e.tag != "body") + len(e.names & MAIN_NAMES) for e in elements], float)
    other = np.array([(e.tag in OTHER_NAMES) + len(e.names & OTHER_NAMES) for e in elements], float)
    around = np.zeros((n, 2))
    for i in range(1, n):
        around[i] = np.maximum(around[parent[i]], (main[i], other[i]))
    siblings = np.bincount(parent[1:], minlength=n)
    above = np.maximum(parent, 0)
    length = below[:, 0]
    rows = [
        main, other, around[:, 0], around[:, 1], np.array([e.depth for e in elements]), np.log1p(length), length / below[:, 4],
        below[:, 1] / (length + 1), length / (length[0] + 1), length / (length[above] + 1), siblings[above], siblings, length / (below[:, 2] + 1), 100 * below[:, 3] / (length + 1),
    ]
    return np.column_stack(rows), own[:, 0]


NAMED = 4


class Tree(NamedTuple):
    """A full binary tree: the number and bound of the feature at each inner node, and the leaves' values."""

    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray


def _leaf(tree: Tree, rows: np.ndarray) -> np.ndarray:
    node = np.zeros(len(rows), int)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (rows[np.arange(len(rows)), tree.feature[node]] > tree.bound[node])
    return node - len(tree.feature)


def boost(rows: np.ndarray, label: np.ndarray) -> list[Tree]:
    """Gradient-boosted trees for the log odds of ``label``; each split gives the best gain among 16 quantiles of a feature."""
    bounds = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, 17)[1:-1])) for f in range(rows.shape[1])]
    total, trees = np.zeros(len(rows)), []
    for _ in range(TREES if len(rows) else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = label - chance, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        feature, bound = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
        for at in range(2**DEPTH - 1):
            here = np.flatnonzero(node == at)
            gain = slope[here].sum() ** 2 / (curve[here].sum() + 1)
            for f, cuts in enumerate(bounds):
                place = np.searchsorted(cuts, rows[here, f], "left")
                s, c = (np.cumsum(np.bincount(place, x[here], len(cuts) + 1)) for x in (slope, curve))
                gains = s[:-1] ** 2 / (c[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (c[-1] - c[:-1] + 1)
                if len(gains) and gains.max() > gain + 1e-9:
                    gain, feature[at], bound[at] = gains.max(), f, cuts[gains.argmax()]
            node[here] = 2 * at + 1 + (rows[here, feature[at]] > bound[at])
        leaf = node - (2**DEPTH - 1)
        value = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + 1)
        trees.append(Tree(feature, bound, value))
        total += value[leaf]
    return trees


def keep_elements(elements: list[Element], score: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best set of elements: an element is kept only inside kept elements."""
    gain = score * weight
    for i in range(len(elements) - 1, 0, -1):
        gain[elements[i].parent] += max(gain[i], 0.0)
    kept = gain > 0
    for i in range(1, len(elements)):
        kept[i] &= kept[elements[i].parent]
    return kept


def learn_elements(pages: DataFrame, limit: int = TRAINING_PAGES) -> list[Tree]:
    """Train on the elements of at most ``limit`` pages (chosen by a hash) that their own markup labels."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            for page in block.column("html").to_pylist():
                rows, _ = features(*parse(page))
                told = rows[:, 2:NAMED].any(1)
                rows, label = rows[told], (rows[told, 3] == 0).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["label", "row"])

    # Pages are chosen by their hashes alone; only then do those few travel.
    hashed = pages.select("html", F.xxhash64("html").alias("hash")).where("html is not null")
    least = hashed.select("hash").distinct().orderBy("hash").limit(limit)
    chosen = hashed.join(least, "hash").groupBy("hash").agg(F.first("html").alias("html")).select("html")
    found = chosen.mapInArrow(describe, "label double, row array<double>").toPandas()
    if found.empty:
        return []
    rows, label = np.array(found["row"].tolist()), found["label"].to_numpy()
    blank = rows.copy()
    blank[:, :NAMED] = 0
    return boost(np.vstack([rows, blank]), np.concatenate([label, label]))


def main_text(page: str, trees: list[Tree]) -> str:
    """The blocks of main text of one page, one to a line."""
    elements, blocks = parse(page)
    rows, own = features(elements, blocks)
    score = sum((t.value[_leaf(t, rows)] for t in trees), np.zeros(len(rows)))
    kept = keep_elements(elements, score, own)
    return "\n".join(text for element, text, _ in blocks if kept[element])


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page (columns page_id, url, html): page_id, url, text.

    Null and empty pages, and pages without main text, have an empty text.
    Character references are decoded, white space within a block is one
    space, and blocks follow each other in page order, one to a line.
    """
    shared = pages.sparkSession.sparkContext.broadcast(learn_elements(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(page, shared.value) for page in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("page_id").cast(pa.int64()), block.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
