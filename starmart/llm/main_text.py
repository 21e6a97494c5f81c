"""The main text of web pages: flat text blocks, sorted out by a decision tree.

A page is cut into blocks at the tags that start a new line.  The tree judges
a block by its number of words and share of linked words, those of the blocks
before and after it, and where the page's own marks put it.  It is trained on
the labelled blocks of ``labelled_blocks.csv``, which were written for that.
"""

from __future__ import annotations

import csv
import html
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED = Path(__file__).with_name("labelled_blocks.csv")

# Comments, elements whose content is not text, and tags.  Those that are never closed end with the page.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>|[^>]*(?:>|\Z))
      | <[!?/][^>]*(?:>|\Z)""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that begin and end a block of text.
BREAKS = HEADINGS | frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form head "
    "header hr html legend li main menu nav noscript object ol option p pre section select summary svg table tbody td template tfoot th "
    "thead tr ul video audio canvas".split())
# Of these, a new one ends the one before it.
LISTED = frozenset("p li dt dd td th tr option".split())
NEVER_TEXT = frozenset("nav aside footer menu dialog noscript template svg button select object video audio canvas".split())
# Parts of class names, ids and roles that tell what an element is there for.
NOT_ARTICLE = frozenset(
    "ad ads advert advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification pager pagination "
    "paywall popup promo promoted promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription teaser toolbar widget".split())
SITE_HEAD = frozenset("header masthead".split())
ARTICLE = (frozenset(["article"]), frozenset(["main"]))
# "has-sidebar" says something about an element, not what it is.
ABOUT = frozenset("no has with without".split())

EXCLUDED, FORM, IN_ARTICLE, IN_MAIN = 1, 2, 4, 8


class Block(NamedTuple):
    """A block of text: ``place`` is 1 inside the page's article, -1 outside it and 0 if the page marks none."""

    text: str
    words: int
    linked: int
    excluded: int
    place: int
    heading: int


def _marks(name: str, rest: str, above: int) -> int:
    """What is known about the text in an element, from its tag and names and from the elements around it."""
    parts: set[str] = set()
    if name not in ("html", "body") and "=" in rest:
        for found in NAMES.finditer(rest):
            last = ""
            for part in NAME_PART.findall(found[1] or found[2] or found[3] or ""):
                part = part.lower()
                if last not in ABOUT:
                    parts.add(part)
                last = part
    marks = above
    if name in ("article", "main") or "main" in parts and "content" in parts:
        marks = marks & ~FORM | (IN_ARTICLE if name == "article" else IN_MAIN)
    if name == "form":
        marks |= FORM
    in_text = marks & (IN_ARTICLE | IN_MAIN)
    if name in NEVER_TEXT or parts & NOT_ARTICLE or not in_text and (name == "header" or parts & SITE_HEAD):
        marks |= EXCLUDED
    return marks


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single spaces."""
    found: list[tuple[str, int, int, int]] = []
    stack: list[tuple[str, int]] = [("", 0)]
    text: list[str] = []
    linked: list[str] = []
    opened: Counter[str] = Counter()
    link = 0

    def add(piece: str) -> None:
        if "&" in piece:
            piece = html.unescape(piece)
        text.append(piece)
        if link:
            linked.append(piece)

    def finish() -> None:
        words = " ".join("".join(text).split())
        if words:
            heading = any(name in HEADINGS for name, _ in stack[-2:])
            found.append((words, len("".join(linked).split()), stack[-1][1], int(heading)))
        text.clear()
        linked.clear()

    def close() -> str:
        name, _ = stack.pop()
        opened[name] -= 1
        return name

    at = 0
    for tag in TAG.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            link = 0 if tag["end"] else len(stack)
            if link:
                linked.append(" ")
        elif name == "br":
            add(" ")
        elif name in BREAKS:
            finish()
            if tag["end"]:
                while opened[name] and close() != name:
                    pass
            elif name != "hr":
                if stack[-1][0] == "p":
                    close()
                if name in LISTED and stack[-1][0] == name:
                    close()
                stack.append((name, _marks(name, tag["rest"], stack[-1][1])))
                opened[name] += 1
            if link > len(stack):
                link = 0
    add(page[at:])
    finish()

    excluded = [int(bool(marks & (EXCLUDED | FORM))) for *_, marks, _ in found]
    article = next((kind for kind in (IN_ARTICLE, IN_MAIN)
                    if any(marks & kind and not out for (*_, marks, _), out in zip(found, excluded))), 0)
    return [Block(words, words.count(" ") + 1, links, out, (1 if marks & article else -1) if article else 0, heading)
            for (words, links, marks, heading), out in zip(found, excluded)]


def features(page: list[Block]) -> list[tuple[float, ...]]:
    """What the tree knows of each block of a page."""
    edge = (0, 0.0)
    sizes = [edge, *((b.words, b.linked / b.words) for b in page), edge]
    return [(b.excluded, b.place, b.heading, *sizes[i + 1], *sizes[i], *sizes[i + 2]) for i, b in enumerate(page)]


def grow(values: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A decision tree: a share of positive labels, or (feature, threshold, tree up to it, tree above it).

    Every split is the one that leaves the least Gini impurity.
    """
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(values.shape[1]):
        steps = np.unique(values[:, feature])
        for threshold in (steps[1:] + steps[:-1]) / 2:
            low = values[:, feature] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, float(threshold), low)
    if best is None:
        return share
    _, feature, threshold, low = best
    return feature, threshold, grow(values[low], labels[low], depth - 1), grow(values[~low], labels[~low], depth - 1)


def labelled_pages(path: Path = LABELLED) -> list[tuple[list[Block], list[int]]]:
    """The labelled table: the blocks of each page and which of them are main text."""
    pages = defaultdict(list)
    with open(path, newline="") as rows:
        for row in csv.DictReader(rows):
            pages[row["page"]].append(row)
    numbers = ("words", "linked", "excluded", "place", "heading")
    return [([Block("", *(int(row[c]) for c in numbers)) for row in page], [int(row["main"]) for row in page]) for page in pages.values()]


def varied(pages: list[tuple[list[Block], list[int]]], times: int, seed: int = 0) -> list[tuple[list[Block], list[int]]]:
    """The pages that mark their article over again, with their blocks in other orders and sizes.

    On such pages the marks decide, whatever the length of a block and its neighbours; the tree has to learn that.
    """
    pick = random.Random(seed)
    sizes = [(block.words, block.linked) for page, _ in pages for block in page]
    more = []
    for page, labels in (x for x in pages if any(block.place for block in x[0])):
        for _ in range(times):
            order = pick.sample(range(len(page)), len(page))
            resized = (pick.choice(sizes) for _ in order)
            more.append(([page[i]._replace(words=words, linked=linked) for i, (words, linked) in zip(order, resized)],
                         [labels[i] for i in order]))
    return more


def trained(pages: list[tuple[list[Block], list[int]]] | None = None, times: int = 50):
    """The decision tree for labelled pages, by default those of the library."""
    pages = pages or labelled_pages()
    pages = pages + varied(pages, times)
    return grow(np.array([x for page, _ in pages for x in features(page)]), np.array([y for _, labels in pages for y in labels]))


def is_main(tree, block: tuple[float, ...]) -> bool:
    """Whether a tree takes a block for main text."""
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if block[feature] <= threshold else high
    return tree > 0.5


def main_text(page: str, tree) -> str:
    """The blocks of a page that are main text, joined by single spaces."""
    found = blocks(page)
    return " ".join(block.text for block, known in zip(found, features(found)) if is_main(tree, known))


def extracted(pages: DataFrame, tree=None) -> DataFrame:
    """The pages (html, ...) with their main ``text`` in place of the html.

    Null html counts as empty, and a page without main text gives an empty
    text.  Every row is judged on its own, so repeated rows give repeated
    rows.  Other columns are kept, except one named ``text``.
    """
    tree = trained() if tree is None else tree
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "", tree) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], [*kept, "text"])

    return pages.select(*kept, "html").mapInArrow(read, pages.select(*kept, F.lit("").alias("text")).schema)
