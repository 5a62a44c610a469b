"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block-level tags.  A block is
described by its words, its share of linked words, the same of its
neighbours, and what its surroundings are called.  A decision tree trained
on the labelled blocks below decides which blocks are the article.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Surroundings of a block: part of a menu, advert and so on (aside); inside the page's
# article or main element (main); outside it on a page that has one (outside); unknown (plain).
# Labelled pages, block by block: surroundings, words, linked words, whether it is main text.
LABELLED_PAGES = [
    # News page with an article element, a link box in it and reader comments below.
    [("aside", 2, 2, 0), ("aside", 1, 1, 0), ("aside", 8, 0, 0), ("main", 9, 0, 1), ("main", 24, 1, 1),
     ("main", 70, 2, 1), ("main", 3, 0, 1), ("main", 41, 0, 1), ("main", 6, 6, 0), ("main", 7, 7, 0),
     ("aside", 30, 0, 0), ("main", 55, 3, 1), ("aside", 44, 0, 0), ("aside", 12, 1, 0), ("aside", 9, 2, 0)],
    # Article with short paragraphs; an unnamed notice and a teaser stand outside it.
    [("outside", 14, 1, 0), ("outside", 3, 3, 0), ("main", 5, 0, 1), ("main", 1, 0, 1), ("main", 12, 0, 1),
     ("main", 2, 0, 1), ("main", 90, 0, 1), ("outside", 35, 0, 0), ("outside", 60, 4, 0), ("aside", 6, 0, 0)],
    # Blog without an article element: long paragraphs between link lists.
    [("aside", 1, 1, 0), ("plain", 2, 2, 0), ("plain", 3, 3, 0), ("plain", 2, 2, 0), ("plain", 7, 0, 1),
     ("plain", 48, 0, 1), ("plain", 66, 3, 1), ("plain", 11, 0, 1), ("plain", 35, 1, 1), ("plain", 4, 4, 0),
     ("plain", 5, 5, 0), ("plain", 3, 3, 0), ("aside", 80, 0, 0), ("aside", 7, 1, 0)],
    # Old table layout: nothing is named, short lines at the edges.
    [("plain", 1, 1, 0), ("plain", 2, 0, 0), ("plain", 2, 1, 0), ("plain", 3, 3, 0), ("plain", 20, 0, 1),
     ("plain", 33, 0, 1), ("plain", 52, 1, 1), ("plain", 3, 2, 0), ("plain", 2, 2, 0), ("plain", 4, 2, 0)],
    # Encyclopedia article, rich in links, with a box of related pages.
    [("aside", 3, 3, 0), ("outside", 4, 4, 0), ("main", 2, 0, 1), ("main", 19, 2, 1), ("main", 60, 21, 1),
     ("main", 14, 6, 1), ("main", 33, 9, 1), ("main", 5, 1, 1), ("main", 8, 4, 1), ("main", 26, 14, 1),
     ("main", 4, 4, 0), ("main", 9, 9, 0), ("main", 3, 3, 0), ("outside", 12, 3, 0), ("aside", 22, 2, 0)],
    # Blog post that quotes its sources, without an article element.
    [("plain", 2, 2, 0), ("plain", 1, 1, 0), ("plain", 3, 3, 0), ("plain", 6, 0, 1), ("plain", 30, 6, 1),
     ("plain", 17, 4, 1), ("plain", 45, 12, 1), ("plain", 22, 3, 1), ("plain", 2, 2, 0), ("plain", 3, 3, 0),
     ("plain", 2, 2, 0), ("aside", 15, 1, 0)],
]

_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_OTHER = r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"
# A quote counts only behind an equals sign; elsewhere it is an ordinary character.
_TAG = re.compile(_OTHER + r"""((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.S)
_BARE_TAG = re.compile(_OTHER + r"([^>]*)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# What stands in these is no markup: only their own closing tag ends them.
_RAW_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in "script style textarea title iframe".split()
}
_NOT_TEXT = set("script style noscript template svg head title textarea select iframe object canvas".split())
_INLINE = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_CONTAINERS = set("article main section div header footer nav aside form ul ol dl table details dialog menu".split())
_ASIDE_TAGS = set("nav footer aside form dialog menu button".split())
# Words in a class, id or role that name something beside the article.
_ASIDE_NAMES = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments consent
    contentinfo cookie cookies copyright disqus footer gdpr legal login menu modal nav navbar navigation
    newsletter notice overlay pager pagination popup promo promotion recommended related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget""".split()
)
_COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
# Beside these, a word tells what an element has or how it is set, not what it is: has-sidebar, comments-open.
_HAVING = set("has have with without no show hide".split())
_STATES = set("open closed enabled disabled on off active".split())
_HEADER_NAMES = {"header", "masthead", "topbar"}


def _own_names(attributes: str) -> set[str]:
    """Words by which an element's class, id and role name the element itself."""
    names: set[str] = set()
    for found in _NAMES.findall(attributes):
        for label in "".join(found).lower().split():
            words = [w for w in re.split(r"[^a-z]+", label) if w]
            if words and words[0] not in _HAVING and words[-1] not in _STATES:
                names.update(words)
    return names


def _mark(tag: str, attributes: str) -> str:
    """What an element says about its text: aside, surely aside, header, main or nothing."""
    names = _own_names(attributes)
    if tag in ("nav", "footer") or names & _COMMENT_NAMES or _HIDDEN.search(attributes):
        return "surely aside"
    if tag in _ASIDE_TAGS or names & _ASIDE_NAMES:
        return "aside"
    if tag == "header" or names & _HEADER_NAMES:
        return "header"
    return "main" if tag in ("article", "main") or "main" in names else ""


def _surroundings(path: tuple, ignored: set[int]) -> str:
    """Surroundings of a block, given the marks (number, mark) of the elements around it from the outermost on."""
    state = "plain"
    for number, mark in path:
        if number in ignored:
            continue
        if mark in ("aside", "surely aside") or (mark == "header" and state != "main"):
            return "aside"
        if mark == "main":
            state = "main"
    return state


def _page_wrappers(blocks: list[tuple]) -> set[int]:
    """Numbers of elements that look like asides but hold most of a page that has no other main text.

    Such are a form around the whole page, or a wrapper named after its layout.
    """
    if any(_surroundings(path, set()) == "main" for _, path, _, _ in blocks):
        return set()
    held: dict[int, int] = {}
    for _, path, words, _ in blocks:
        for number, mark in path:
            if mark == "aside":
                held[number] = held.get(number, 0) + words
    total = sum(block[2] for block in blocks)
    return {number for number, words in held.items() if 2 * words > total}


def text_blocks(page: str) -> list[tuple[str, str, int, int]]:
    """Blocks in page order: text, surroundings, words, linked words.

    Tags may be unclosed or crossed.  Scripts, styles, titles and comments hold
    no text.  Character references are decoded, white space becomes one space.
    """
    blocks: list[tuple[str, tuple, int, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, tuple]] = []
    own: tuple = ()
    in_link, at, skip, marked, pattern = False, 0, "", 0, _TAG

    def close_block() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), own, len(words), min(links, len(words))))
        parts.clear()
        linked.clear()

    while start := _START.search(page, at):
        tag = pattern.match(page, start.start())
        if not tag and pattern is _TAG:
            # Some quote is never closed: from here on, tags end at the next ">".
            pattern = _BARE_TAG
            tag = pattern.match(page, start.start())
        text = page[at : start.start()]
        if not tag:
            # An unfinished tag ends the page.
            page = page[: start.start()]
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in _RAW_END and not tag[1] and not tag[3].endswith("/"):
            end = _RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
            name = ""
        if skip:
            skip = "" if tag[1] and name == skip else skip
            continue
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
        if not name:
            continue
        if name == "a":
            in_link = not tag[1]
        elif name == "br":
            parts.append(" ")
        elif name in _NOT_TEXT:
            skip = "" if tag[1] or tag[3].endswith("/") else name
        elif name not in _INLINE:
            close_block()
            path = stack[-1][1] if stack else ()
            if not tag[1] and (mark := _mark(name, tag[3])):
                marked += 1
                path = (*path, (marked, mark))
            if name not in _CONTAINERS:
                own = path
                continue
            if not tag[1]:
                stack.append((name, path))
            elif any(name == open_name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
            own, in_link = (stack[-1][1] if stack else ()), False
    if not skip:
        parts.append(page[at:])
    close_block()
    wrappers = _page_wrappers(blocks)
    placed = [(text, _surroundings(path, wrappers), words, links) for text, path, words, links in blocks]
    if any(b[1] == "main" for b in placed):
        placed = [(b[0], "outside" if b[1] == "plain" else b[1], *b[2:]) for b in placed]
    return placed


def block_features(blocks: list[tuple[str, int, int]]) -> list[list[float]]:
    """Per block (surroundings, words, linked words): the numbers the tree decides on."""
    shape = [(0.0, 0.0), *[(float(w), links / w) for _, w, links in blocks], (0.0, 0.0)]
    return [
        [*(float(b[0] == s) for s in ("aside", "main", "outside")), *shape[i + 1], *shape[i], *shape[i + 2]]
        for i, b in enumerate(blocks)
    ]


def train_tree(spark: SparkSession, pages: list = LABELLED_PAGES, depth: int = 5) -> tuple:
    """Fit the tree; returns nested (feature, threshold, left, right) with True or False at the ends."""
    rows = [
        (float(block[3]), Vectors.dense(numbers))
        for page in pages
        for block, numbers in zip(page, block_features([b[:3] for b in page]))
    ]
    table = spark.createDataFrame(rows, ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(table)

    def copy(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return (split.featureIndex(), split.threshold(), copy(node.leftChild()), copy(node.rightChild()))

    return copy(model._java_obj.rootNode())


def main_text(page: str, tree: tuple | bool) -> str:
    """Blocks that the tree takes for the article, joined by one space."""
    blocks = text_blocks(page)
    kept = []
    for block, numbers in zip(blocks, block_features([b[1:] for b in blocks])):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if numbers[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return " ".join(kept)


def extract_main_text(spark: SparkSession, page: Column) -> Column:
    """Column function: main text of whole html pages; empty for null or empty pages."""
    tree = train_tree(spark)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string())

    return extract(page)
