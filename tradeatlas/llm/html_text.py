"""Main text of web pages by minimum-cut labelling of their text blocks.

Each block of a page is judged by itself first: the elements around it, their class
names, the share of linked text and the length say how much it looks like content or
like boilerplate.  These costs are the capacities from and to the two ends of a flow
network.  Edges between neighbouring blocks, stronger within one container element,
make it costly to label them differently.  The minimum cut is the cheapest labelling
of the whole page, so a short line inside an article stays with the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus

# Markup: comments, elements whose contents are no page text, tags, declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"'<]|"[^"<]*+"|'[^'<]*+')*+)>"""
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE)

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# How much an element speaks for its text being content (above 0) or boilerplate.
ELEMENT_COSTS = {"article": 3.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0,
                 "button": -8.0, "dialog": -8.0, "menu": -8.0, "header": -4.0}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\W_])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|alert|popup"
    r"|modal|menu|nav\w*|breadcrumbs?|sidebar|widget|footer|masthead|comments?|disqus|respond|share|social"
    r"|related(?![-_]works?\b)|newsletter|subscribe|login|search|copyright|disclaimer)(?:$|[\W_])", re.IGNORECASE)
NAME_COST = -8.0
# Names on these describe the layout of the whole page, as in <body class="no-sidebar">.
WHOLE_PAGE = frozenset(("html", "body", "main"))
# Lists of links are menus, but within an article they may be its sources.
LINK_COST, ARTICLE_LINK_COST = -5.0, -2.5
SAME_CONTAINER, NEXT_BLOCK = 2.0, 0.5


@dataclass
class Block:
    text: str
    score: float
    container: int


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, each with its own score for being content."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    # Open elements: name, number, nearest container, whether within an article.
    stack = [("", 0, 0, False)]
    # By number: the element around, its own cost, the cost of its names.  An element that
    # holds an article is a frame of the content, whatever its names say, so it loses the
    # latter; articles within articles, or named as boilerplate, are comments and teasers.
    # Forms count like names, as some sites put the whole page into one.
    around, costs, name_costs, frames = [0], [0.0], [0.0], {0}
    element_of: list[int] = []
    links = containers = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            share = min(1.0, linked / max(1, sum(map(len, parts))))
            length = math.log2(1 + len(text.split())) - 1.0
            blocks.append(Block(text, length + (ARTICLE_LINK_COST if stack[-1][3] else LINK_COST) * share, stack[-1][2]))
            element_of.append(stack[-1][1])
        parts.clear()
        linked = 0

    at = 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            parts.append(page[at:markup.start()])
            linked += len(parts[-1]) if links else 0
        at = markup.end()
        name = (markup.group(3) or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        elif name == "br":
            parts.append(" ")
        closing = markup.group(2)
        if name == "a":
            links = 0 if closing else 1
        elif name in VOID or name in INLINE:
            continue
        elif closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if name == "p":
                    break
        else:
            links = 0
            if stack[-1][0] == "p":  # a paragraph ends where the next block starts
                stack.pop()
            _, outer, container, in_article = stack[-1]
            names = " ".join(_NAMES.findall(markup.group(4))) if name not in WHOLE_PAGE else ""
            named = bool(names and BOILERPLATE_NAMES.search(names))
            if name == "main" or name == "article" and not (named or in_article):
                frame = outer
                while frame not in frames:
                    frames.add(frame)
                    frame = around[frame]
            around.append(outer)
            costs.append(ELEMENT_COSTS.get(name, 0.0))
            name_costs.append(NAME_COST if named or name == "form" else 0.0)
            if name not in ("p", "li") and name[:1] != "h":
                containers += 1
                container = containers
            stack.append((name, len(around) - 1, container, in_article or name == "article"))
    parts.append(page[at:])
    close_block()
    for number in range(1, len(costs)):
        costs[number] += costs[around[number]] + (0.0 if number in frames else name_costs[number])
    for block, element in zip(blocks, element_of):
        block.score += costs[element]
    return blocks


def source_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut between content and boilerplate, by augmenting shortest paths in phases.

    Node i is tied to the source by ``scores[i]`` if that is positive and else to
    the sink; ``edges`` hold in both directions.  Returns who stays with the source.
    """
    supply = [max(s, 0.0) for s in scores]
    demand = [max(-s, 0.0) for s in scores]
    near: list[list[int]] = [[] for _ in scores]
    heads, room = [], []
    for a, b, capacity in edges:
        near[a].append(len(heads))
        near[b].append(len(heads) + 1)
        heads += [b, a]
        room += [capacity, capacity]
    tiny = 1e-9
    while True:
        level = [0 if s > tiny else -1 for s in supply]
        queue = deque(i for i, s in enumerate(supply) if s > tiny)
        reached = False
        while queue:
            node = queue.popleft()
            reached = reached or demand[node] > tiny
            for e in near[node]:
                if room[e] > tiny and level[heads[e]] < 0:
                    level[heads[e]] = level[node] + 1
                    queue.append(heads[e])
        if not reached:
            return [at >= 0 for at in level]
        tried = [0] * len(scores)
        for start, amount in enumerate(supply):
            path: list[int] = []
            node = start
            while amount > tiny:
                if demand[node] > tiny:
                    flow = min([amount, demand[node], *[room[e] for e in path]])
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    demand[node] -= flow
                    amount -= flow
                    path, node = [], start
                elif tried[node] < len(near[node]):
                    e = near[node][tried[node]]
                    if room[e] > tiny and level[heads[e]] == level[node] + 1:
                        path.append(e)
                        node = heads[e]
                    else:
                        tried[node] += 1
                elif path:
                    node = heads[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break
            supply[start] = amount


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; a page without any gives an empty text."""
    blocks = text_blocks(page or "")
    edges = [(i, i + 1, NEXT_BLOCK) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.container in last:
            edges.append((last[block.container], i, SAME_CONTAINER))
        last[block.container] = i
    content = source_side([b.score for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; null pages give empty texts."""
    types = {f.name: f.dataType.simpleString() for f in pages.schema.fields}

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {types['page_id']}, url {types['url']}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
