"""Main text of web pages, chosen by boosted trees over the nodes of their element trees.

A page becomes a tree of elements, each described by its tag, attribute tokens,
depth, text and link density of its subtree and how it compares with its
siblings.  The trees give every element the odds of belonging to the article.
Decoding then settles each page as a whole: what lies below a dropped element
is dropped, and the kept set with the best total odds wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import bound_batches

# Elements without content, elements whose content is no text, and elements that run inside a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template svg title iframe object canvas".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Tags that end an svg left open, unless they stand in one of its elements for other content.
NOT_IN_SVG = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li menu meta ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
SVG_CONTENT = frozenset("svg foreignobject desc title".split())
# An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Groups of tags and of words in class, id and role attributes that tell what a node is for.
TAGS = {
    "article": "article main",
    "block": "p blockquote pre figcaption",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "menu": "nav menu",
    "frame": "header footer aside address",
    "form": "form button select textarea input fieldset option",
    "box": "div section td table body html",
}
TOKENS = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb crumb menu nav navbar navigation pagination pager tabs toolbar",
    "frame": "aside banner bottom copyright footer header masthead related sidebar widget",
    "advert": "ad ads advert advertisement promo promotion promoted sponsor sponsored",
    "notice": "alert consent cookie gdpr modal newsletter notice overlay popup subscribe",
    "comment": "comment comments disqus discussion reply replies respond thread",
    "social": "follow like share sharing social tweet",
    "form": "form login search signin signup",
}
UNWANTED = frozenset(" ".join(v for k, v in TOKENS.items() if k != "content").split())
FEATURES = [*(f"tag_{t}" for t in TAGS), *(f"own_{t}" for t in TOKENS), *(f"above_{t}" for t in TOKENS), "above_menu_tag", "above_frame_tag", "above_article_tag", "depth", "chars", "links", "density", "share", "siblings", "place", "longest_sibling", "commas"]


@dataclass
class Node:
    tag: str
    parent: int
    tokens: frozenset[str]
    depth: int
    parts: list = field(default_factory=list)  # texts and, as numbers, child nodes in page order
    chars: int = 0
    links: int = 0
    elements: int = 1
    commas: int = 0


class PageTree(HTMLParser):
    """Elements of a page in the order in which they open; inline ones belong to the block around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, frozenset(), 0)]
        self.open = [0]
        self.silent: list[str] = []  # the open element without text, and what is open in it
        self.linked = 0
        self.feed(html)
        self.close()
        for k in range(len(self.nodes) - 1, 0, -1):
            node, above = self.nodes[k], self.nodes[self.nodes[k].parent]
            above.chars += node.chars
            above.links += node.links
            above.elements += node.elements
            above.commas += node.commas

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            self.end_silent_before(tag)
        if self.silent:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in SILENT:
            self.silent = [tag]
        elif tag == "a":
            self.linked += 1
        elif tag == "br" or tag == "hr":
            self.nodes[self.open[-1]].parts.append(" ")
        # A head needs no node: all it may hold is void or silent, and anything else begins the body.
        if tag in VOID or tag in INLINE or tag in SILENT or tag == "head":
            return
        # A paragraph ends where the next block begins, whatever is left open in it.
        ends = ENDS.get(tag, set()) | {"p"}
        while len(self.open) > 1 and self.nodes[self.open[-1]].tag in ends:
            self.open.pop()
        self.linked = 0 if tag not in ("li", "div", "p") else self.linked
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        tokens = frozenset(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", words).lower()))
        self.nodes[self.open[-1]].parts.append(len(self.nodes))
        self.nodes.append(Node(tag, self.open[-1], tokens, len(self.open)))
        self.open.append(len(self.nodes) - 1)

    def end_silent_before(self, tag: str) -> None:
        """Close what the author left open in front of a tag that can't stand in it."""
        if tag == "body" and all(self.nodes[k].tag != "body" for k in self.open):
            self.silent = []
        elif tag in NOT_IN_SVG:
            inner = [k for k, t in enumerate(self.silent) if t in SVG_CONTENT]
            if inner and self.silent[inner[-1]] == "svg":
                del self.silent[inner[-1] :]

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag) :]
            return
        if self.silent:
            # The end of an element around a silent one ends both; of inline ones, only an svg can be left open in them.
            around = self.silent[0] == "svg" if tag in INLINE else tag == "head" or any(self.nodes[k].tag == tag for k in self.open[1:])
            if not around:
                return
            self.silent = []
        if tag == "a":
            self.linked = max(0, self.linked - 1)
        elif tag not in INLINE:
            for k in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[k]].tag == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            node = self.nodes[self.open[-1]]
            node.parts.append(data)
            size = len(data.strip())
            node.chars += size
            node.links += size if self.linked else 0
            node.commas += data.count(",") + data.count(".")


def features(nodes: list[Node]) -> np.ndarray:
    """One row of FEATURES for each node."""
    rows = np.zeros((len(nodes), len(FEATURES)), np.float32)
    total = max(1, nodes[0].chars)
    nt, nk = len(TAGS), len(TOKENS)
    children: dict[int, list[int]] = {}
    for k, node in enumerate(nodes):
        children.setdefault(node.parent, []).append(k)
    longest = {parent: max(nodes[k].chars for k in near) for parent, near in children.items()}
    for k, node in enumerate(nodes):
        row = rows[k]
        row[:nt] = [node.tag in words for words in _TAG_SETS]
        row[nt : nt + nk] = [not words.isdisjoint(node.tokens) for words in _TOKEN_SETS]
        if node.parent >= 0:
            above = rows[node.parent]
            row[nt + nk : nt + 2 * nk] = np.maximum(above[nt : nt + nk], above[nt + nk : nt + 2 * nk])
            row[nt + 2 * nk : nt + 2 * nk + 3] = np.maximum(above[nt + 2 * nk : nt + 2 * nk + 3], above[[4, 5, 0]])
        near = children[node.parent]
        row[nt + 2 * nk + 3 :] = (node.depth, node.chars, node.links / max(1, node.chars), node.chars / node.elements, node.chars / total, len(near), (k - near[0]) / max(1, near[-1] - near[0]), node.chars / max(1, longest[node.parent]), node.commas / max(1, node.chars))
    return rows


_TAG_SETS = [frozenset(v.split()) for v in TAGS.values()]
_TOKEN_SETS = [frozenset(v.split()) for v in TOKENS.values()]


def semantic_labels(nodes: list[Node]) -> list[int]:
    """1 for nodes of an article element outside anything marked as other content, 0 for all others.

    A node that only holds the article counts as kept too, so that it can be reached.
    """
    out = [0] * len(nodes)
    for k, node in enumerate(nodes):
        bad = node.tag in ("nav", "menu", "footer", "aside", "form", "button", "select") or not UNWANTED.isdisjoint(node.tokens)
        start = node.tag in ("article", "main") or "main" in node.tokens
        out[k] = int(not bad and (start or node.parent >= 0 and out[node.parent] == 1))
    for k in range(len(nodes) - 1, 0, -1):
        if out[k]:
            out[nodes[k].parent] = 1 if nodes[k].tag in ("article", "main") or out[nodes[k].parent] else out[nodes[k].parent]
    return out


def disguised(html: str, k: int) -> str:
    """The page as older sites would write it: containers are plain boxes told apart by their class names."""
    if k % 3:
        return html
    names = {"article": ("content", "post", "entry", "story")[k // 3 % 4], "nav": "menu", "footer": "footer", "aside": "sidebar", "header": "header"}
    return re.sub(r"<(/?)(article|nav|footer|aside|header)\b", lambda m: "</div" if m[1] else f'<div class="{names[m[2]]}"', html)


@dataclass
class Trees:
    """Regression trees as arrays: feature (-1 in leaves), threshold, left and right child, value."""

    nodes: list[np.ndarray]
    weights: list[float]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree, weight in zip(self.nodes, self.weights):
            at = np.zeros(len(rows), np.int64)
            while (inner := tree[at, 0] >= 0).any():
                now = tree[at]
                left = rows[np.arange(len(rows)), now[:, 0].astype(np.int64)] <= now[:, 1]
                at = np.where(inner, np.where(left, now[:, 2], now[:, 3]).astype(np.int64), at)
            total += weight * tree[at, 4]
        return total


def fit(pages: DataFrame, sample: int = 600, trees: int = 30, depth: int = 4) -> Trees:
    """Boosted trees learned on the nodes of at most `sample` pages that mark their article.

    The pages are picked by the hash of their html.  Every third one is learned
    in a form without telling tags, so that class names and text count as well.
    """
    bound_batches(pages)
    rows = []
    picked = pages.where(F.lower("html").contains("<article") | F.lower("html").contains("<main")).select("html")
    for k, (html,) in enumerate(picked.orderBy(F.xxhash64("html"), "html").limit(sample).collect()):
        labels = semantic_labels(PageTree(html).nodes)
        changed = PageTree(disguised(html, k)).nodes
        if len(changed) == len(labels):
            rows += [(*map(float, r), float(y)) for r, y in zip(features(changed), labels)]
    if len({r[-1] for r in rows}) < 2:
        return Trees([np.array([[-1, 0, 0, 0, 1.0]])], [1.0])
    nodes = pages.sparkSession.createDataFrame(pd.DataFrame(rows, columns=[*FEATURES, "label"]))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(nodes).select("features", "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(vectors)

    def table(root) -> np.ndarray:
        out: list[list[float]] = []

        def add(node) -> int:
            k = len(out)
            out.append([-1, 0, 0, 0, node.prediction()])
            if node.subtreeDepth() > 0:
                split = node.split()
                out[k][:4] = [split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild())]
            return k

        add(root)
        return np.array(out)

    return Trees([table(t._call_java("rootNode")) for t in model.trees], list(model.treeWeights))


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The set of kept nodes with the highest total odds among those without a kept node below a dropped one."""
    weight = odds * np.array([sum(len(p.strip()) for p in n.parts if isinstance(p, str)) + 1 for n in nodes])
    best = weight.copy()
    for k in range(len(nodes) - 1, 0, -1):
        best[nodes[k].parent] += max(0.0, best[k])
    kept = [True] * len(nodes)
    for k in range(1, len(nodes)):
        kept[k] = kept[nodes[k].parent] and bool(best[k] > 0)
    return kept if best[0] > 0 else [False] * len(nodes)


def joined_blocks(nodes: list[Node], kept: list[bool]) -> str:
    """Texts of the kept nodes in page order, one line for each run of text between block borders."""
    lines: list[str] = []
    run: list[str] = []

    def close() -> None:
        if line := " ".join("".join(run).split()):
            lines.append(line)
        run.clear()

    # A stack instead of recursion: pages may nest deeper than Python calls can.
    todo: list = [0] if kept[0] else []
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        close()
        if part >= 0 and kept[part]:
            todo += [-1, *reversed(nodes[part].parts)]
    close()
    return "\n".join(lines)


def main_text(html: Column, trees: Trees) -> Column:
    """The article of a page; empty for null, empty and articleless pages."""
    shared = SparkSession.active().sparkContext.broadcast(trees)

    @arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        parsed = [PageTree(p.as_py() or "").nodes for p in pages]
        odds = shared.value.margin(np.concatenate([features(n) for n in parsed])) if parsed else np.zeros(0)
        out, at = [], 0
        for nodes in parsed:
            own = odds[at : at + len(nodes)]
            at += len(nodes)
            out.append(joined_blocks(nodes, decode(nodes, own)))
        return pa.array(out, pa.string())

    return run(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its characters) of every page."""
    found = pages.select("page_id", "url", main_text(F.col("html"), fit(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
