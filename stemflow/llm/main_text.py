"""Main text of web pages by belief propagation over the page's tree.

Every element of a page is a node that belongs to the content, lies around it
or is something else. What can be seen at a node (its names, text, links)
speaks for one or the other, and so does its parent: inside a menu there is
hardly ever content.
Messages passed from the leaves to the root and back combine all of it into
each node's probability. Both kinds of evidence are learned from pages whose
content is known.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_PAGES = 1_000   # pages learned from, about; the same ones on every run

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMED = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# An opening tag also closes open elements of these kinds, up to the nearest element that may hold it.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
HOLDERS = frozenset("article aside body div footer form header main nav section table ul ol dl".split())

# Parts of element, class and id names that say what an element is for.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button captcha comment comments consent "
    "cookie cookies disclaimer disqus footer form header hidden login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination pager popup promo promoted promotion recommended related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
SENTENCE_ENDS = tuple(".!?:;\"'”…")
FEATURES = 8
LEAST_SHARE = 0.1    # of the prose that names may leave before they are doubted

OTHER, CONTENT, AROUND = range(3)
WHOLE = frozenset(["#page", "html", "body"])   # elements that hold the content on any page
TEXT_AROUND = 0.05   # how much less likely a node with text of its own is to lie around the content


@dataclass
class Node:
    """An element with the text directly in it or in its inline elements."""

    tag: str
    parent: int
    names: frozenset = frozenset()
    text: list[str] = field(default_factory=list)
    linked: int = 0
    marked: bool = False     # within an element marked as the article


def page_tree(page: str | None) -> tuple[list[Node], list[tuple[int, str]]]:
    """All block elements, parents first, and the page's texts in order with their node."""
    page = page or ""
    nodes, texts, links, at = [Node("#page", -1)], [], 0, 0
    open_blocks = [0]

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            texts.append((open_blocks[-1], text))
            nodes[open_blocks[-1]].text.append(text)
            nodes[open_blocks[-1]].linked += len(text) * (links > 0)

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = (token[5], token[6], token[7]) if token[6] else (token[2], token[3], token[4])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            add(" ")
        if tag in INLINE or tag in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(open_blocks) - 1, 0, -1)
                          if nodes[open_blocks[i]].tag == tag), None)
            if depth:
                del open_blocks[depth:]
            continue
        closes = CLOSES.get(tag, {"p"})
        depth = len(open_blocks) - 1
        while depth and nodes[open_blocks[depth]].tag not in HOLDERS:
            if nodes[open_blocks[depth]].tag in closes:
                del open_blocks[depth:]
            depth -= 1
        parent = open_blocks[-1]
        names = {part.lower() for found in NAMED.findall(attributes or "") for part in NAME.findall("".join(found))}
        nodes.append(Node(tag, parent, frozenset(names | {tag}),
                          marked=nodes[parent].marked or tag == "article"))
        open_blocks.append(len(nodes) - 1)
    add(page[at:])
    return nodes, texts


def node_features(nodes: list[Node], named: bool = True) -> np.ndarray:
    """What speaks for or against content at each node; ``named`` includes what names say."""
    rows = np.zeros((len(nodes), FEATURES))
    for row, node in zip(rows, nodes):
        text = "".join(node.text)
        words = len(text.split())
        row[0] = 1
        if named:
            row[1] = node.tag not in WHOLE and bool(node.names & ASIDE_NAMES)
            row[2] = bool(node.names & CONTENT_NAMES) and not row[1]
        row[3] = math.log1p(words)
        row[4] = node.linked / len(text) if words else 0
        row[5] = words == 0
        row[6] = bool(words) and text.rstrip()[-1:] in SENTENCE_ENDS
        row[7] = node.tag in ("p", "blockquote", "pre") or len(node.tag) == 2 and node.tag[0] == "h"
    return rows


def _scaled(o: float, c: float, a: float) -> tuple[float, float, float]:
    """Shares of one, none so small that it could vanish."""
    total = o + c + a
    return max(o / total, 1e-100), max(c / total, 1e-100), max(a / total, 1e-100)


@dataclass
class PageModel:
    """Weights of what is seen at a node, and how likely each kind of node is below each kind of parent."""

    weights: np.ndarray
    below: np.ndarray

    def marginals(self, nodes: list[Node], names_decide: bool = True) -> list[float]:
        """Each node's probability of being content, given the whole tree.

        An element named as something else is taken for that, whatever it
        holds; without ``names_decide`` its name is one potential among all.
        """
        features = node_features(nodes)
        odds = np.exp(np.clip(features @ self.weights, -30, 30)).tolist()
        # what a node and all below it say, for each kind it may be of
        aside = math.exp(self.weights[1])  # names speak against lying around the content just as much
        inward = [(1e-9 if node.tag in WHOLE else 1.0, odd,
                   (aside if named else 1.0) * (1.0 if empty else TEXT_AROUND))
                  for node, odd, named, empty in zip(nodes, odds, features[:, 1], features[:, 5])]
        (oo, oc, oa), (co, cc, ca), (ao, ac, aa) = self.below.tolist()
        up = [(1.0, 1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            if names_decide and features[i, 1] and not nodes[i].names & CONTENT_NAMES:
                inward[i] = _scaled(1.0, 0.0, 0.0)
            o, c, a = inward[i]
            up[i] = _scaled(oo * o + oc * c + oa * a, co * o + cc * c + ca * a, ao * o + ac * c + aa * a)
            p = nodes[i].parent
            inward[p] = _scaled(*(x * y for x, y in zip(inward[p], up[i])))
        whole = list(inward)
        for i in range(1, len(nodes)):
            # what the parent knows from everywhere else
            o, c, a = (x / y for x, y in zip(whole[nodes[i].parent], up[i]))
            down = (o * oo + c * co + a * ao, o * oc + c * cc + a * ac, o * oa + c * ca + a * aa)
            whole[i] = _scaled(*(x * y for x, y in zip(inward[i], down)))
        return [w[CONTENT] for w in whole]

    def extract(self, page: str | None) -> str:
        """The page's content, one space between blocks and wherever a block has white space.

        Names can mislead: a wrapper called ``has-sidebar`` may hold the
        article. If hardly any of the page's prose is left when names decide,
        the text below an element may outweigh its name.
        """
        nodes, texts = page_tree(page)
        text = _content(texts, self.marginals(nodes))
        prose = sum(len(t) for node in nodes if node.text and not node.linked
                    and (t := "".join(node.text).rstrip())[-1:] in SENTENCE_ENDS)
        if len(text) < LEAST_SHARE * prose:
            outweighed = _content(texts, self.marginals(nodes, names_decide=False))
            if len(text) < LEAST_SHARE * len(outweighed):
                return outweighed
        return text


def _content(texts: list[tuple[int, str]], belief: list[float]) -> str:
    blocks: list[list[str]] = []
    last = None
    for node, text in texts:
        if belief[node] >= 0.5:
            if node != last:
                blocks.append([])
            blocks[-1].append(text)
        last = node
    return " ".join(filter(None, (" ".join("".join(block).split()) for block in blocks)))


def _labelled(nodes: list[Node]) -> list[int]:
    """The kind of each node of a page with a marked article."""
    kinds = [CONTENT if node.marked else OTHER for node in nodes]
    for i, node in enumerate(nodes):
        if node.marked and (node.names & ASIDE_NAMES or i and nodes[node.parent].marked and not kinds[node.parent]):
            kinds[i] = OTHER
    for i in range(len(nodes) - 1, 0, -1):
        if kinds[i] and not nodes[nodes[i].parent].marked:
            kinds[nodes[i].parent] = AROUND
    return kinds


def fit_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> PageModel:
    """Learn from pages that mark their content with exactly one ``article`` element.

    About ``MAX_TRAINING_PAGES`` are used, picked by a hash of their id. Each
    is learned from twice, once without what its names say, so that pages
    that name nothing can be read as well.
    """
    marked = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).where(
        F.lower("html").rlike(r"(?s)^(?!.*<article.*<article).*<article"))
    share = min(1.0, MAX_TRAINING_PAGES / max(1, marked.count()))
    picked = marked.where(F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {}
        for batch in batches:
            for page in batch.column(0).to_pylist():
                nodes, _ = page_tree(page)
                own = _labelled(nodes)
                for named in (True, False):
                    for i, row in enumerate(node_features(nodes, named).round(1)):
                        key = (*row.tolist(), own[nodes[i].parent] if i else AROUND, own[i])
                        kinds[key] = kinds.get(key, 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(map(float, k)) for k in kinds], pa.list_(pa.float64())),
             pa.array(list(kinds.values()), pa.int64())], names=["seen", "n"])

    rows = (picked.select("html").mapInArrow(examples, "seen array<double>, n long")
            .groupBy("seen").agg(F.sum("n").alias("n")).orderBy("seen").collect())
    seen = np.array([r["seen"] for r in rows]).reshape(-1, FEATURES + 2)
    n = np.array([r["n"] for r in rows], dtype=float)
    below = FEWEST.copy()
    np.add.at(below, (seen[:, -2].astype(int), seen[:, -1].astype(int)), n)
    below /= below.sum(axis=1, keepdims=True)
    below[CONTENT] = np.maximum(below[CONTENT], [0.02, 0, 0])  # articles may hold other parts that these pages lack
    told = seen[:, -1] != AROUND
    x, y, n, weights = seen[told, :FEATURES], seen[told, -1] == CONTENT, n[told], PRIOR.copy()
    for _ in range(30 if len(x) else 0):       # Newton steps of a logistic regression around the prior
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - len(x) * (weights - PRIOR)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + len(x) * np.eye(FEATURES)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    # how common content is goes into ``below``, so it must not count here as well
    weights[0] -= math.log((n[y].sum() + 1) / (n[~y].sum() + 1))
    return PageModel(weights, below)


# Where training pages say little, weights stay near these, in the order of node_features.
PRIOR = np.array([-1.0, -6.0, 3.0, 0.7, -4.0, 1.0, 0.5, 0.5])
# Nodes of each kind below each kind of parent to start counting from: content has no surroundings in it.
FEWEST = np.array([[1.0, 1e-3, 1e-3], [1.0, 10.0, 1e-3], [10.0, 10.0, 10.0]])


def main_texts(pages: DataFrame, model: PageModel, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """One row per input row: ``id_col``, ``url_col``, ``text`` and ``n_chars``, its code points.

    Null and empty pages, and pages without content, have an empty text.
    Broken markup is read as far as it makes sense. Repeated rows get equal
    results; other columns, whatever their names, are ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sent.value.extract(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], names=["id", "url", "text", "n_chars"])

    return (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.col(html_col).alias("html"))
            .mapInArrow(per_batch, "id long, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
