"""Main text of web pages by boosted trees over the nodes of the page.

The trees judge whether a node holds main text, from its tag, attributes,
depth, text density and siblings.  Decoding goes from the root down and enters
only nodes that are kept, so a kept node never lies in a dropped one.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import by_bytes, texts
from airshed.llm.boosted_trees import BoostedTrees
from airshed.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "noscript", "template", "title", "iframe", "svg"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
TAGS = (("", "html", "body"), ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "button", "select", "textarea", "fieldset"),
        ("article", "main"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("p", "blockquote", "pre"), ("ul", "ol", "li"), ("a",))
WORDS_OUTSIDE = ("ad", "ads", "advert", "banner", "promo", "sponsored", "nav", "menu", "sidebar", "footer", "header", "comment",
                 "comments", "cookie", "notice", "popup", "share", "social", "related", "newsletter", "subscribe", "breadcrumbs")
WORDS_INSIDE = ("content", "article", "post", "entry", "main", "body", "story", "text")
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "words", "parent", "children", "size", "linked", "nodes", "stops")

    def __init__(self, tag, words, parent):
        self.tag, self.words, self.parent = tag, words, parent
        self.children = []  # nodes and pieces of text
        self.size = self.linked = self.stops = 0
        self.nodes = 1


class PageTree(HTMLParser):
    """Builds the nodes of a page; unclosed and misplaced tags are tolerated."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)  # decodes character references
        self.root = self.here = Node("", frozenset(), None)
        self.all = [self.root]
        self.feed(html)
        self.close()
        for node in reversed(self.all):
            for text in node.children:
                if isinstance(text, str):
                    n = len(text.strip())
                    node.size += n
                    node.linked += n if node.tag == "a" else 0
                    node.stops += text.count(".")
            if node.parent:
                up = node.parent
                up.size, up.nodes, up.stops = up.size + node.size, up.nodes + node.nodes, up.stops + node.stops
                up.linked += node.size if node.tag == "a" else node.linked

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.here.children.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:  # a new block ends an open paragraph
            node = self.here
            while node.parent and (node.tag in INLINE or node.tag == "p"):
                if node.tag == "p":
                    self.here = node.parent
                node = node.parent
        found = frozenset(w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower()))
        node = Node(tag, found, self.here)
        self.here.children.append(node)
        self.all.append(node)
        self.here = node

    def handle_endtag(self, tag):
        node = self.here
        while node and node.tag != tag:
            node = node.parent
        if node and node.parent:
            self.here = node.parent

    def handle_data(self, data):
        self.here.children.append(data)


def features(tree: PageTree) -> np.ndarray:
    """One row of features a node."""
    depth, siblings, around, rows = {None: -1}, {None: 1}, {None: (0, 0)}, []
    for node in tree.all:
        up = node.parent
        depth[node] = depth[up] + 1
        siblings[node] = max(1, sum(type(c) is Node for c in node.children))
        outer, own = up.size if up else node.size, attributes(node.tag, node.words)
        # Whether the node or one around it has an attribute word, or is an article.
        around[node] = (around[up][0] or own[0] > 0, around[up][1] or own[1] > 0 or node.tag in ("article", "main"))
        rows.append((min(depth[node], 20), node.size, node.linked / max(1, node.size), node.nodes, node.size / node.nodes,
                     100 * node.stops / max(20, node.size), min(siblings[up], 50), node.size / max(1, outer),
                     outer / siblings[up], *around[node], *own))
    out = np.array(rows, float)
    out[:, [1, 3, 8]] = np.log1p(out[:, [1, 3, 8]])
    return out


@lru_cache(maxsize=10_000)
def attributes(tag: str, words: frozenset[str]) -> tuple:
    return (len(words.intersection(WORDS_OUTSIDE)), len(words.intersection(WORDS_INSIDE)), *(tag in group for group in TAGS))


def plain_inline(node: Node) -> bool:
    """Whether a node is part of its block's text without a judgement of its own."""
    return node.tag in INLINE and node.words.isdisjoint(WORDS_OUTSIDE)


def main_text(tree: PageTree, keep: np.ndarray) -> str:
    """Text of the kept nodes, a line for each block."""
    kept = dict(zip(tree.all, keep))
    blocks, line = [], []

    def end_line():
        if text := SPACE.sub(" ", "".join(line)).strip():
            blocks.append(text)
        line.clear()

    open_ = [iter([tree.root])]
    while open_:
        child = next(open_[-1], None)
        if child is None:
            open_.pop()
        elif child is end_line:
            end_line()
        elif isinstance(child, str):
            line.append(child)
        elif child.tag not in UNSEEN and (kept[child] or plain_inline(child) or child is tree.root):
            block = child.tag not in INLINE
            if block:
                end_line()
            open_.append(iter([*child.children, *[end_line] * block]))
    return "\n".join(blocks)


def training_page(rng: random.Random) -> str:
    """A made-up page; parts that are not main text carry ``x`` as a last class or id word."""
    def words(a, b): return " ".join("".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) for _ in range(rng.randint(a, b)))
    stop = rng.choice([". ", ". ", ". ", " | ", " "])
    def prose(a, b): return stop.join(words(3, 14).capitalize() for _ in range(rng.randint(a, b))) + stop.strip()
    def some(): return prose(1, rng.choice([1, 3, 12])) + rng.choice(["", "", f' <a href="/">{words(1, 3)}</a> {words(1, 5)}.'])
    def links(n): return "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(n))
    def div(kind, inner): return f'<div class="{kind} x">{inner}</div>'
    outside = [
        lambda: f'<nav class="x"><ul>{links(rng.randint(2, 9))}</ul></nav>', lambda: div("menu", links(rng.randint(3, 9))),
        lambda: div(rng.choice(["ad", "ads", "banner", "sponsored"]), prose(1, 3)), lambda: f'<aside class="x"><p>{prose(1, 4)}</p></aside>',
        lambda: f'<header class="x"><a href="/">{words(1, 3)}</a> {words(2, 6)}</header>', lambda: div("sidebar", f"<p>{prose(1, 3)}</p>"),
        lambda: f'<form class="x">{words(1, 4)} <button>{words(1, 2)}</button></form>', lambda: div("cookie notice", prose(1, 3)),
    ]
    after = [lambda: f'<footer class="x">© {words(1, 3)} · {prose(1, 2)}</footer>',
             lambda: div("related", f"<ul>{links(4)}</ul>"), lambda: div("newsletter", prose(1, 2)),
             lambda: f'<section id="comments x">{"".join(f"<div class=comment><p>{prose(1, 4)}</p></div>" for _ in range(3))}</section>']
    body = f"<h1>{words(1, 9)}</h1>" + "".join(rng.choice(["<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                                             "<blockquote>{}</blockquote>"]).format(some()) for _ in range(rng.randint(0, 9)))
    if rng.random() < 0.25:  # the article's own list of links, and an advert in the middle of a sentence
        body += f"<p>{some()}</p><ul>{links(rng.randint(2, 6))}</ul>"
        body += f'<p>{some()} <span class="{rng.choice(["ad", "sponsored", "promo"])} x">{words(2, 6)}</span> {some()}</p>'
    if rng.random() < 0.3:
        body += rng.choice(outside)()
    inside = rng.choice(["<article>{}</article>", "<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', '<div id="post">{}</div>'])
    top = "".join(part() for part in rng.sample(outside, rng.randint(1, 4)))
    return f"<html><head><title>{words(1, 5)}</title></head><body>{top}{inside.format(body)}{''.join(part() for part in rng.sample(after, rng.randint(1, 3)))}</body></html>"


@lru_cache(maxsize=1)
def page_model(pages: int = 250) -> BoostedTrees:
    """Fitted on made-up pages, the same ones on every run."""
    rng, rows, labels = random.Random(11), [], []
    for _ in range(pages):
        tree = PageTree(training_page(rng))
        outside = {}
        for node in tree.all:
            outside[node] = "x" in node.words or outside.get(node.parent, False)
            labels.append(not outside[node])
        rows.append(features(tree))
    return BoostedTrees(np.concatenate(rows), np.array(labels, float))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (empty if none) and ``n_chars`` of every row; null html counts as empty."""
    shared = pages.sparkSession.sparkContext.broadcast(page_model())

    def extract(batches):
        for batch in by_bytes(batches, 2, 1 << 20):
            trees = [PageTree(html) for html in texts(batch, 2)]
            rows = [features(tree) for tree in trees]
            keep = np.split(shared.value.keeps(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
            found = [main_text(tree, k) for tree, k in zip(trees, keep)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.string()),
                                   pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
