"""Extract the main text of web pages with a probabilistic model over the element tree.

Every element is a node that is content or not. Its tag, names, links and text speak for one or the
other, and so does its parent's state: a short paragraph in an article is content, one in a comment
list is not. Messages passed up and down the tree (sum-product) give the exact probability of each
node. The potentials are learned from labelled pages by gradient ascent on the same messages.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from .words import slices

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head script style template noscript svg iframe object select textarea button".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that an element of the same kind ends.
CLOSES_ITSELF = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

TAGS = "article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd a nav header footer aside form table tr td blockquote pre figure figcaption body html".split()
#: Parts of class and id names that tell what an element is for.
NAMES = {
    "content": r"article|content|entry|post-?body|story|main|prose",
    "comment": r"comment|discuss|repl(y|ies)|respon",
    "menu": r"nav|menu|breadcrumb|pager|pagination|toc|tabs",
    "edge": r"header|footer|masthead|banner|copyright|legal",
    "side": r"side|aside|widget|related|recommend|trending|popular|tags",
    "advert": r"(^|[-_ ])ads?([-_ ]|$)|advert|sponsor|promo",
    "notice": r"cookie|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|share|social",
}
_NAMES = [re.compile(p, re.IGNORECASE) for p in NAMES.values()]
N_FEATURES = 1 + len(TAGS) + 1 + len(NAMES) + 4


class _Tree(HTMLParser):
    """Elements in page order, with the text blocks that each holds."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.names, self.truth = ["#page"], [0], [""], [None]
        self.open = [0]
        self.hidden = 0
        self.pieces: list[tuple[int, int, str]] = []  # block, node, text
        self.block = 0

    def _close_to(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.hidden -= self.tags[node] in HIDDEN
            self.block += self.tags[node] not in INLINE
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        ends = CLOSES_ITSELF.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name in ends or (name == "p" and tag in ENDS_PARAGRAPH):
                self._close_to(depth)
                break
            if name in ("ul", "ol", "dl", "table", "article", "section", "div", "td"):
                break
        self.block += tag not in INLINE
        if tag in VOID:
            return
        given = dict(attrs)
        self.tags.append(tag)
        self.parent.append(self.open[-1])
        self.names.append(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}")
        self.truth.append(given.get("data-content"))
        self.open.append(len(self.tags) - 1)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "li", "script", "style", "a"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append((self.block, self.open[-1], data))


def read_tree(html: str) -> _Tree:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree


def features(tree: _Tree) -> np.ndarray:
    """What each element says for itself, one row per element."""
    n = len(tree.tags)
    x = np.zeros((n, N_FEATURES))
    x[:, 0] = 1
    own, linked = np.zeros(n), np.zeros(n)
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[tree.parent[i]] or tree.tags[i] == "a"
    for _, node, text in tree.pieces:
        size = len(text.strip())
        own[node] += size
        linked[node] += size * in_link[node]
    every = own.copy()
    for i in range(n - 1, 0, -1):
        every[tree.parent[i]] += every[i]
        linked[tree.parent[i]] += linked[i]
    for i, tag in enumerate(tree.tags):
        x[i, 1 + (TAGS.index(tag) if tag in TAGS else len(TAGS))] = 1
        if tree.names[i] != "  ":
            x[i, 2 + len(TAGS):2 + len(TAGS) + len(NAMES)] = [bool(p.search(tree.names[i])) for p in _NAMES]
    x[:, -4] = linked / np.maximum(every, 1)
    x[:, -3] = own > 0
    x[:, -2] = np.log1p(own) / 8
    x[:, -1] = in_link
    return x


def by_depth(parent: np.ndarray) -> list[np.ndarray]:
    """The nodes of each depth. Parents come before their children; roots are their own."""
    depth = [0] * len(parent)
    for i, p in enumerate(parent.tolist()):
        if p != i:
            depth[i] = depth[p] + 1
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(np.array(depth)[order])) + 1)


@dataclass
class TreeModel:
    """``node`` weighs features for state 1 (content); ``edge[a, b]`` is the potential of a parent in
    state a with a child in state b."""

    node: np.ndarray
    edge: np.ndarray

    def marginals(self, x: np.ndarray, parent: np.ndarray, levels: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content per node, and of each pair of states per link to the parent."""
        levels = levels or by_depth(parent)
        own = np.column_stack((np.zeros(len(x)), x @ self.node))
        up, below = np.zeros((len(x), 2)), own.copy()
        for level in levels[:0:-1]:
            # To the parent: the child's state summed out.
            up[level] = np.logaddexp(self.edge[:, 0] + below[level, :1], self.edge[:, 1] + below[level, 1:])
            np.add.at(below, parent[level], up[level])
        belief, pairs = below.copy(), np.zeros((len(x), 2, 2))
        for level in levels[1:]:
            rest = belief[parent[level]] - up[level]
            joint = rest[:, :, None] + self.edge + below[level][:, None, :]
            joint -= joint.max(axis=(1, 2), keepdims=True)
            pairs[level] = np.exp(joint) / np.exp(joint).sum(axis=(1, 2), keepdims=True)
            belief[level] = np.logaddexp(rest[:, :1] + self.edge[0], rest[:, 1:] + self.edge[1]) + below[level]
        belief -= belief.max(axis=1, keepdims=True)
        return np.exp(belief[:, 1]) / np.exp(belief).sum(axis=1), pairs

    @classmethod
    def fit(cls, pages: list[str], steps: int = 1000, rate: float = 0.5, decay: float = 1e-6) -> TreeModel:
        """Learn from pages whose elements say ``data-content="1"`` or ``"0"``; elements inside take
        that label unless they have their own."""
        trees = [read_tree(p) for p in pages]
        sizes = np.cumsum([0] + [len(t.tags) for t in trees])
        x = np.concatenate([features(t) for t in trees])
        parent = np.concatenate([np.array(t.parent) + at for t, at in zip(trees, sizes, strict=False)])
        y = np.zeros(len(x), np.int64)
        for i, truth in enumerate(t for tree in trees for t in tree.truth):
            y[i] = y[parent[i]] if truth is None else int(truth)
        child = np.flatnonzero(parent != np.arange(len(parent)))
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[parent[child]], y[child]), 1)
        model = cls(np.zeros(x.shape[1]), np.zeros((2, 2)))
        speed = [np.full_like(model.node, 1e-8), np.full_like(model.edge, 1e-8)]
        levels = by_depth(parent)
        for _ in range(steps):
            p, pairs = model.marginals(x, parent, levels)
            slopes = [x.T @ (y - p) / len(x) - decay * model.node, (seen - pairs.sum(axis=0)) / len(x) - decay * model.edge]
            for value, slope, total in zip((model.node, model.edge), slopes, speed, strict=True):
                total += slope * slope
                value += rate * slope / np.sqrt(total)
        return model


def labelled_pages(n: int = 160, seed: int = 11) -> list[str]:
    """Made-up pages in many layouts, each part labelled as content or not."""
    rng = random.Random(seed)
    text = lambda a, b: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(a, b))) + "."
    links = lambda tag: "".join(f"<{tag}><a href='/'>{text(1, 3)}</a></{tag}>" for _ in range(rng.randint(2, 9)))
    listed = lambda: f"<ul>{links('li')}</ul>"
    prose = lambda a, b: "".join(rng.choice((
        f"<p>{text(1, 90)}</p>", f"<p>{text(5, 60)}", f"<p><b>{text(3, 60)}<br>", f"<p>{text(3, 20)} <a href='/'>{text(1, 4)}</a> {text(3, 40)}</p>",
        f"<h2>{text(1, 7)}</h2><p>{text(9, 70)}</p>", f"<ul><li>{text(2, 20)}</li><li>{text(2, 20)}</li></ul>", f"<blockquote><p>{text(4, 40)}</p></blockquote>",
        f"<div>{text(9, 60)}</div>", f"<pre>{text(4, 20)}</pre>", f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 9)}</td></tr></table>")) for _ in range(rng.randint(a, b)))
    box = lambda names, inside, tags=("div", "section"): (lambda t: f'<{t} {rng.choice(("class", "id"))}="{rng.choice(names)}" data-content="0">{inside}</{t}>')(rng.choice(tags))
    bare = lambda tag, inside: f'<{tag} data-content="0">{inside}</{tag}>'
    clutter = (
        lambda: bare("nav", listed()), lambda: box(("menu", "navbar", "breadcrumbs"), listed()),
        lambda: bare("header", f"<h1>{text(1, 4)}</h1><p>{text(2, 9)}</p>" + listed()), lambda: box(("site-header", "banner"), f"<p>{text(2, 9)}</p>"),
        lambda: bare("aside", f"<h3>{text(1, 3)}</h3><p>{text(4, 40)}</p>" + listed()), lambda: box(("sidebar", "related", "widget"), f"<p>{text(4, 40)}</p>" + listed()),
        lambda: box(("ad", "ads", "advert", "sponsored", "promo"), text(3, 40)), lambda: box(("ad-slot", "advertisement"), f"<p>{text(3, 40)}</p>"),
        lambda: box(("cookie-notice", "notice", "newsletter", "share", "alert"), f"<p>{text(3, 40)}</p>"),
        lambda: bare("form", f"<p>{text(2, 12)}</p><label>{text(1, 3)}</label><input>"),
    )
    comments = lambda: box(("comments", "comment-list", "discussion", "replies"), "".join(f'<div class="comment"><p>{text(2, 60)}</p></div>' for _ in range(rng.randint(1, 6))))
    footer = lambda: rng.choice((lambda: bare("footer", text(2, 30)), lambda: bare("footer", f"<p>{text(2, 30)}</p>" + listed()), lambda: box(("footer", "copyright"), text(2, 20))))()
    pages = []
    for _ in range(n):
        some = lambda a, b: "".join(rng.choice(clutter)() for _ in range(rng.randint(a, b)))
        inner = [prose(1, 5), rng.choice(("", "", some(1, 1))), prose(0, 4), rng.choice(("", "", "", comments()))]
        opened, closed = rng.choice((("<article data-content='1'>", "</article>"),) * 3 + (("<main data-content='1'>", "</main>"), ("<div class='content' data-content='1'>", "</div>"),
                                    ("<div id='post-body' data-content='1'>", "</div>"), ("<main data-content='1'><article>", "</article></main>")))
        body = some(1, 3) + opened + rng.choice(("", f"<h1>{text(2, 12)}</h1>")) + "".join(inner) + closed + rng.choice(("", comments())) + some(0, 2) + footer()
        pages.append(f"<html><body>{body}</body></html>")
    return pages


def main_text(tree: _Tree, content: np.ndarray) -> str:
    """Text of the content elements: white space within a block is one space, and so is what parts
    the blocks."""
    blocks: dict[int, list[str]] = {}
    for block, node, text in tree.pieces:
        if content[node]:
            blocks.setdefault(block, []).append(text)
    return " ".join(t for t in (" ".join("".join(b).split()) for b in blocks.values()) if t)


@cache
def usual_model() -> TreeModel:
    """The model of :func:`labelled_pages`, fitted once per process."""
    return TreeModel.fit(labelled_pages())


def extract_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Null and empty pages have an empty text, as have pages without an article. Markup that breaks off
    is read as far as it goes. Repeated rows give equal rows; other columns are not read."""
    model = model or usual_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            trees = [read_tree(h or "") for h in part.column("html").to_pylist()]
            sizes = np.cumsum([0] + [len(t.tags) for t in trees])
            parent = np.concatenate([np.array(t.parent) + at for t, at in zip(trees, sizes, strict=False)])
            content = model.marginals(np.concatenate([features(t) for t in trees]), parent)[0] > 0.5
            texts = [main_text(t, content[a:b]) for t, a, b in zip(trees, sizes, sizes[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of ``root``."""
    return extract_text(spark.read.parquet(table_path(root, "pages")))
