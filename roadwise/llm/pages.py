"""The main text of web pages, by a tree-structured graphical model of their elements.

Every element is either content or not. Its tag, class names, text and links speak for one
or the other, and so does the state of its parent. Messages passed up and down the tree
give each element's probability. The weights maximise the likelihood of labelled pages:
layouts made up here around text of the corpus, in which each element's state is known.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from html import escape, unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The inside of a tag. A quote opens a value only after an equals sign; elsewhere it is a plain character.
_INSIDE = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+|[^>=]++)*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|svg)\b{_INSIDE}>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>{_INSIDE})(?:>|\Z)
    |<[!?][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
TRUTH = re.compile(r'data-content="([01])"')
#: Elements that never hold anything.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text. All others part blocks, as a line break does.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the given tags when they begin.
ENDS = {tag: frozenset([tag]) for tag in ("li", "option", "tr")} | {tag: frozenset(["td", "th"]) for tag in ("td", "th")} | {tag: frozenset(["dt", "dd"]) for tag in ("dt", "dd")}
#: Elements beyond which an open one isn't ended.
FENCES = frozenset("ul ol dl table select article section div body".split())


@dataclass
class Page:
    """The elements of a page, parents first, and its pieces of text in page order."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: [""])
    names: list[str] = field(default_factory=lambda: [""])
    truth: list[int] = field(default_factory=lambda: [0])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Read a page as browsers do with missing and stray end tags."""
    page, open_, at = Page(), [0], 0
    depths: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands in ``open_``

    def close(depth: int) -> None:
        for node in open_[depth:]:
            depths[page.tags[node]].pop()
        del open_[depth:]

    def innermost(tags: frozenset[str]) -> int:
        return max((depths[t][-1] for t in tags if depths.get(t)), default=0)

    for m in TOKEN.finditer(html):
        if m.start() > at:
            page.pieces.append((open_[-1], unescape(html[at : m.start()])))
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag not in INLINE:
            page.pieces.append((-1, " "))
        if m["end"]:
            if depths.get(tag):
                close(depths[tag][-1])
            continue
        if tag in VOID:
            continue
        ended = innermost(ENDS.get(tag, frozenset()) | (frozenset() if tag in INLINE else {"p"}))
        if ended and ended >= innermost(FENCES):
            close(ended)
        more = m["more"]
        truth = TRUTH.search(more)
        page.parents.append(open_[-1])
        page.tags.append(tag)
        page.names.append(" ".join("".join(x) for x in NAMES.findall(more)).lower() if more else "")
        page.truth.append(int(truth[1]) if truth else page.truth[open_[-1]])
        depths[tag].append(len(open_))
        open_.append(len(page.tags) - 1)
    if at < len(html):
        page.pieces.append((open_[-1], unescape(html[at:])))
    return page


def evidence(page: Page) -> list[list[str]]:
    """What is known of each element: tag, words of its names, text and share of links."""
    count = len(page.tags)
    own, inside, linked = [0] * count, [0] * count, [0] * count
    for node, text in page.pieces:
        if node >= 0:
            own[node] += len(text.strip())
    for i in range(count - 1, 0, -1):
        inside[i] += own[i]
        if page.tags[i] == "a":
            linked[i] = inside[i]
        inside[page.parents[i]] += inside[i]
        linked[page.parents[i]] += linked[i]
    found = []
    for i, tag in enumerate(page.tags):
        links = 3 * linked[i] // (inside[i] + 1)
        size = (own[i] > 0) + (own[i] > 40) + (own[i] > 150)
        words = [f"name {w}" for w in set(re.findall("[a-z]+", page.names[i]))] if page.names[i] else []
        found.append([f"tag {tag}", f"links {links}", f"size {size}", *words])
    return found


@dataclass
class Model:
    """Weights of the evidence for content, and log potentials of parent and child states."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def marginals(self, page: Page, known: list[list[str]]) -> tuple[list[float], list[list[float]]]:
        """Each element's probability to be content, and expected counts of state pairs."""
        parents, weights = page.parents, self.weights
        (p00, p01), (p10, p11) = ([exp(x) for x in row] for row in self.pairs)
        odds = [sum(weights.get(e, 0.0) for e in some) for some in known]
        up = [0.0] * len(odds)
        for i in range(len(odds) - 1, 0, -1):
            e = exp(min(50.0, odds[i]))
            up[i] = log((p10 + p11 * e) / (p00 + p01 * e))
            odds[parents[i]] += up[i]
        counts = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(odds)):
            above = exp(max(-50.0, min(50.0, odds[parents[i]] - up[i])))
            below = exp(max(-50.0, min(50.0, odds[i])))
            joint = [p00, p01 * below, p10 * above, p11 * above * below]
            total = sum(joint)
            for k, x in enumerate(joint):
                counts[k // 2][k % 2] += x / total
            odds[i] += log((p01 + p11 * above) / (p00 + p10 * above))
        return [1 / (1 + exp(-max(-50.0, min(50.0, x)))) for x in odds], counts

    def text(self, html: str | None) -> str:
        """The content of a page with single spaces, empty if it has none."""
        page = parse(html or "")
        content = [x > 0.5 for x in self.marginals(page, evidence(page))[0]]
        return " ".join("".join(text for node, text in page.pieces if node < 0 or content[node]).split())


def train(pages: Sequence[str], rounds: int = 150, rate: float = 0.5) -> Model:
    """The model under which the states that labelled pages give are most likely.

    An element's state is its attribute ``data-content``, else its parent's state.
    """
    model = Model(defaultdict(float), [[0.0, 0.0], [0.0, 0.0]])
    read = [(page, evidence(page)) for page in map(parse, pages)]
    total = sum(len(page.tags) for page, _ in read)
    squares: dict = defaultdict(float)
    for _ in range(rounds):
        slope: dict = defaultdict(float)
        for page, known in read:
            chance, counts = model.marginals(page, known)
            for i, some in enumerate(known):
                for e in some:
                    slope[e] += page.truth[i] - chance[i]
                if i:
                    slope[page.truth[page.parents[i]], page.truth[i]] += 1
            for a in (0, 1):
                for b in (0, 1):
                    slope[a, b] -= counts[a][b]
        for key, value in slope.items():  # each weight has a step of its own
            old = model.pairs[key[0]][key[1]] if isinstance(key, tuple) else model.weights[key]
            value = value / total - 1e-5 * old
            squares[key] += value * value
            new = old + rate * value / (squares[key] ** 0.5 + 1e-9)
            if isinstance(key, tuple):
                model.pairs[key[0]][key[1]] = new
            else:
                model.weights[key] = new
    model.weights = dict(model.weights)
    return model


#: Ways to mark up the article, and blocks around and inside it that aren't part of it.
ARTICLES = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body entry"', 'section class="article text"', 'div role="main"')
AROUND = (
    "header", "footer", "nav", "aside", 'div class="ad"', 'div class="advert banner"', 'div class="sidebar widget"', 'div id="header"', 'div class="footer"', 'div class="menu"', 'ul class="nav breadcrumb"',
    'div class="cookie notice"', 'div class="comments"', 'section id="comments"', 'div class="comment"', "form", 'div class="related share"', 'div class="newsletter promo"',
)


def made_up_page(r: random.Random, sentences: Sequence[str]) -> str:
    """A labelled page: an article of the given sentences among blocks that don't belong to it."""
    some = lambda most: escape(" ".join(r.choice(sentences) for _ in range(r.randint(1, most))))

    def other() -> str:
        kind = r.choice(AROUND)
        links = "".join(f"<li><a href='/{i}'>{some(1)[:20]}</a></li>" for i in range(r.randint(2, 8)))
        inner = r.choice([some(2), f"<p>{some(3)}</p>", f"<ul>{links}</ul>", f"<h3>{some(1)}</h3><p>{some(2)} <a href='#'>{some(1)}</a></p>"])
        return f'<{kind} data-content="0">{inner}</{kind.split()[0]}>'

    def block() -> str:
        return r.choice([
            f"<p>{some(6)}</p>", f"<p>{some(6)}</p>", f"<p><b>{some(1)}</b> {some(4)}<br><p>{some(2)}</p>", f"<h2>{some(1)}</h2>", f"<h3>{some(1)}</h3>", f"<p>{some(2)} <a href='/x'>{some(1)}</a> {some(1)}</p>",
            f"<ul><li>{some(2)}</li><li>{some(1)}</li></ul>", f"<blockquote>{some(3)}</blockquote>", f"<div><p>{some(4)}</p></div>", f"<table><tr><td>{some(1)}</td><td>{some(1)}</td></tr></table>", f"<pre>{some(2)}</pre>",
        ])

    kind = r.choice(ARTICLES)
    body = "".join(block() + (other() if r.random() < 0.15 else "") for _ in range(r.choice([1, 1, 2, 3, 5, 8])))
    title = f"<h1>{some(1)}</h1>" if r.random() < 0.7 else ""
    article = f'<{kind} data-content="1">{title}{body}</{kind.split()[0]}>'
    around = ["".join(other() for _ in range(r.randint(0, 3))) for _ in range(2)]
    middle = r.choice([article, f'<div class="wrapper container">{article}</div>'])
    return f"<html><head><title>{some(1)}</title></head><body>{around[0]}{middle}{around[1]}</body></html>"


def train_on_layouts(texts: Sequence[str], pages: int = 250, seed: int = 1) -> Model:
    """A model trained on made-up layouts around sentences of the given texts."""
    sentences = [s.strip() for text in texts for s in re.split(r"(?<=[.!?])\s", text) if s.strip()] or ["Text."]
    r = random.Random(seed)
    return train([made_up_page(r, sentences) for _ in range(pages)])


def main_text(html: Column, model: Model) -> Column:
    """The content of each page; empty for null and for pages without any."""

    @F.arrow_udf("string")
    def content(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(page) for page in pages.to_pylist()], pa.string())

    return content(html)
