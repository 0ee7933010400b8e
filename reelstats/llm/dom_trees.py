"""Main text of web pages: boosted trees over the nodes of the page's tree.

Every element is described by its tag, the words in its class, id and role,
how much text and how many links lie below it, its depth and its siblings.
Gradient-boosted trees turn that into the odds that the element encloses or
belongs to the article, given that its parent does. Elements are then chosen
from the top of the page down, each only if its parent was. So no paragraph is
kept inside a rejected sidebar, and a wrapper is judged as one that may hold
the article before anything in it is.

Text that stands straight in the body, or in a page without tags, is judged as
a paragraph of its own.

The trees learn from pages that are laid out here by rule (``layouts``), in
which it is known what is article and what isn't.

Character references are decoded, white space within a block becomes one
blank, and blocks are joined by line ends. NULL, empty and textless pages
give an empty text. Unclosed or misplaced tags are accepted. Equal pages give
equal texts.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe)\b(?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^<>])*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][a-z0-9-]*)((?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^<>])*+)>", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Attributes without any of these hide nothing.
MAY_HIDE = re.compile("hidden|display", re.IGNORECASE)
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: A tag on the left ends an open one on the right, unless a list, table or section lies between.
ENDS = {**{t: ("p",) for t in BLOCKS}, "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table article section div aside main blockquote body form nav".split())
TAG_GROUPS = ["article main", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "div section", "ul ol dl", "li dt dd", "a", "nav menu", "header", "footer", "aside", "form button select label fieldset input", "table tr td th tbody thead", "figure figcaption", "title head", "b i em strong span code sup sub u small"]
OUTSIDE = frozenset("ad ads advert advertisement advertising banner sponsor sponsored promo promotion sidebar side rail widget related recommended more menu nav navbar navigation breadcrumb breadcrumbs header masthead footer foot copyright cookie cookies consent notice alert popup modal overlay newsletter subscribe signup login social share sharing toolbar comment comments reply replies discussion disqus respond form search pagination pager tags meta skip complementary contentinfo".split())
INSIDE = frozenset("article content main body post entry story text blog page articlebody maincontent".split())
N_FEATURES = len(TAG_GROUPS) + 14


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    names: list[str]
    hidden: bool = False
    text: int = 0
    linked: int = 0
    nodes: int = 1
    blocks: int = 0
    children: list[int] = field(default_factory=list)


def is_hidden(attributes: str) -> bool:
    """Whether an element's attributes hide it: ``hidden``, ``aria-hidden=true`` or a style without display."""
    if not MAY_HIDE.search(attributes):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    return "hidden" in values or values.get("aria-hidden", "").strip().lower() == "true" or bool(NO_DISPLAY.search(values.get("style", "")))


def parse(page: str) -> tuple[list[Node], list[tuple[int, str | None]]]:
    """The page's elements (0 is the page itself), and in page order (element, text), with None where a block begins or ends."""
    nodes, parts, opened, at = [Node("html", -1, 0, [])], [], [0], 0
    open_tags = Counter()  # tells at once that a tag isn't open, however many others are

    def close_from(place: int) -> None:
        open_tags.subtract(nodes[k].tag for k in opened[place:])
        del opened[place:]

    def add_text(text: str) -> None:
        if text:
            text = html.unescape(text)
            if text.strip() and nodes[opened[-1]].tag in ("html", "body"):
                add_node("p", [], False)
            parts.append((opened[-1], text))

    def add_node(tag: str, names: list[str], hidden: bool) -> None:
        nodes.append(Node(tag, opened[-1], len(opened), names, hidden))
        nodes[opened[-1]].children.append(len(nodes) - 1)
        opened.append(len(nodes) - 1)
        open_tags[tag] += 1

    for m in MARKUP.finditer(page):
        add_text(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            parts.append((opened[-1], None))
        elif tag == "br":
            parts.append((opened[-1], " "))
        if m[2]:
            for k in range(len(opened) - 1, 0, -1) if open_tags[tag] else ():
                if nodes[opened[k]].tag == tag:
                    close_from(k)
                    break
            continue
        ended = ENDS.get(tag, ())
        for k in range(len(opened) - 1, 0, -1) if any(open_tags[name] for name in ended) else ():
            name = nodes[opened[k]].tag
            if name in ended:
                close_from(k)
                break
            if name in SCOPES:
                break
        if tag in VOID or tag in ("html", "body") and len(opened) == 1 and tag == "html":
            continue
        names = [w for found in NAMED.findall(m[4]) for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower())] if m[4] else []
        add_node(tag, names, is_hidden(m[4]))
        if m[0].endswith("/>"):
            close_from(len(opened) - 1)
    add_text(page[at:])
    for node, text in parts:
        nodes[node].text += len(text.strip()) if text else 0
    for k in range(len(nodes) - 1, 0, -1):
        node, above = nodes[k], nodes[nodes[k].parent]
        above.text += node.text
        above.linked += node.text if node.tag == "a" else node.linked
        above.nodes += node.nodes
        above.blocks += node.blocks + (node.tag in ("p", "pre", "blockquote"))
    return nodes, parts


_GROUP = {tag: k for k, tags in enumerate(TAG_GROUPS) for tag in tags.split()}


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row for each element."""
    rows = np.zeros((len(nodes), N_FEATURES), np.float32)
    whole = max(1, nodes[0].text)
    for k, node in enumerate(nodes):
        if node.tag in _GROUP:
            rows[k, _GROUP[node.tag]] = 1
        siblings = nodes[node.parent].children if k else [0]
        alike = len(siblings)
        rows[k, len(TAG_GROUPS) :] = (
            sum(w in OUTSIDE for w in node.names), sum(w in INSIDE for w in node.names), node.hidden, node.depth, np.log1p(node.text), node.text / whole,
            (node.text if node.tag == "a" else node.linked) / max(1, node.text), node.text / node.nodes, len(node.children), node.blocks, alike,
            node.text / max(1, nodes[node.parent].text) if k else 1, nodes[node.parent].blocks if k else 0, node.text / max(1, node.blocks))
    return rows


class BoostedTrees:
    """Trees of fixed depth for the logistic loss. Each level of a tree asks one question of every row, the same for all its nodes."""

    def __init__(self, rows: np.ndarray, wanted: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3):
        cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0.02, 0.98, 15))) for f in range(rows.shape[1])]
        asked = [(f, float(c)) for f, own in enumerate(cuts) for c in own]
        answers = np.stack([rows[:, f] > c for f, c in asked], 1)
        odds, self.trees = np.zeros(len(rows)), []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            slope, bend = wanted - chance, chance * (1 - chance)
            leaf, questions = np.zeros(len(rows), np.int64), []
            for level in range(depth):
                gain = np.zeros(len(asked))
                for one in np.unique(leaf):
                    here = leaf == one
                    yes_slope, yes_bend = slope[here] @ answers[here], bend[here] @ answers[here]
                    no_slope, no_bend = slope[here].sum() - yes_slope, bend[here].sum() - yes_bend
                    gain += yes_slope**2 / (yes_bend + 1) + no_slope**2 / (no_bend + 1)
                best = int(gain.argmax())
                questions.append(asked[best])
                leaf = 2 * leaf + answers[:, best]
            values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
            odds += values[leaf]
            self.trees.append((questions, values))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for questions, values in self.trees:
            leaf = np.zeros(len(rows), np.int64)
            for f, cut in questions:
                leaf = 2 * leaf + (rows[:, f] > cut)
            total += values[leaf]
        return total


def layouts(count: int, seed: int = 0) -> list[str]:
    """Pages made up for training; what belongs to the article carries ``itemprop=wanted``."""
    pick = random.Random(seed)
    words = lambda n: " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(1, 9))) for _ in range(n))
    link = lambda: f'<a href="#">{words(pick.randint(1, 4))}</a>'
    perhaps = lambda: pick.choice(["", "", link()])
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(pick.randint(2, 9))) + "</ul>"
    prose = lambda: "".join(f"<p>{words(pick.randint(3, 60))}</p>" for _ in range(pick.randint(1, 4)))
    named = lambda *names: f' {pick.choice(["class", "id"])}="{pick.choice(names)}"'
    outer = [
        lambda: f"<nav{pick.choice(['', named('menu', 'main-nav')])}>{links()}</nav>", lambda: f"<div{named('menu', 'navbar', 'breadcrumbs', 'nav')}>{links()}</div>",
        lambda: f"<header{pick.choice(['', named('site-header', 'masthead')])}>{perhaps()}<p>{words(pick.randint(1, 20))}</p>{perhaps()}</header>",
        lambda: f"<footer{pick.choice(['', named('footer')])}>{pick.choice([prose, lambda: words(pick.randint(1, 40))])()} {perhaps()}</footer>", lambda: f"<div{named('footer', 'site-footer', 'copyright')}>{pick.choice([prose, lambda: words(pick.randint(1, 40))])()}</div>",
        lambda: f"<aside{pick.choice(['', named('sidebar', 'related')])}>{pick.choice([links, prose])()}</aside>", lambda: f"<div{named('sidebar', 'related-posts', 'widget')}>{pick.choice([links, prose])()}</div>",
    ]
    notes = [
        lambda: f"<div{named('ad', 'ads', 'advert', 'sponsored', 'promo banner')}>{pick.choice([prose, lambda: words(pick.randint(3, 40))])()}</div>",
        lambda: f"<div{named('cookie-notice', 'cookie-consent', 'notice', 'alert', 'newsletter', 'popup')}><p>{words(pick.randint(5, 40))}</p><button>{words(1)}</button></div>",
        lambda: f"<form{pick.choice(['', named('search', 'login')])}><label>{words(2)}</label><input><button>{words(1)}</button></form>",
        lambda: f"<{(t := pick.choice(['section', 'div', 'ol']))}{named('comments', 'comment-list', 'discussion', 'replies')}><h3>{words(2)}</h3>{''.join(f'<div{named('comment', 'reply')}>{prose()}</div>' for _ in range(pick.randint(1, 6)))}</{t}>",
        lambda: f"<div{named('share', 'social', 'tags')}>{words(2)} {perhaps()} {perhaps()}</div>", lambda: f"<aside>{prose()}</aside>", lambda: f"<footer>{prose()}{perhaps()}</footer>",
    ]

    def content() -> str:
        inline = lambda: f"{words(pick.randint(1, 40))} <{(t := pick.choice(['b', 'em', 'a', 'span', 'code']))}>{words(pick.randint(1, 12))}</{t}> {words(pick.randint(0, 40))}"
        kinds = [lambda: f"<p>{words(pick.randint(1, 150))}</p>"] * 6 + [lambda: f"<p>{inline()}</p>"] * 2 + [
            lambda: f"<h2>{words(pick.randint(1, 9))}</h2>", lambda: "<ul>" + "".join(f"<li>{words(pick.randint(1, 25))}</li>" for _ in range(pick.randint(1, 6))) + "</ul>",
            lambda: f"<blockquote><p>{words(20)}</p></blockquote>", lambda: f"<pre>{words(20)}</pre>", lambda: f"<figure><figcaption>{words(8)}</figcaption></figure>",
            lambda: f"<table><tr><td>{words(2)}</td><td>{words(3)}</td></tr></table>", lambda: f"<div>{words(pick.randint(10, 60))}</div>", lambda: f"<section><h3>{words(3)}</h3><p>{words(40)}</p></section>"]
        return "".join(pick.choice(kinds)() for _ in range(pick.randint(1, 12)))

    pages = []
    for _ in range(count):
        tag, name = pick.choice([("article", ""), ("article", named("post")), ("main", ""), ("div", named("content", "article-body", "post-content", "entry-content", "main", "story"))])
        head = pick.choice(["", f"<h1>{words(pick.randint(1, 12))}</h1>", f"<header><h1>{words(6)}</h1></header>"])
        inner = f'<i itemprop="begin"></i>{head}{content()}{"".join(f"<s></s>{pick.choice(notes)()}<s></s>" for _ in range(pick.choice([0, 0, 1, 2])))}{content() if pick.random() < 0.3 else ""}'
        body = f"<{tag}{name}>{inner}</{tag}>"
        for _ in range(pick.choice([0, 0, 1, 2])):
            body = f"<div{pick.choice(['', named('wrapper', 'container', 'page', 'row')])}>{''.join(pick.choice(outer + notes)() for _ in range(pick.choice([0, 1])))}{body}</div>"
        around = lambda: "".join(pick.choice(outer + notes)() for _ in range(pick.randint(0, 4)))
        pages.append(f"<html><head><title>{words(6)}</title></head><body>{around()}{body}{around()}</body></html>")
    for k in range(count // 4):  # plain pages, whose body is the article, and pages with a few words beside it
        apart = lambda: "".join(f"<hr><s></s>{pick.choice(outer + notes)()}<s></s>" for _ in range(pick.choice([0, 0, 1, 2])))
        lines = lambda: "<br>".join(words(pick.randint(1, 150)) for _ in range(pick.randint(1, 8)))
        plain = f'<i itemprop="begin"></i>{apart()}{pick.choice(["", f"<h1>{words(4)}</h1>"])}{pick.choice([lines, lines, content, lambda: lines() + content()])()}{apart()}'
        beside = f"{pick.choice(['', words(pick.randint(1, 12))])}<div{named('content', 'main', 'story')}><i itemprop=\"begin\"></i>{content()}</div>{words(pick.randint(1, 12))}"
        pages.append(beside if k % 4 == 0 else pick.choice([plain, f"<html><head><title>{words(6)}</title></head><body>{plain}</body></html>"]))
    return pages


def _wanted(nodes: list[Node]) -> np.ndarray:
    """Which elements of a made-up page enclose or belong to its article: ``begin`` marks it, ``s`` stands around what doesn't belong."""
    wanted = np.zeros(len(nodes), bool)
    article = next(n.parent for n in nodes if n.names == ["begin"])
    above = article
    while above >= 0:
        wanted[above], above = True, nodes[above].parent
    for k in range(article + 1, len(nodes)):
        siblings = nodes[nodes[k].parent].children
        place = siblings.index(k)
        noted = nodes[k].parent == article and 0 < place < len(siblings) - 1 and nodes[siblings[place - 1]].tag == nodes[siblings[place + 1]].tag == "s"
        wanted[k] = wanted[nodes[k].parent] and not noted and (nodes[k].parent >= article)
    return wanted


@functools.cache
def trained(pages: int = 500) -> BoostedTrees:
    """Trees that have learned from made-up pages.

    As an element is only looked at if its parent is kept, only such elements
    are learned from.
    """
    parsed = [parse(page)[0] for page in layouts(pages)]
    rows, wanted = np.concatenate([node_features(n) for n in parsed]), np.concatenate([_wanted(n) for n in parsed])
    firsts = np.cumsum([0, *map(len, parsed)])
    asked = np.array([wanted[first + node.parent] and node.names != ["begin"] and node.tag != "s" for nodes, first in zip(parsed, firsts) for node in nodes[1:]])
    inner = np.delete(np.arange(len(rows)), firsts[:-1])[asked]
    return BoostedTrees(rows[inner], wanted[inner].astype(float))


def choose(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """Which elements to keep: from the top down, those that are likely given that their parent is kept."""
    kept = np.ones(len(nodes), bool)
    for k in range(1, len(nodes)):
        kept[k] = kept[nodes[k].parent] and odds[k] > 0 and not nodes[k].hidden
    return kept


def main_text(nodes: list[Node], parts: list[tuple[int, str | None]], kept: np.ndarray) -> str:
    """The kept text, one line for each block."""
    blocks, open_block = [], []
    for node, text in [*parts, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(open_block).split()))
            open_block = []
        elif kept[node] and nodes[node].tag not in ("head", "title"):
            open_block.append(text)
    return "\n".join(b for b in blocks if b)


def extract(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page."""
    parsed = [parse(page or "") for page in pages]
    odds = trees.log_odds(np.concatenate([node_features(nodes) for nodes, _ in parsed])) if parsed else np.zeros(0)
    firsts = np.cumsum([0, *(len(nodes) for nodes, _ in parsed)])
    return [main_text(nodes, parts, choose(nodes, odds[a:b])) for (nodes, parts), a, b in zip(parsed, firsts[:-1], firsts[1:])]


def extract_text(page: Column, trees: BoostedTrees | None = None) -> Column:
    """The main text of an HTML page; empty if it has none."""
    trees = trees or trained()

    def body(pages: pa.Array) -> pa.Array:
        return pa.array([text for k in range(0, len(pages), 200) for text in extract(pages.slice(k, 200).to_pylist(), trees)], pa.string())

    body.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "string").asNondeterministic()(page)
