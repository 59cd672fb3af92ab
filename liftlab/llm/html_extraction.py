"""Main text of web pages, by boosted trees over the nodes of the page.

A page is read into a tree of elements. Each element gets features: its tag,
words of its class, id and role, its depth, the density of text and of links
below it, and how it compares with its siblings. Boosted decision trees give
the probability that an element belongs to the main text (or holds it), and a
decoding over the whole tree picks the most probable consistent choice: below
a dropped element nothing is kept.

The trees learn from pages that `training_pages` composes from the usual parts
of web pages with varying tags, names, order and nesting, labelled as composed.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without content, and those whose content is not text of the page.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "option")
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strike strong sub "
             "sup time tt u var wbr img".split())
# Opening one of these ends an open element of the same group.
ENDS_ITSELF = {"li": ("li",), "p": ("p",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
               "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main nav ol p pre section table ul".split())

TAGS = ("nav", "footer", "header", "aside", "form", "article", "main", "section", "div", "p", "ul", "ol", "li", "table",
        "button", "dialog", "figure", "blockquote", "pre", "h1", "h2", "h3", "a", "body")
# Words of class, id and role that a feature stands for.
NAMES = ("nav menu navbar breadcrumb breadcrumbs toolbar navigation tabs pagination pager",
         "footer copyright legal colophon contentinfo bottom",
         "header masthead banner topbar logo branding",
         "sidebar aside related widget recommended trending popular more complementary rail secondary",
         "ad ads advert advertisement sponsor sponsored promo promotion advertising adsbox",
         "cookie consent notice alert gdpr popup modal overlay newsletter subscribe signup dialog warning message toast",
         "comment comments reply replies discussion respond disqus reactions",
         "share social follow tags meta byline author login search form",
         "article content post entry story body main text page articlebody maincontent prose copy")
_NAME_OF = {word: i for i, words in enumerate(NAMES) for word in words.split()}

# Quotes count in a tag only where they begin an attribute's value. Nothing that has matched is tried again.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)
                        ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>|<[!?][^>]*+>""", re.S | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in RAW}


@dataclass
class Node:
    """An element: parent's number, tag, names, and sums over everything below it."""

    parent: int
    tag: str
    depth: int
    names: list[int] = field(default_factory=lambda: [0] * len(NAMES))
    chars: int = 0
    link_chars: int = 0
    elements: int = 1
    paragraphs: int = 0
    stops: int = 0
    children: int = 0
    place: int = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The elements in page order, and the pieces (element, text) in page order; "" is the border of a block."""
    nodes, pieces, stack, at, links = [Node(-1, "root", 0)], [], [0], 0, 0
    is_open: Counter[str] = Counter()
    # No tag begins after the last ">", but a comment may.
    last = max(page.rfind(">"), page.rfind("<!--"))

    def add_text(raw: str) -> None:
        if raw:
            node = nodes[stack[-1]]
            size = len(raw) - raw.count(" ") if not raw.isspace() else 0
            node.chars += size
            node.link_chars += size if links else 0
            node.stops += raw.count(".") + raw.count(",") if size else 0
            pieces.append((stack[-1], raw))

    def close(count: int) -> None:
        nonlocal links
        for _ in range(count):
            node = nodes[stack.pop()]
            is_open[node.tag] -= 1
            links -= node.tag == "a"
            if node.tag not in INLINE:
                pieces.append((stack[-1], ""))

    while at <= last and (m := _TOKEN.search(page, at)):
        add_text(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if is_open[tag]:
                close(next(up for up in range(1, len(stack)) if nodes[stack[-up]].tag == tag))
            continue
        if tag in RAW:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                pieces.append((stack[-1], " " if tag == "br" else ""))
            continue
        # Elements whose end tag may be left out. Inline ones opened within them end too.
        ends = ("p",) if tag in ENDS_PARAGRAPH else ENDS_ITSELF.get(tag, ())
        for up in range(1, len(stack)) if any(is_open[end] for end in ends) else ():
            if nodes[stack[-up]].tag in ends:
                close(up)
                break
            if nodes[stack[-up]].tag not in INLINE:
                break
        node = Node(stack[-1], tag, len(stack))
        for value in _NAMED.findall(m[3]) if m[3] else ():
            for word in _WORD.findall(value[0] or value[1] or value[2]):
                if (name := _NAME_OF.get(word.lower())) is not None:
                    node.names[name] += 1
        parent = nodes[stack[-1]]
        node.place = parent.children
        parent.children += 1
        node.paragraphs = tag == "p"
        if tag not in INLINE:
            pieces.append((stack[-1], ""))
        links += tag == "a"
        is_open[tag] += 1
        stack.append(len(nodes))
        nodes.append(node)
    add_text(page[at:])
    for node in reversed(nodes[1:]):
        up = nodes[node.parent]
        up.chars += node.chars
        up.link_chars += node.link_chars
        up.elements += node.elements
        up.paragraphs += node.paragraphs
        up.stops += node.stops
    return nodes, pieces


def features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per element."""
    whole = max(1, nodes[0].chars)
    rows = np.zeros((len(nodes), len(TAGS) + 2 * len(NAMES) + 12), np.float32)
    inherited = np.zeros((len(nodes), len(NAMES)), np.float32)
    for i, n in enumerate(nodes):
        up = nodes[max(0, n.parent)]
        if n.tag in TAGS:
            rows[i, TAGS.index(n.tag)] = 1
        inherited[i] = np.minimum(inherited[max(0, n.parent)] + n.names, 3)
        rows[i, len(TAGS):len(TAGS) + len(NAMES)] = n.names
        rows[i, len(TAGS) + 2 * len(NAMES):] = (
            n.depth, n.chars, n.chars / n.elements, n.link_chars / max(1, n.chars), n.chars / max(1, up.chars),
            n.chars / whole, n.paragraphs, n.stops / max(1, n.chars), n.children, up.children,
            n.place / max(1, up.children), n.elements)
    rows[:, len(TAGS) + len(NAMES):len(TAGS) + 2 * len(NAMES)] = inherited
    return rows


@dataclass
class Trees:
    """Boosted regression trees of equal depth: per tree the feature and cut of each inner node, and the leaf values."""

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (rows[every, feature[at]] > cut[at])
            total += leaf[at - (2 ** self.depth - 1)]
        return total


def boost(rows: np.ndarray, kept: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.2) -> Trees:
    """Gradient boosting with logistic loss; each inner node takes the best of 16 cuts per feature."""
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, 18)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    inner, bins = 2 ** depth - 1, 18
    model = Trees(depth, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                  np.zeros((trees, inner + 1)), float(np.log(kept.mean() / (1 - kept.mean()))))
    total = np.full(len(rows), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = kept - p, p * (1 - p)
        at = np.zeros(len(rows), np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            best = (1e-6, 0, None)
            for f in range(rows.shape[1]) if len(own) > 20 else ():
                if not len(cuts[f]):
                    continue
                g = np.cumsum(np.bincount(binned[own, f], slope[own], bins))
                h = np.cumsum(np.bincount(binned[own, f], bend[own], bins))
                gain = (g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1))[:len(cuts[f])]
                if gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
            if best[2] is not None:
                model.feature[t, node], model.cut[t, node] = best[1], cuts[best[1]][best[2]]
            at[own] = 2 * node + 1 + (rows[own, model.feature[t, node]] > model.cut[t, node])
        leaf = at - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        model.leaf[t] = rate * g / (h + 1)
        total += model.leaf[t][leaf]
    return model


def decode(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The most probable choice of kept elements in which every kept element's parent is kept.

    With all elements dropped as the baseline, keeping an element gains its
    log-odds and whatever its children gain at best. Elements within a line
    of text share the fate of their parent.
    """
    inline = np.array([n.tag in INLINE for n in nodes])
    gain = np.where(inline, 0.0, log_odds)
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(0.0, gain[i])
    kept = np.ones(len(nodes), dtype=bool)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and (inline[i] or gain[i] > 0)
    return kept


def kept_text(pieces: list[tuple[int, str]], kept: np.ndarray) -> str:
    """The blocks of the kept elements, one per line, with single blanks."""
    blocks, open_ = [], []
    for node, piece in [*pieces, (0, "")]:
        if piece and kept[node]:
            open_.append(piece)
        elif not piece and open_:
            if block := " ".join(html.unescape("".join(open_)).split()):
                blocks.append(block)
            open_ = []
    return "\n".join(blocks)


def training_pages(count: int = 400, seed: int = 3) -> Iterator[tuple[str, list[bool]]]:
    """Composed pages, each with one label per element of `parse` (the root first): does it belong to the main text?"""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    some_words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(800)]

    def prose(low: int, high: int) -> str:
        return " ".join(rng.choices(some_words, k=rng.randint(low, high))).capitalize() + "."

    def element(tag: str, keep: bool, inner: list, names: str = "") -> tuple:
        return tag, keep, inner, names

    def link_list(keep: bool = False) -> tuple:
        return element("ul", keep, [element("li", keep, [element("a", keep, [prose(1, 3)])])
                                    for _ in range(rng.randint(3, 9))])

    def name(kind: int) -> str:
        return rng.choice(NAMES[kind].split()) if rng.random() < 0.85 else ""

    def paragraph(keep: bool = True) -> tuple:
        parts = [prose(3, 60) for _ in range(rng.randint(1, 3))]
        if rng.random() < 0.3:
            parts.insert(1, element(rng.choice(["a", "b", "em", "span"]), keep, [prose(1, 4)]))
        return element("p", keep, parts)

    def side_part() -> tuple:
        kind = rng.choice([3, 4, 4, 5, 7])
        tag = rng.choice(["div", "section", "aside", "form"] if kind != 4 else ["div", "aside", "ins"])
        named = rng.choice(NAMES[kind].split()) if tag in ("div", "section", "ins") else name(kind)
        inner = rng.choice([lambda: [prose(2, 40)], lambda: [paragraph(False)], lambda: [link_list()],
                            lambda: [element("h3", False, [prose(1, 4)]), link_list()]])()
        return element(tag, False, inner, named)

    def comments() -> tuple:
        one = lambda: element(rng.choice(["div", "li", "article"]), False, [paragraph(False)], rng.choice(["comment", "reply", ""]))
        return element(rng.choice(["section", "div", "ol"]), False, [element("h3", False, [prose(1, 3)])]
                       + [one() for _ in range(rng.randint(1, 6))], rng.choice(["comments", "discussion", "replies"]))

    def article() -> tuple:
        inner = [element("h1", True, [prose(2, 12)])] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 20])):
            kind = rng.random()
            inner.append(paragraph() if kind < 0.8 else element("h2", True, [prose(1, 6)]) if kind < 0.87
                         else element("blockquote", True, [paragraph()]) if kind < 0.9
                         else element("ul", True, [element("li", True, [prose(3, 25)]) for _ in range(4)]) if kind < 0.95
                         else side_part())
        if rng.random() < 0.15:
            inner.append(comments())
        tag = rng.choice(["article", "article", "main", "div", "section"])
        return element(tag, True, inner, name(8) if tag in ("article", "main") else rng.choice(NAMES[8].split()))

    def written(part: tuple | str, labels: list[bool]) -> str:
        if isinstance(part, str):
            return part
        tag, keep, inner, names = part
        labels.append(keep)
        named = f' {rng.choice(["class", "class", "id", "role"])}="{names}"' if names else ""
        return f"<{tag}{named}>{''.join(written(x, labels) for x in inner)}</{tag}>"

    for _ in range(count):
        before = [element(rng.choice(["nav", "div", "nav"]), False, [link_list()], rng.choice(NAMES[0].split()))]
        if rng.random() < 0.5:
            before.insert(0, element("header", False, [prose(1, 5), *([link_list()] if rng.random() < 0.4 else [])], name(2)))
        before += [side_part() for _ in range(rng.choice([0, 0, 1, 1, 2]))]
        after = [side_part() for _ in range(rng.choice([0, 0, 1, 2]))]
        after += [comments()] if rng.random() < 0.3 else []
        after.append(element(*rng.choice([("footer", False, [prose(2, 25)], ""), ("footer", False, [link_list(), prose(1, 9)], ""),
                                          ("div", False, [prose(2, 25)], "footer")])))
        body = [*before, article(), *after]
        if rng.random() < 0.3:
            body = [element("div", True, body, rng.choice(["", "page", "wrapper", "container"]))]
        labels = [True]
        yield written(element("html", True, [element("body", True, body)]), labels), labels


def train() -> Trees:
    """Trees fitted on the composed pages."""
    rows, kept = [], []
    for page, labels in training_pages():
        nodes, _ = parse(page)
        rows.append(features(nodes))
        kept += labels
    return boost(np.concatenate(rows), np.array(kept, dtype=float))


def extract(pages: list[str | None], model: Trees) -> list[str]:
    """Main text of each page; a null page, or one without main text, gives an empty text."""
    parsed = [parse(page or "") for page in pages]
    log_odds = model.log_odds(np.concatenate([features(nodes) for nodes, _ in parsed])) if parsed else []
    texts, at = [], 0
    for nodes, pieces in parsed:
        texts.append(kept_text(pieces, decode(nodes, log_odds[at:at + len(nodes)])))
        at += len(nodes)
    return texts


def main_texts(df: DataFrame, model: Trees, id_col: str = "page_id", html_col: str = "html",
               keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The id column, the columns in `keep`, and `main_text`."""
    columns = df.select(id_col, *keep, html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = extract(part.column(part.num_columns - 1).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())],
                                                 names=[id_col, *keep, "main_text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema[:-1])
    return columns.mapInArrow(run, f"{kinds}, main_text string")
