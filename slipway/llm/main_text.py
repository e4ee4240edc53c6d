"""The main text of web pages by a tree-structured graphical model.

Every block element of a page and every run of text in it is a node that is foreign to the
article (menus, adverts, comments), holds the article among other things, or belongs to it.
What a node looks like speaks for one of the three, and parent-child potentials say how they
follow each other down the tree. Sum-product messages, first from the leaves up and then from
the root down, give each text its chance of belonging to the article, so that a paragraph of
one word inside an article is kept and a long comment below it is not. All potentials are
counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from slipway.llm.layouts import labelled_pages

ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)"""

#: Comments, elements whose content is no text of the page, tags, and other markup.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|select|noscript|template|iframe|object|svg|math)(?=[\s/>]){ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*){ATTRIBUTES}(?:>|\Z)|<[!?/].*?(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label map mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that end when another of the group starts, unless one of the holders lies between.
ENDED_BY = [("li", "ul ol menu"), ("dt dd", "dl"), ("td th", "tr table"), ("tr", "table"), ("thead tbody tfoot", "table"), ("option", "select")]
ENDED_BY = {tag: (frozenset(tags.split()), frozenset(holders.split())) for tags, holders in ENDED_BY for tag in tags.split()}

OTHER, AROUND, MAIN = range(3)


@dataclass
class Tree:
    """Nodes in page order, parents first. ``texts`` has the white-space-tidied text of leaves, None for elements."""

    parents: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    marks: list[str] = field(default_factory=list)

    def add(self, parent: int, features: list[str], text: str | None = None, linked: int = 0, attributes: str = "") -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        self.words.append(text.count(" ") + 1 if text else 0)
        self.linked.append(linked)
        self.marks.append(attributes)
        return len(self.parents) - 1


def element_features(tag: str, attributes: str) -> list[str]:
    """The tag and the words of its class, id and role, without a final s."""
    names = [WORD.findall("".join(m)) for m in NAMES.findall(attributes)] if attributes else ()
    return [f"<{tag}", *{w.lower().rstrip("s") for found in names for w in found}]


def read_tree(html: str) -> Tree:
    """The block elements and texts of a page, however broken its markup is."""
    tree = Tree()
    open_nodes, open_tags, held = [tree.add(-1, ["<html"])], ["html"], Counter(["html"])
    pieces, linked, in_link, at = [], 0, False, 0

    def end_text() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                share = min(linked / len(text), 1)
                tree.add(open_nodes[-1], ["#end" if text[-1] in ".!?…。！？\"”»:" else "#open", f"#link{share:.0f}{0.1 < share < 0.9}", *["#sign"] * ("©" in text)], text, linked)
            pieces.clear()
            linked = 0

    def close(tags: frozenset[str], holders: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these tags and all in it."""
        if any(held[t] for t in tags):
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i] in tags:
                    held.subtract(open_tags[i:])
                    del open_tags[i:], open_nodes[i:]
                    return
                if open_tags[i] in holders:
                    return

    def add_text(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if in_link else 0

    for found in MARKUP.finditer(html):
        add_text(html[at : found.start()])
        at = found.end()
        _, _, closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.append(" ")
        elif tag not in INLINE:
            end_text()
            if closing:
                close(frozenset([tag]))
            elif tag in ("html", "body", "head"):
                continue
            else:
                close(frozenset(["p"]), frozenset(["td", "th", "button"]))
                if tag in ENDED_BY:
                    close(*ENDED_BY[tag])
                node = tree.add(open_nodes[-1], element_features(tag, attributes), attributes=attributes)
                if tag not in EMPTY:
                    open_nodes.append(node)
                    open_tags.append(tag)
                    held[tag] += 1
    add_text(html[at:])
    end_text()

    characters = [len(t) if t else 0 for t in tree.texts]
    for i in range(len(tree.parents) - 1, 0, -1):
        for sums in (tree.words, tree.linked, characters):
            sums[tree.parents[i]] += sums[i]
    for i, features in enumerate(tree.features):
        if tree.texts[i]:
            features.append(f"#size{min(tree.words[i].bit_length(), 9)}")
        elif 2 * tree.linked[i] > characters[i]:
            features[0] += "@"
        elif tree.words[i] > 99:
            features.append("<long")
    return tree


@dataclass
class MainTextModel:
    """``follows[p][s]``: potential of a child in state s below a parent in state p; ``looks``: that of each feature by state."""

    follows: list[list[float]]
    looks: dict[str, tuple[float, float, float]]

    def chances(self, tree: Tree) -> list[float]:
        """Each node's chance of belonging to the article."""
        n, (to_other, to_around, to_main) = len(tree.parents), self.follows
        below, sent, looks = [None] * n, [None] * n, self.looks
        for i, features in enumerate(tree.features):
            x = y = z = 1.0
            for f in features:
                if f in looks:
                    a, b, c = looks[f]
                    x, y, z = x * a, y * b, z * c
            total = x + y + z
            below[i] = (x / total, y / total, z / total)
        for i in range(n - 1, 0, -1):
            x, y, z = below[i]
            a, b, c = sent[i] = [t[0] * x + t[1] * y + t[2] * z for t in (to_other, to_around, to_main)]
            parent = tree.parents[i]
            x, y, z = below[parent]
            x, y, z = x * a, y * b, z * c
            total = x + y + z
            below[parent] = (x / total, y / total, z / total)
        # The root holds the article among other things.
        chance = [(0.0, 1.0, 0.0)] * n
        for i in range(1, n):
            x, y, z = (p / m for p, m in zip(chance[tree.parents[i]], sent[i]))
            own = [b * (x * to_other[s] + y * to_around[s] + z * to_main[s]) for s, b in enumerate(below[i])]
            total = sum(own)
            chance[i] = (own[0] / total, own[1] / total, own[2] / total)
        return [c[MAIN] for c in chance]

    def extract(self, html: str | None) -> str:
        """The blocks of the article in page order, parted by empty lines."""
        tree = read_tree(html or "")
        return "\n\n".join(t for t, chance in zip(tree.texts, self.chances(tree)) if t and chance >= 0.5)


def node_states(tree: Tree) -> list[int]:
    """States of the nodes of a labelled page: ``data-main`` marks what holds the article, ``data-other`` foreign parts in it."""
    states = [OTHER] * len(tree.parents)
    for i, (parent, marks) in enumerate(zip(tree.parents, tree.marks)):
        if "data-main" in marks:
            states[i] = MAIN
            while parent >= 0 and states[parent] == OTHER:
                states[parent], parent = AROUND, tree.parents[parent]
        elif parent >= 0 and states[parent] == MAIN and "data-other" not in marks:
            states[i] = MAIN
    return states


def fit_main_text(pages: list[str], rare: int = 5) -> MainTextModel:
    """Count the potentials on labelled pages (see :func:`node_states`). Names seen fewer than ``rare`` times say nothing."""
    follows, seen, looks = [[0.5] * 3 for _ in range(3)], Counter(), {}
    for page in pages:
        tree = read_tree(page)
        states = node_states(tree)
        for i, state in enumerate(states):
            if i:
                follows[states[tree.parents[i]]][state] += 1
            kind = "#" if tree.texts[i] else "<"
            seen[kind, state] += 1
            for f in tree.features[i]:
                looks.setdefault((kind, f), [0, 0, 0])[state] += 1
    potentials = {}
    for (kind, f), counts in looks.items():
        if sum(counts) >= rare:
            # Per node of the state; a text is never the whole around an article.
            potentials[f] = tuple((n + 0.1) / (seen[kind, s] + 50) for s, n in enumerate(counts))
    return MainTextModel([[n / sum(row) for n in row] for row in follows], potentials)


@lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    """The model of the example layouts that come with the library."""
    return fit_main_text(labelled_pages())


def main_texts(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the article's blocks, parted by empty lines) and ``n_chars`` of each row's whole ``html``.

    Character references are decoded and white space inside a block is one space. Null and
    empty pages, and pages without an article, have an empty text. Rows are read one by one,
    so repeated rows and null ids stay as they are, and other columns are not read.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.extract(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
