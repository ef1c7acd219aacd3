"""The main text of web pages, by belief propagation over the page's tree.

Every element either holds article text or not. What an element looks like
(tag, class words, length, share of links) speaks for one or the other, and a
potential between parent and child says how likely a child is like its parent.
Both are counted on labelled pages. Sum-product messages, up from the leaves
and down from the root, give each element's probability with regard to the
whole page.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.html import Element, parse
from tidewater.llm.common import per_worker
from tidewater.llm.labelled_pages import PAGES
from tidewater.sources.tables import table_path

# Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript title svg iframe object audio video "
                   "canvas select textarea button datalist".split())
# Elements that run on within a line; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label "
                   "mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
                   .split())
# Elements that set their content apart from what surrounds them, as does a class or an id.
APART = frozenset("address article aside dialog footer form header main menu nav section".split())
# Class words and the like are not independent; each counts for less than its full odds.
TRUST = 0.6
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _page(html: str) -> Element:
    """The page's tree; text outside of any element gets a body around it."""
    root = parse(html)
    if any(isinstance(c, str) and c.strip() for c in root.children):
        body = Element("body", [])
        body.children, root.children = root.children, [body]
    return root


def _walk(root: Element) -> tuple[list[Element], list[int]]:
    """All speaking elements but inline ones, parents first, with each one's parent."""
    nodes, parents, at = [root], [-1], 0
    stack = [(root, 0)]
    while stack:
        element, at = stack.pop()
        for child in element.children:
            if isinstance(child, Element) and child.tag not in SILENT:
                place = at
                if child.tag not in INLINE:
                    place = len(nodes)
                    nodes.append(child)
                    parents.append(at)
                stack.append((child, place))
    return nodes, parents


def _sizes(root: Element) -> dict[int, tuple[int, int]]:
    """Characters of text, and of text in links, under each element."""
    order, sizes = [(root, False)], {}
    for element, linked in order:
        order += [(c, linked or c.tag == "a") for c in element.children
                  if isinstance(c, Element) and c.tag not in SILENT]
    for element, linked in reversed(order):
        own = sum(len(c.strip()) for c in element.children if isinstance(c, str))
        below = [sizes[id(c)] for c in element.children if id(c) in sizes]
        sizes[id(element)] = (own + sum(x[0] for x in below),
                              (own if linked else 0) + sum(x[1] for x in below))
    return sizes


def is_apart(element: Element) -> bool:
    return element.tag in APART or bool(element.id) or bool({*element.classes} - {"+", "-"})


def features(element: Element, size: tuple[int, int]) -> list[str]:
    text, linked = size
    words = {w.lower().removesuffix("s") for name in (*element.classes, element.id)
             for w in _WORDS.findall(name)}
    share = linked / text if text else 0.0
    # Text outside of links; a long list of links does not make an article less of one.
    length = min(4, len(str((text - linked) // 12))) if text > linked else 0
    return [f"tag {element.tag}", f"length {length}", f"{element.tag} length {length}",
            f"links {int(3 * share + 0.5)}", *(f"word {w}" for w in sorted(words))]


class PageModel:
    """Evidence for each feature, and potentials between parent and child.

    An element set apart from its surroundings follows its parent less than
    another, so both kinds have potentials of their own.
    """

    def __init__(self, pages: list[str]):
        seen = [Counter(), Counter()]
        nodes = [0, 0]
        pairs = np.ones((2, 2, 2))
        for page in pages:
            root = _page(page)
            sizes = _sizes(root)
            elements, parents = _walk(root)
            labels: list[int] = []
            for element, parent in zip(elements, parents):
                marks = {"+", "-"} & set(element.classes)
                if parent < 0:
                    # The page as a whole is text if all of its elements are.
                    label = int(all("+" in e.classes for e, at in zip(elements, parents) if at == 0))
                else:
                    label = int("+" in marks) if marks else labels[parent] if parent else 0
                    pairs[int(is_apart(element)), labels[parent], label] += 1
                labels.append(label)
                nodes[label] += 1
                seen[label].update(features(element, sizes[id(element)]))
        self.evidence = {f: TRUST * float(np.log((seen[1][f] + 0.5) / (nodes[1] + 1))
                                          - np.log((seen[0][f] + 0.5) / (nodes[0] + 1)))
                         for f in seen[0] | seen[1]}
        self.pairs = (pairs / pairs.sum(axis=2, keepdims=True)).tolist()

    def probabilities(self, elements: list[Element], parents: list[int],
                      sizes: dict[int, tuple[int, int]]) -> list[float]:
        """How probably each element holds article text."""
        known = self.evidence
        pairs = [self.pairs[is_apart(e)] for e in elements]
        looks = [(at, *features(e, sizes[id(e)])) for e, at in zip(elements, parents)]
        # Neighbours that look alike, such as the entries of a list, are one piece of evidence.
        alike = Counter(looks)
        own = []
        for look in looks:
            odds = sum(known.get(f, 0.0) for f in look[1:])
            yes = 1 / (1 + np.exp(-max(-30.0, min(30.0, odds))))
            own.append([1 - yes, yes])
        sent = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            (stay0, turn1), (turn0, stay1) = pairs[i]
            no, yes = own[i]
            up0, up1 = stay0 * no + turn1 * yes, turn0 * no + stay1 * yes
            share = 1 / alike[looks[i]]
            sent[i] = ((up0 / (up0 + up1)) ** share, (up1 / (up0 + up1)) ** share)
            above = own[parents[i]]
            no, yes = above[0] * sent[i][0], above[1] * sent[i][1]
            above[0], above[1] = no / (no + yes), yes / (no + yes)
        belief = [tuple(own[0])]
        for i in range(1, len(elements)):
            (stay0, turn1), (turn0, stay1) = pairs[i]
            no, yes = belief[parents[i]]
            no, yes = no / max(sent[i][0], 1e-300), yes / max(sent[i][1], 1e-300)
            down0, down1 = no * stay0 + yes * turn0, no * turn1 + yes * stay1
            no, yes = own[i][0] * down0, own[i][1] * down1
            belief.append((no / (no + yes), yes / (no + yes)))
        return [yes for _, yes in belief]

    def extract(self, html: str) -> str:
        """Article text in page order: blocks joined by one space, white space run together."""
        root = _page(html)
        elements, parents = _walk(root)
        sizes = _sizes(root)
        chosen = {id(e): p > 0.5 for e, p in
                  zip(elements, self.probabilities(elements, parents, sizes))}
        out: list[str] = []
        stack: list[tuple[Element | str, bool]] = [(root, False)]
        while stack:
            node, use = stack.pop()
            if isinstance(node, str):
                if use:
                    out.append(node)
                continue
            if node.tag in SILENT:
                continue
            use = chosen.get(id(node), use)
            edge = [(" ", True)] if node.tag not in INLINE else []
            stack += edge + [(c, use) for c in reversed(node.children)] + edge
        return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``, the main text of each page and its code points.

    A null page, and one without article text, gives an empty string. Existing
    columns of these names are replaced.
    """

    def extract(column: pa.Array) -> pa.Array:
        model = per_worker("page_model", lambda: PageModel(PAGES))
        return pa.array([model.extract(h) if h else "" for h in column.to_pylist()], pa.string())

    kept = pages.drop("text", "n_chars")
    return (kept.withColumn("text", F.arrow_udf(extract, "string")(F.col(html)))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return extract_main_text(pages.select("page_id", "url", "html")).drop("html")
