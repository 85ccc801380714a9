"""Extracting the main text of web pages with a tree-structured graphical model.

Every element and every run of text of a page is a variable: content or not. Its own clues (names, length,
links) pull it one way, and a potential on each parent and child makes neighbours agree. On a tree, messages
passed once upward and once downward give the exact probability of each variable. A run of text is kept if it
is more likely content than not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import exp, log1p

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.page_layouts import AROUND, labelled_pages
from panelkit.llm.page_tree import Node, PageTree, clues


def softplus(x: float) -> float:
    return x + log1p(exp(-x)) if x > 0 else log1p(exp(x))


def sigmoid(x: float) -> float:
    return 1 / (1 + exp(-max(-500.0, min(500.0, x))))


@dataclass
class PageModel:
    """Log-odds of each clue, and potentials of parent and child (by the child's kind) both being content
    and both not."""

    clues: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    both: dict[str, list[float]] = field(default_factory=lambda: {"element": [1.0, 1.0], "text": [1.0, 1.0]})

    def marginals(self, nodes: list[Node], known: list[list[str]]) -> tuple[list[float], list[float], list[float]]:
        """Per node, the log-odds of being content: overall, from below only, and its parent's without it."""
        weigh = self.clues.get
        below = [sum(weigh(clue, 0.0) for clue in own) for own in known]
        up = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            yes, no = self.both["text" if nodes[i].tag == "#text" else "element"]
            up[i] = softplus(below[i] + yes) - no - softplus(below[i] - no)
            below[nodes[i].parent] += up[i]
        total, without = below[:], [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            yes, no = self.both["text" if nodes[i].tag == "#text" else "element"]
            without[i] = rest = total[nodes[i].parent] - up[i]
            total[i] += softplus(rest + yes) - no - softplus(rest - no)
        return total, below, without

    def extract(self, html: str | None) -> str:
        if not html:
            return ""
        nodes = PageTree(html).nodes
        total = self.marginals(nodes, clues(nodes))[0]
        return "\n\n".join(node.text() for node, odds in zip(nodes, total) if node.tag == "#text" and odds > 0)


def is_content(nodes: list[Node]) -> list[bool]:
    """Labels of a page whose article is marked: what the article holds, but for named surroundings in it."""
    around = {name for names in AROUND.values() for name in names.split()}
    outside = {"nav", "aside", "header", "footer", "form", "dialog"}
    labels = [False]
    for node in nodes[1:]:
        inside = labels[node.parent] or node.marked
        labels.append(inside and node.tag not in outside and (node.marked or not around & set(node.names)))
    return labels


def train_page_model(pages: list[str], rounds: int = 4, rate: float = 0.3) -> PageModel:
    """Learn from pages that mark their article with a ``data-content`` attribute, by the gradient of their
    likelihood: what the labels say, less what the messages expect."""
    model, seen = PageModel(), defaultdict(lambda: 1.0)
    read = [(nodes, clues(nodes), is_content(nodes)) for nodes in (PageTree(page).nodes for page in pages)]
    for _ in range(rounds):
        for nodes, known, labels in read:
            total, below, without = model.marginals(nodes, known)
            for i in range(1, len(nodes)):
                error = labels[i] - sigmoid(total[i])
                for clue in known[i]:
                    seen[clue] += error * error
                    model.clues[clue] += rate * error / seen[clue] ** 0.5
                kind = "text" if nodes[i].tag == "#text" else "element"
                yes, no = model.both[kind]
                odds = (without[i] + below[i] + yes, no, without[i], below[i])
                top = max(odds)
                weights = [exp(x - top) for x in odds]
                parent = labels[nodes[i].parent]
                for j, holds in enumerate((labels[i] and parent, not labels[i] and not parent)):
                    error = holds - weights[j] / sum(weights)
                    seen[kind, j] += error * error
                    model.both[kind][j] += rate * error / seen[kind, j] ** 0.5
    model.clues["tag #page"] = -2.0  # given, not learned: most pages hold more than their article
    return model


@lru_cache(maxsize=1)
def default_model(pages: int = 600) -> PageModel:
    """The model that the bundled layouts teach."""
    return train_page_model(labelled_pages(pages))


def extract_pages(pages: DataFrame, model: PageModel | None = None, html: str = "html") -> DataFrame:
    """``pages`` with the main text of the column ``html`` as ``text`` and its code points as ``n_chars``.

    Blocks follow in page order, two line feeds apart, with white space inside turned into single spaces.
    Null and empty pages, and pages without an article, have an empty text. Columns named text or n_chars are
    replaced; all others stay. An empty table gives an empty result.
    """
    model = model or default_model()
    known = PageModel(dict(model.clues), model.both)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(known.extract, na_action=None)

    # Non-deterministic in name only: it keeps the optimizer from repeating the call.
    return pages.withColumn("text", text_of.asNondeterministic()(html)).withColumn("n_chars", F.length("text").cast("long"))
