"""A text quality classifier that can be read: an additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin adds a number to the text's log-odds; so do the cells of
a few pairs of features. Shallow trees learn these tables by boosting. They take the features in turn, so
that none can claim what another explains as well; the pairs then learn what the single features left.
A score is a sum of looked-up numbers, computed for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from panelkit.llm.measures import count_text

FEATURES = (
    "log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "distinct_words", "upper", "digits",
    "marks", "line_length",
)
BINS = 32
CELLS = 8  # a pair's table groups the bins of each side into so many


def text_features(text: str | None) -> tuple[float, ...]:
    """FEATURES of a whole text; a null or empty one has zeros."""
    words, chars, symbols, dup_lines, repeated = count_text(text)
    if not words:
        return (0.0,) * len(FEATURES)
    raw = text.encode("utf-8")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines, total = counts[10] + 1, len(raw)
    marks = counts[33:48].sum() + counts[58:65].sum()
    return (
        np.log(words), chars / words, symbols / words, dup_lines / lines, repeated / words, len(set(raw.split())) / words,
        counts[65:91].sum() / total, counts[48:58].sum() / total, marks / total, np.log(words / lines),
    )


def best_cut(gain: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two so that the loss falls most, and by how much."""
    left_gain, left_weight = gain.cumsum()[:-1], weight.cumsum()[:-1]
    right_gain, right_weight = gain.sum() - left_gain, weight.sum() - left_weight
    value = left_gain**2 / (left_weight + 1) + right_gain**2 / (right_weight + 1) - gain.sum() ** 2 / (weight.sum() + 1)
    cut = int(np.argmax(value))
    return cut + 1, float(value[cut])


def shallow_tree(gain: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step that a tree of ``depth`` cuts gives each bin."""
    if not depth or len(gain) < 2:
        return np.full(len(gain), gain.sum() / (weight.sum() + 1))
    cut, _ = best_cut(gain, weight)
    return np.concatenate([shallow_tree(gain[:cut], weight[:cut], depth - 1), shallow_tree(gain[cut:], weight[cut:], depth - 1)])


def pair_tree(gain: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The step that a cut of one side, then one of the other in each half, gives each cell, and its gain."""
    best = (np.zeros_like(gain), -1.0)
    for turned in (False, True):
        g, w = (gain.T, weight.T) if turned else (gain, weight)
        for cut in range(1, len(g)):
            halves, value = [], 0.0
            for part in (slice(0, cut), slice(cut, None)):
                row_gain, row_weight = g[part].sum(axis=0), w[part].sum(axis=0)
                at, better = best_cut(row_gain, row_weight)
                value += better + row_gain.sum() ** 2 / (row_weight.sum() + 1)
                step = np.concatenate([shallow_tree(row_gain[:at], row_weight[:at], 0), shallow_tree(row_gain[at:], row_weight[at:], 0)])
                halves.append(np.tile(step, (len(g[part]), 1)))
            if value > best[1]:
                table = np.concatenate(halves)
                best = (table.T if turned else table, value)
    return best


@dataclass
class AdditiveModel:
    """Bin edges and learned tables; ``score`` gives the probability of label 1."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, features.T)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        cells = bins * CELLS // BINS
        for (a, b), table in self.pairs.items():
            total += table[cells[:, a], cells[:, b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(features))))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.2) -> AdditiveModel:
    """Boost the tables on labelled rows. Without rows the model says one half for every text."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel([], float(np.log(share / (1 - share))), np.zeros((len(FEATURES), BINS)), {})
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(c, quantiles)) if len(c) else np.zeros(0) for c in features.T]
    if not len(labels):
        return model
    bins = model.bins(features)
    odds = model.log_odds(bins)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(len(FEATURES)):
            gain, weight = (np.bincount(bins[:, j], x, BINS) for x in slopes())
            step = rate * shallow_tree(gain, weight)
            model.tables[j] += step
            odds += step[bins[:, j]]

    cells = bins * CELLS // BINS
    grid = lambda a, b: [np.bincount(cells[:, a] * CELLS + cells[:, b], x, CELLS**2).reshape(CELLS, CELLS) for x in slopes()]
    ranked = sorted(combinations(range(len(FEATURES)), 2), key=lambda pair: -pair_tree(*grid(*pair))[1])
    model.pairs = {pair: np.zeros((CELLS, CELLS)) for pair in ranked[:pairs]}
    for _ in range(rounds // 5):
        for (a, b), table in model.pairs.items():
            step = rate * pair_tree(*grid(a, b))[0]
            table += step
            odds += step[cells[:, a], cells[:, b]]
    return model


@F.pandas_udf(ArrayType(DoubleType()))
def features_of(texts: pd.Series) -> pd.Series:
    return pd.Series([list(map(float, text_features(text))) for text in texts])


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> AdditiveModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) marks.

    At most ``most_rows`` labelled documents are used, chosen by a hash of their ids. Labels that are null,
    or without a document, are passed over.
    """
    chosen = labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(features_of("text").alias("x"), "label").toPandas()
    features = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The probability that a text is of good quality; null and empty texts are scored like any other."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(features))

    return score.asNondeterministic()(text)  # in name only: keeps the optimizer from repeating the call
