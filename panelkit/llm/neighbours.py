"""Approximate nearest neighbours by cosine, through projections to a few dimensions.

Gaussian projections are stable: the squared distance of two projected points, over their squared true
distance, follows a chi-square law with as many degrees of freedom as there are dimensions. So once some
neighbours of a query are known, a vector whose projection lies far enough away is unlikely to be closer.

Two kd-trees of projections use this test. An outer one, fitted on a sample, cuts the space into cells that
tasks share out. A query first searches its own cell, then only those that the test can't rule out. Inside a
cell, an inner tree yields vectors by projected distance, and they are verified until the test holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.settle import settle

DIMENSIONS = 8


def chi_square_quantile(confidence: float) -> float:
    """What a chi-square variable of DIMENSIONS (an even number) degrees of freedom exceeds with probability
    1 - ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        terms = np.cumprod([1.0] + [half / i for i in range(1, DIMENSIONS // 2)])
        low, high = (2 * half, high) if 1 - np.exp(-half) * terms.sum() < confidence else (low, 2 * half)
    return high


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def project(units: np.ndarray) -> np.ndarray:
    return units @ np.random.default_rng(11).normal(size=(units.shape[1], DIMENSIONS))


def project_all(vectors: pd.Series) -> np.ndarray:
    """The projected directions of vectors that may differ in length."""
    lengths, points = vectors.map(len).to_numpy(), np.zeros((len(vectors), DIMENSIONS))
    for length in np.unique(lengths):
        same = lengths == length
        points[same] = project(unit_rows(np.stack(vectors[same].to_numpy()).astype(float)))
    return points


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from ``point`` to boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


class Cells:
    """The whole projected space, halved along the widest dimension of ``points`` into about ``count`` cells."""

    def __init__(self, points: np.ndarray, count: int):
        self.inner, boxes = [], []  # inner nodes: dimension, border, and two children; a cell c is the child -1 - c

        def cut(part: np.ndarray, low: np.ndarray, high: np.ndarray) -> int:
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            border = np.median(part[:, axis]) if len(part) else 0.0
            right = part[:, axis] > border
            if len(part) * count <= len(points) or not right.any():
                boxes.append((low, high))
                return -len(boxes)
            node, edge = len(self.inner), np.arange(DIMENSIONS) == axis
            self.inner.append(None)
            children = cut(part[~right], low, np.where(edge, border, high)), cut(part[right], np.where(edge, border, low), high)
            self.inner[node] = (axis, border, *children)
            return node

        self.root = cut(points, np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))
        self.low, self.high = (np.array(side) for side in zip(*boxes))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.full(len(points), self.root)
        while (open_ := np.flatnonzero(node >= 0)).size:
            axis, border, left, right = np.array([self.inner[i] for i in node[open_]]).T
            node[open_] = np.where(points[open_, axis.astype(int)] > border, right, left)
        return -1 - node

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """The cells not farther from ``point`` than the root of ``reach``."""
        return np.flatnonzero(box_distances(point, self.low, self.high) <= reach)


def leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """The leaves of a kd-tree: positions of ``points``, halved along their widest dimension."""
    todo, done = [np.arange(len(points))], []
    while todo:
        part = todo.pop()
        if len(part) <= size:
            done.append(part)
            continue
        axis = np.argmax(np.ptp(points[part], axis=0))
        part = part[np.argpartition(points[part, axis], len(part) // 2)]
        todo += [part[: len(part) // 2], part[len(part) // 2 :]]
    return done


class ProjectedIndex:
    """Vectors under a kd-tree of their projections. Equal vectors are indexed once, with the smallest of
    their ids: more than ``k`` of them, and the query's own, can never be asked for."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, confidence: float, leaf: int = 64):
        self.vectors, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, group.ravel()))
        parts = np.split(ids[order], np.cumsum(np.bincount(group.ravel()))[:-1])
        self.ids = [np.unique(part)[: k + 1] for part in parts]
        self.k, self.limit, self.verified = k, chi_square_quantile(confidence), 0
        self.unit = unit_rows(self.vectors)
        self.points = project(self.unit)
        self.parts = leaves(self.points, leaf)
        self.low = np.array([self.points[p].min(axis=0) for p in self.parts])
        self.high = np.array([self.points[p].max(axis=0) for p in self.parts])

    def search(self, own_id: int, vector: np.ndarray, farthest: float = 4.0) -> list[tuple[float, int]]:
        """The nearest found, as (score, id), nearest first and smaller ids first among equals. ``farthest`` is
        the squared distance of the last neighbour known so far."""
        unit = unit_rows(vector[None])[0]
        point = project(unit[None])[0]
        beyond = box_distances(point, self.low, self.high)
        near, seen, step = np.argsort(beyond), 0, 8
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        while seen < len(near) and beyond[near[seen]] <= self.limit * farthest:
            new = np.concatenate([self.parts[i] for i in near[seen : seen + step]])
            new = new[((self.points[new] - point) ** 2).sum(axis=1) <= self.limit * farthest]
            self.verified += len(new)
            rows, cosines = np.append(rows, new), np.append(cosines, self.unit[new] @ unit)
            seen, step = seen + step, 2 * step
            if len(rows) > self.k + 1:
                last = np.partition(-cosines, self.k)[self.k]
                top = -cosines <= last + 1e-12  # parallel vectors tie but for rounding
                rows, cosines = rows[top], cosines[top]
                farthest = min(farthest, max(2 + 2 * last, 1e-12))
        exact = (self.vectors[rows] * vector).sum(axis=1) / (
            np.sqrt((self.vectors[rows] ** 2).sum(axis=1)) * np.sqrt((vector**2).sum())
        )
        found = [(s, int(i)) for s, row in zip(exact.tolist(), rows) for i in self.ids[row] if i != own_id]
        return sorted(found, key=lambda x: (-x[0], x[1]))[: self.k]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, confidence: float = 0.99,
    part_rows: int = 16_384, most_cells: int = 4096, sample_rows: int = 65_536,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its ``k`` nearest in ``vectors`` but
    itself, by cosine. Both tables have vec_id and embedding; other columns are ignored.

    Each true neighbour is missed with a probability of at most 1 - ``confidence``. The borders of the cells
    come from about ``sample_rows`` vectors; every vector is indexed. A cell of more than ``part_rows``
    vectors is searched in parts.

    Vectors that are null, zero, or hold a null or non-finite component take no part on either side, nor do
    rows without vec_id or of another length than the query. With fewer than ``k`` candidates, all are
    returned; an empty table on either side gives an empty result. Of queries that share a vec_id, the one with
    the smallest vector is asked.
    """

    def usable(df: DataFrame) -> DataFrame:
        odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return df.select("vec_id", "embedding").where(
            F.col("vec_id").isNotNull() & ~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0)
        )

    @F.pandas_udf("array<double>")
    def projection(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(project_all(batch)))

    rows = usable(vectors)
    count = max(1, rows.count())
    sample = rows.sample(min(1.0, sample_rows / count), seed=11).select(projection("embedding").alias("point")).toPandas()
    cells = Cells(np.array(sample["point"].tolist()).reshape(-1, DIMENSIONS), min(most_cells, -(-count // part_rows)))
    limit = chi_square_quantile(confidence)

    @F.pandas_udf("int")
    def own_cell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(cells.of(project_all(batch)))

    @F.pandas_udf("array<int>")
    def other_cells(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for embedding, own, farthest in batches:
            reached = (cells.within(p, limit * far) for p, far in zip(project_all(embedding), farthest))
            yield pd.Series([near[near != cell] for near, cell in zip(reached, own)])

    def search(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(part) and len(asked):
            index = ProjectedIndex(part["vec_id"].to_numpy(), np.stack(part["embedding"].to_numpy()).astype(float), k, confidence)
            for query_id, vector, farthest in zip(asked["query_id"], asked["embedding"], asked["farthest"]):
                out += [(query_id, i, s) for s, i in index.search(query_id, np.asarray(vector, float), farthest)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    same = Window.partitionBy("embedding").orderBy("vec_id")  # of equal vectors, only the first can be neighbours
    indexed = settle(
        rows.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1).drop("copy")
        .withColumns({"cell": own_cell("embedding"), "length": F.size("embedding")})
    )
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias(name))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def visit(asked: DataFrame) -> DataFrame:
        """The nearest that each query finds in the cell of its row."""
        shares = F.broadcast(blocks(indexed, "parts").join(blocks(asked, "asks"), "cell"))  # at most most_cells rows
        deal = lambda column, count: F.pmod(F.xxhash64(column), F.col(count)).cast("int")
        each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        keys = ["cell", "length", "part", "ask"]
        left = indexed.join(shares, "cell").withColumn("part", deal("vec_id", "parts")).withColumn("ask", each("asks")).drop("parts", "asks")
        right = asked.join(shares, "cell").withColumn("ask", deal("query_id", "asks")).withColumn("part", each("parts")).drop("parts", "asks")
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    asked = settle(
        usable(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
        .withColumns({"cell": own_cell("embedding"), "length": F.size("embedding"), "farthest": F.lit(4.0)})
    )
    first = settle(visit(asked))
    known = first.where(F.col("rank") == k).select("query_id", F.greatest(2 - 2 * F.col("score"), F.lit(1e-12)).alias("known"))
    rest = asked.join(known, "query_id", "left").withColumn("farthest", F.coalesce("known", "farthest")).drop("known")
    second = visit(rest.withColumn("cell", F.explode(other_cells("embedding", "cell", "farthest"))))
    return first.union(second).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
