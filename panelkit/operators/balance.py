"""Drawing groups so that many overlapping sets keep their share at once.

Groups that belong to the same sets are alike, so only the number to draw from each such cell matters. Each cell
gets the whole part of its share. What is left over, less than one group per cell, is shifted between cells along
directions that change the share of no set, until few cells have a rest; these are rounded with the least
deviation. The error of a set therefore does not grow with its size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.sampling import sample_groups


def settle_rests(sets: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Shift the ``rest`` of cells (columns of ``sets``) until no more of them lie between 0 and 1 than there are
    sets, with the sum of every set as before."""
    rest = rest.copy()
    while True:
        rest[np.abs(rest - np.round(rest)) < 1e-9] = np.round(rest[np.abs(rest - np.round(rest)) < 1e-9])
        between = np.flatnonzero((rest > 0) & (rest < 1))[: len(sets) + 1]
        if len(between) <= len(sets):
            return rest
        free = np.linalg.svd(sets[:, between])[2][-1]  # changes no sum
        free[np.abs(free) < 1e-12] = 0
        room = np.where(free > 0, 1 - rest[between], rest[between])[free != 0] / np.abs(free[free != 0])
        rest[between] += room.min() * free


def cell_counts(cells: Sequence[set], sizes: Sequence[int], fraction: float) -> list[int]:
    """How many groups to draw from each cell, given the sets it belongs to and its size; floor(``fraction`` times
    all groups) in total."""
    names = sorted(set().union(*cells))
    member = np.array([[name in cell for cell in cells] for name in names], float).reshape(len(names), len(cells))
    share = fraction * np.array(sizes, float)
    whole = np.floor(share + 1e-9)
    rest = settle_rests(np.vstack([member, np.ones(len(cells))]), np.clip(share - whole, 0, 1))
    up = rest == 1
    between = np.flatnonzero((rest > 0) & (rest < 1))
    extra = int(np.floor(share.sum() + 1e-9) - whole.sum() - up.sum())
    up[between[np.argsort(-rest[between], kind="stable")][: max(extra, 0)]] = True
    off = member @ (whole + up - share)
    while True:  # swap two cells as long as that brings the sets closer to their shares
        ones, zeros = between[up[between]], between[~up[between]]
        if not len(ones) or not len(zeros):
            return (whole + up).astype(int).tolist()
        moved = off[:, None, None] - member[:, ones, None] + member[:, None, zeros]
        cost = (moved**4).sum(axis=0)
        one, zero = np.unravel_index(np.argmin(cost), cost.shape)
        if cost[one, zero] >= (off**4).sum() - 1e-9:
            return (whole + up).astype(int).tolist()
        off = moved[:, one, zero]
        up[ones[one]], up[zeros[zero]] = False, True


def sample_balanced(df: DataFrame, key: str, columns: Sequence[str], fraction: float, seed: int, flag: str = "chosen") -> DataFrame:
    """One row per distinct ``key`` with ``flag`` true for exactly floor(``fraction`` times keys) of them.

    For each value of each of ``columns``, the keys that have it in any row are drawn in about the same share. The
    draw depends on the seed and the distinct rows only. Combinations of values reach the driver, but no keys.
    """
    values = F.struct(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns])
    cells = df.groupBy(key).agg(F.to_json(values).alias("cell"))
    sizes = sorted(tuple(r) for r in cells.groupBy("cell").count().collect())
    sets = [{(name, value) for name, held in json.loads(cell).items() for value in held} for cell, _ in sizes]
    counts = cell_counts(sets, [n for _, n in sizes], fraction) if sizes else []
    take = df.sparkSession.createDataFrame([(cell, n) for (cell, _), n in zip(sizes, counts)], "cell string, take long")
    return sample_groups(cells.join(take, "cell"), key, fraction, seed, by=["cell", "take"], flag=flag, take="take").select(key, flag)
