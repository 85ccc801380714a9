"""Splits that keep the shares of many overlapping groups."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import TEST_KEY, data_dir
from panelkit.operators.balance import cell_counts, sample_balanced
from panelkit.plans import split_jobs


@pytest.mark.parametrize("farms, fraction", [(40, 0.8), (3000, 0.8), (30_000, 0.37)])
def test_every_set_keeps_its_share(farms, fraction):
    rng = np.random.default_rng(farms)
    cells = Counter(
        frozenset([("canton", int(rng.integers(26))), ("zone", int(rng.integers(8))), *[("result", r) for r in rng.choice(["P", "F"], 2)]])
        for _ in range(farms))
    counts = cell_counts(list(cells), list(cells.values()), fraction)
    assert sum(counts) == int(fraction * farms + 1e-9) and all(0 <= n <= size for n, size in zip(counts, cells.values()))
    for name in set().union(*cells):
        share = fraction * sum(size for cell, size in cells.items() if name in cell)
        assert abs(sum(n for cell, n in zip(cells, counts) if name in cell) - share) <= 3


def test_draw_depends_on_distinct_rows_only(spark):
    rows = [(i % 700, f"g{i % 13}", i % 3) for i in range(2100)]
    df = spark.createDataFrame(rows, "farm long, a string, b int")
    draws = [
        {r.farm: r.chosen for r in sample_balanced(d, "farm", ["a", "b"], 0.5, seed).collect()}
        for d, seed in [(df, 1), (df.union(df).repartition(7), 1), (df, 2)]]
    assert draws[0] == draws[1] != draws[2] and sum(draws[0].values()) == sum(draws[2].values()) == 350
    assert sample_balanced(df.limit(0), "farm", ["a"], 0.5, 1).count() == 0


def test_stratified_split_mirrors_its_groups(spark):
    rows = split_jobs.stratified_split_job(spark, data_dir("0.01"), TEST_KEY, groups=["canton", "zone", "result", "farmType"]).collect()
    sides, held = {r.farm: r.is_train for r in rows}, defaultdict(set)
    plain = split_jobs.group_split_job(spark, data_dir("0.01"), TEST_KEY, predictors=[*rows[0].asDict()][1:-1])
    assert len(rows) == plain.count() and plain.columns == [*rows[0].asDict()]
    for r in rows:
        assert sides[r.farm] == r.is_train
        for group in ("canton", "zone", "result", "farmType"):
            held[group, r[group]].add(r.farm)
    assert sum(sides.values()) == int(0.8 * len(sides))
    assert all(abs(sum(sides[f] for f in farms) - 0.8 * len(farms)) <= 3 for farms in held.values())
