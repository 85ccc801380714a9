"""The k-anonymous release and the drift of measures, against plain Python over small extracts."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import TEST_KEY, data_dir
from panelkit.plans import drift, k_anonymity, panel
from panelkit.plans.stage_jobs import load_tables


def coarse(name, value, level):
    last = 3 if name in ("farmerBirthYear", "foundingYear") else 1
    if level == last:
        return "*"
    if value is None or level == 0:
        return None if value is None else str(value)
    size = 10 * level
    return f"{value // size * size}-{value // size * size + size - 1}"


@pytest.mark.parametrize("k, most", [(5, 0.05), (3, 0.5), (2, 0.0), (10_000, 0.9)])
def test_release_takes_the_finest_allowed_scheme(spark, k, most):
    names = k_anonymity.ATTRIBUTES
    tables = load_tables(spark, data_dir("0.001"))
    known = panel.inspections_frame(tables["inspections"], 2019).where("_fid IS NOT NULL")
    rows = known.join(panel.structure_frame(tables["farm_structure"]), ["_fid", "_yr"], "left").collect()
    want = Counter()
    for scheme in product(*[range(4 if "Year" in name else 2) for name in names]):
        combined = [(r.year, *(coarse(n, r[n], level) for n, level in zip(names, scheme))) for r in rows]
        farms = defaultdict(set)
        for r, values in zip(rows, combined):
            farms[values].add(r._fid)
        kept = [(*values, r.theme, r.result, r.previous) for r, values in zip(rows, combined) if len(farms[values]) >= k]
        if len(rows) - len(kept) <= most * len(rows):
            want = Counter(kept)
            break
    got = k_anonymity.k_anonymous_panel_job(spark, data_dir("0.001"), TEST_KEY, k=k, max_suppressed=most)
    assert Counter(tuple(r) for r in got.collect()) == want and bool(want) == (k < 10_000)


def test_shifts_are_close_to_exact_ones(spark):
    frame = panel.panel_frame(load_tables(spark, data_dir("0.01")), 2019)
    doubles = [c for c, kind in frame.dtypes if kind == "double"]
    data = frame.select("year", *doubles).toPandas()
    got = {(r.measure, r.year): r for r in drift.panel_drift_job(spark, data_dir("0.01"), TEST_KEY).collect()}
    assert len(got) == len(doubles) * (data["year"].nunique() - 1)
    for (name, year), r in got.items():
        new, old = (data.loc[data["year"] == y, name].to_numpy(float) for y in (year, year - 1))
        assert r.records == len(new) and r.missing_share == pytest.approx(np.isnan(new).mean())
        new, old = (np.sort(x[~np.isnan(x)]) for x in (new, old))
        at = np.concatenate([new, old])
        exact = np.abs(np.searchsorted(new, at, "right") / len(new) - np.searchsorted(old, at, "right") / len(old)).max()
        assert r["shift"] == pytest.approx(exact, abs=0.01)


def test_a_new_year_is_compared_with_stored_ones(spark, scratch):
    """Made-up values: earlier years are gone when the new delivery comes."""
    rows = spark.range(4000).select((2020 + F.col("id") % 2).cast("int").alias("year"), F.col("id").cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    first = drift.shifts(drift.add_years(rows, f"{scratch}/store")).collect()
    assert {(r.measure, r.year, r.missing_share) for r in first} == {("x", 2021, 0.0), ("y", 2021, 1.0)}
    later = rows.where("year = 2021").select(F.lit(2022).alias("year"), (F.col("x") + 2000).alias("x"), "y")
    found = {(r.measure, r.year): r["shift"] for r in drift.shifts(drift.add_years(later, f"{scratch}/store")).collect()}
    assert found["x", 2022] == pytest.approx(0.5, abs=0.01) and found["y", 2022] is None and len(found) == 4
    assert drift.shifts(drift.add_years(later, f"{scratch}/store")).count() == 4
