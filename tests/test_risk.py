"""Risk of recognition, drivers of failing and the delivery summary, on small made-up farms."""

from itertools import combinations
from math import exp

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from panelkit import config
from panelkit.plans import reports
from panelkit.plans.reidentification import ATTRIBUTES, combination_risk, reidentification_risk_job, some_farms
from panelkit.plans.risk_drivers import CATEGORIES, MEASURES, driver_effects


def test_combination_risk_counts_farms_by_their_rarest_combination(spark):
    random = np.random.default_rng(3)
    rows = [
        (int(random.integers(60)), 2020 + int(random.integers(2)),
         *[None if (v := int(random.integers(4))) == 0 else str(v) for _ in range(4)], int(random.integers(2)), None)
        for _ in range(150)
    ]
    rows += rows[:20]
    got = combination_risk(spark.createDataFrame(
        rows, "_fid long, _yr int, canton string, zone string, farmType string, legalForm string, "
              "farmerBirthYear int, foundingYear int"), k=3)
    expected = set()
    for year in (2020, 2021):
        mine = {r for r in rows if r[1] == year}
        for size in range(1, 7):
            for subset in combinations(range(6), size):
                sharing = {}
                for r in mine:
                    sharing.setdefault(tuple(r[2 + i] for i in subset), set()).add(r[0])
                unique = {f for farms in sharing.values() if len(farms) == 1 for f in farms}
                below = {f for farms in sharing.values() if len(farms) < 3 for f in farms}
                name = "+".join(ATTRIBUTES[i] for i in subset)
                expected.add((year, name, len({r[0] for r in mine}), len(unique), len(below)))
    result = [tuple(r) for r in got.collect()]
    assert len(result) == 126 and set(result) == expected


def panel_rows(n):
    random = np.random.default_rng(4)
    rows = pd.DataFrame({name: random.choice(["a", "b", "c"], n, p=[0.6, 0.3, 0.1]) for name in CATEGORIES})
    rows[list(MEASURES)] = random.normal(5, 3, (n, 4))
    rows["milk"] = 7.0
    fail = 1 / (1 + np.exp(2 - (rows["theme"] == "b") - 0.3 * rows["LN"] + 0.5 * (rows["organic"] == "a")))
    rows["result"] = np.where(random.random(n) < fail, "Fail", "Pass")
    return rows


def test_driver_effects_minimise_the_penalised_loss(spark):
    rows, penalty = panel_rows(1500), 0.001
    incomplete = rows.head(3).assign(LN=float("nan"))
    got = driver_effects(spark.createDataFrame(pd.concat([rows, incomplete])), penalty).collect()

    drivers = [(c, level) for c in CATEGORIES for level in "abc"] + [(m, "") for m in MEASURES]
    x = np.column_stack([(rows[d] == level) if level else (rows[d] - rows[d].mean()) / (rows[d].std(ddof=0) or 1)
                         for d, level in drivers] + [np.ones(len(rows))]).astype(float)
    y, b, ridge = (rows["result"] == "Fail").to_numpy(float), np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 0
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(y) + np.diag(ridge), x.T @ (p - y) / len(y) + ridge * b)
    assert len(got) == len(drivers)
    found = {(r.driver, r.level): r for r in got}
    for driver, effect in zip(drivers, b):
        assert found[driver].odds_ratio == pytest.approx(exp(effect), rel=2e-4)
    assert found["milk", ""].odds_ratio == 1 and found["LN", ""].records == 1500
    picked = rows[rows["theme"] == "b"]
    assert (found["theme", "b"].records, found["theme", "b"].fails) == (len(picked), (picked["result"] == "Fail").sum())


def test_driver_effects_without_rows_leave_the_measures(spark):
    empty = spark.createDataFrame(panel_rows(2)).where("false")
    assert {tuple(r) for r in driver_effects(empty, 0.001).collect()} == {(m, "", 0, 0, 1.0) for m in MEASURES}


def test_panel_quality_summary_counts_each_row_once(spark, tmp_path):
    def write(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    write("inspections", ", ".join(f"{c} {'long' if c == 'agis_nummer' else 'string'}" for c in config.INSPECTION_COLUMNS).replace(
        "percent_fail string", "percent_fail double"), [
        (1, "2020-05-01", "t", "v", 0.0, 0.0), (1, "2020-06-01", "t", "v", 0.0, 0.0),
        (2, "2018-05-01", "t", "v", 0.0, 0.0), (None, "2020-05-01", "t", "v", 0.0, 0.0), (None, "?", "t", "v", 0.0, 0.0)])
    write("farm_structure", "bbs_id long, jahr int, kt_id_b string",
          [(1, 2020, "A "), (1, 2020, "A"), (3, 2020, "A"), (3, 2020, "B"), (None, 2020, "C")])
    write("nutrient_flows", "kt_id_b string, jahr int",
          [("A", 2020), (" A", 2020), ("a", 2020), ("B", 2020), (None, 2020)])
    write("milk_deliveries", "bbs_id long, jahr int", [(1, 2020), (1, 2020), (1, 2020), (1, None), (2, 2018)])
    for name in ("land_area", "crop_areas", "animals_yearround"):
        write(name, "bbs_id long, jahr int", [(1, 2020), (1, 2020), (None, 2020), (1, 2019)])
    write("animals_summering", "bbs_id long, jahr int", [])
    got = {r[0]: tuple(r)[1:] for r in reports.panel_quality_summary(spark, str(tmp_path)).select(
        "extract", "rows_read", "rows_joined", "rows_bad_key", "rows_bad_date", "rows_unused").collect()}
    assert got == {
        "inspections": (5, 2, 1, 1, 1),
        "farm_structure": (5, 2, 1, 0, 2),
        "nutrient_flows": (5, 2, 2, 0, 1),
        "milk_deliveries": (5, 1, 1, 0, 3),
        "land_area": (4, 2, 1, 0, 1),
        "crop_areas": (4, 2, 1, 0, 1),
        "animals_yearround": (4, 2, 1, 0, 1),
        "animals_summering": (0, 0, 0, 0, 0),
    }


def test_combination_risk_carries_few_farms_of_a_common_combination(spark):
    """Made-up farms: 500 are alike and one differs in its canton."""
    farms = spark.range(501).selectExpr(
        "id AS _fid", "2020 AS _yr", "if(id = 0, 'x', 'y') AS canton", *[f"'a' AS {c}" for c in ATTRIBUTES[1:4]],
        *[f"1970 AS {c}" for c in ATTRIBUTES[4:]])
    assert some_farms(farms, ["_yr", "canton"], 5).count() == 6
    for row in combination_risk(farms, k=5).collect():
        exposed = 1 if "canton" in row.attributes else 0
        assert (row.farms, row.unique_farms, row.farms_below_k) == (501, exposed, exposed)


def test_reidentification_risk_plans_no_broadcast_of_farms(spark):
    """The planner takes the rows for as small as their files, although each farm comes once per subset."""
    plan = reidentification_risk_job(spark, data_dir("0.01"))._jdf.queryExecution().sparkPlan().toString()
    broadcasts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert all("subset" in line for line in broadcasts) and len(broadcasts) <= 1
