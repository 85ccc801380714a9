"""Estimates for missing measures, farms under new numbers and the inspection ranking, with planted cases."""

import numpy as np
from pyspark.sql import functions as F

from conftest import TEST_KEY, data_dir
from panelkit.plans import imputation, inspection_planning, panel, renumbering
from panelkit.sources.tables import read_table
from test_golden_panel import h, table


def test_held_out_measures_lie_within_their_intervals(spark, scratch):
    register = read_table(spark, data_dir("0.1"), "farm_structure")
    gap = (F.col("bbs_id") * 7 + F.col("jahr")) % 11 == 0
    hidden = register.withColumns({c: F.when(~gap, F.col(c)) for c in ("ha_ln", "sak", "gve_total")})
    found = imputation.fill_missing_measures(hidden, f"{scratch}/filled")
    truth = imputation.farm_years(panel.structure_frame(register)).toDF("farm_id", "year", "measure", "value", "peers")
    rows = found.join(truth.where("value > 0"), ["farm_id", "year", "measure"]).toPandas()
    for measure, most in (("LN", 0.08), ("SAK", 0.35), ("GVE", 0.35)):
        r = rows[rows["measure"] == measure]
        assert len(r) > 500 and (abs(r["estimate"] - r["value"]) / r["value"]).median() < most
        assert 0.85 < ((r["low"] <= r["value"]) & (r["value"] <= r["high"])).mean() < 0.95


def test_filled_register_keeps_shown_values(spark, scratch):
    rows = [dict(bbs_id=1, jahr=y, ha_ln=v, sak="0", gve_total="3") for y, v in [(2019, "10"), (2020, None), (2021, "10"), (2021, None)]]
    rows += [dict(bbs_id=1, jahr=2022, ha_ln="0"), dict(bbs_id=2, jahr=2020)]
    found = {(r.farm_id, r.year, r.measure): r for r in imputation.fill_missing_measures(table(spark, "farm_structure", rows), scratch + "/f").collect()}
    assert set(found) == {(1, 2020, "LN"), (1, 2022, "SAK"), (1, 2022, "GVE"), (2, 2020, "LN"), (2, 2020, "SAK"), (2, 2020, "GVE")}
    assert all(0 <= r.low <= r.estimate <= r.high for r in found.values()) and found[1, 2022, "SAK"].estimate == 0
    assert abs(found[1, 2020, "LN"].estimate - 10) < 1e-9 and abs(found[2, 2020, "LN"].estimate - 10) < 1e-9
    filled = sorted((r.farm_id, r.year, round(r.LN, 6), r.estimated) for r in spark.read.parquet(scratch + "/f").collect())
    assert filled == [(1, 2019, 10, []), (1, 2020, 10, ["LN"]), (1, 2021, 10, []), (1, 2021, 10, []), (1, 2022, 0, ["GVE", "SAK"]), (2, 2020, 10, ["GVE", "LN", "SAK"])]


def test_planted_renumberings_are_found(spark):
    register = read_table(spark, data_dir("0.1"), "farm_structure")
    moved = (F.col("jahr") >= 2020) & (F.col("bbs_id") % 9 == 4)
    number = lambda old: F.xxhash64(F.lit("x"), old)  # any numbers do
    links = renumbering.link_renumbered_farms(register.withColumn("bbs_id", F.when(moved, number(-F.col("bbs_id"))).otherwise(number(F.col("bbs_id")))))
    spans = register.where("bbs_id % 9 = 4").groupBy("bbs_id").agg(F.min("jahr").alias("a"), F.max("jahr").alias("b")).where("a < 2020 AND b >= 2020")
    true = {(r[0], r[1]) for r in spans.select(number(F.col("bbs_id")), number(-F.col("bbs_id"))).collect()}
    found = [(r.old_id, r.new_id) for r in links.collect()]
    assert len({a for a, _ in found}) == len({b for _, b in found}) == len(found)
    assert len(true) > 500 and len(true & set(found)) > 0.9 * max(len(true), len(found))
    assert renumbering.link_renumbered_farms(register.where("jahr = 2020")).count() == 0


def test_ranking_foretells_failures(spark, scratch):
    folder = data_dir("0.1")
    rows = inspection_planning.rank_farms_for_inspection_job(spark, folder, TEST_KEY, model_path=f"{scratch}/model").toPandas().sort_values("rank")
    farms = read_table(spark, folder, "farm_structure").where("jahr = 2024").select("bbs_id").distinct().count()
    assert rows["rank"].tolist() == list(range(1, farms + 1)) and rows["farm"].is_unique
    assert sorted(zip(-rows["p_fail"], rows["farm"])) == list(zip(-rows["p_fail"], rows["farm"]))
    seen = panel.inspections_frame(read_table(spark, folder, "inspections"), 2024).where("_fid IS NOT NULL AND result IS NOT NULL")
    failed = {h(str(r[0])): r[1] for r in seen.groupBy("_fid").agg(F.max(F.col("result") == "Fail")).collect()}
    rows = rows[rows["farm"].isin(failed)]
    y, place = rows["farm"].map(failed).to_numpy(bool), rows["p_fail"].rank().to_numpy()
    assert (place[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum()) > 0.62


def test_later_inspections_change_no_risk(spark, scratch):
    for name in ("inspections", "farm_structure"):
        df = read_table(spark, data_dir("0.001"), name)
        df = df.where("NOT coalesce(kontrolldatum LIKE '%2024%', false)") if name == "inspections" else df
        df.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    a, b = (inspection_planning.rank_farms_for_inspection_job(spark, f, TEST_KEY).orderBy("rank").toPandas() for f in (scratch, data_dir("0.001")))
    assert a["farm"].tolist() == b["farm"].tolist() and np.allclose(a["p_fail"], b["p_fail"])
