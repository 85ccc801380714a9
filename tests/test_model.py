"""The farm-grouped split of the real panel and the failure model trained on it."""

import math

from pyspark.sql import functions as F

from conftest import TEST_KEY, data_dir
from panelkit.plans import split_jobs


def auc(pairs):
    """Area under the ROC curve by the rank-sum formula, ties counted half."""
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_group_split_on_panel(spark):
    s = split_jobs.panel_split(spark, data_dir("0.01"), TEST_KEY, seed=5)
    farms = s.original.groupBy("farm").agg(F.countDistinct("is_train").alias("sides"))
    assert farms.where("sides > 1").count() == 0
    n = farms.count()
    assert s.train.select("farm").distinct().count() == math.floor(0.8 * n)
    assert s.original.dropna().count() == s.original.count()


def test_failure_model_beats_chance_on_held_out_farms(spark, tmp_path):
    scored = split_jobs.predict_inspection_failure_job(
        spark, data_dir("0.01"), TEST_KEY, model_path=str(tmp_path / "model")).collect()
    assert scored and all(0.0 <= r.p_fail <= 1.0 for r in scored)
    assert auc([(r.p_fail, r.result == "Fail") for r in scored]) >= 0.57
    assert (tmp_path / "model" / "metadata").exists()
    train = split_jobs.panel_split(spark, data_dir("0.01"), TEST_KEY).train.select("farm").distinct().collect()
    assert not {r.farm for r in train} & {r.farm for r in scored}


def test_split_summary_agrees_with_group_split(spark):
    summary = {r.theme: r for r in split_jobs.split_summary_job(spark, data_dir("0.01"), TEST_KEY, seed=5).collect()}
    one = split_jobs.panel_split(spark, data_dir("0.01"), TEST_KEY, theme="Tierschutz", seed=5)
    row = summary["Tierschutz"]
    assert row.rows == one.original.count() and row.train_rows == one.train.count()
    assert row.farms == one.original.select("farm").distinct().count()
    for r in summary.values():
        assert r.train_farms == math.floor(0.8 * r.farms) and r.train_rows + r.test_rows == r.rows
