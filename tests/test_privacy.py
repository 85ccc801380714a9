"""The differentially private release. All rows are made up for the tests."""

import statistics

import pytest

from conftest import data_dir
from panelkit.plans.privacy import CANTONS, anonymize_panel_dp_job, dp_outcome_release, farm_weights

SCHEMA = "_fid long, canton string, result string"


def test_a_farm_weighs_one_in_all(spark):
    rows = [(1, "BE", "Fail")] * 50 + [(1, "ZH", "Pass"), (1, None, "Fail"), (2, "BE", "Pass"), (None, "BE", "Fail")]
    out = farm_weights(spark.createDataFrame(rows, SCHEMA), CANTONS).collect()
    assert sum(r.weight for r in out if r._fid == 1) == pytest.approx(1)
    assert all(0 <= r.failing <= r.weight for r in out) and {r._fid for r in out} == {1, 2}


def test_error_is_small_and_noise_is_new_each_time(spark):
    rows = [(i, "BE" if i % 2 else "ZH", "Fail" if i % 4 == 1 else "Pass") for i in range(2000)]
    records = spark.createDataFrame(rows, SCHEMA)
    first, second = ({r.canton: r for r in dp_outcome_release(records, 1.0).collect()} for _ in range(2))
    assert set(first) == {*CANTONS, "other"} and first["BE"].farms != second["BE"].farms
    # Laplace noise of scale 2 exceeds 60 with a probability of e^-30.
    assert abs(first["BE"].farms - 1000) < 60 and abs(first["BE"].failing - 500) < 60


def test_release_is_stable_once_made(spark):
    release = anonymize_panel_dp_job(spark, data_dir("0.01"))
    assert sorted(release.collect()) == sorted(release.collect())
    assert statistics.median(r.farms for r in release.collect()) > 0


def test_budget_must_be_positive(spark):
    with pytest.raises(ValueError):
        dp_outcome_release(spark.createDataFrame([], SCHEMA), 0.0)
