"""Keys, cutoffs and records without a farm id. All rows here are made up for the tests."""

import os

import pytest

from panelkit import config
from panelkit.functions import keys
from panelkit.operators.combine import left_join_default
from panelkit.operators.rows import complete_cases
from panelkit.plans import operator_jobs, panel, stage_jobs
from panelkit.plans.workspace import secret_tag
from test_golden_panel import table


def inspections(spark, rows):
    return spark.createDataFrame(
        rows, "agis_nummer long, kontrolldatum string, type string, v_theme string, "
        "current_percent_fail double, previous_percent_fail double")


def test_key_file_wins_over_sample_key(monkeypatch, tmp_path):
    monkeypatch.setattr(keys, "_sample_secret", None)
    for name in ("PANELKIT_SECRET", "PANELKIT_SECRET_FILE"):
        monkeypatch.delenv(name, raising=False)
    before = dict(os.environ)
    keys.allow_sample_secret("public sample key")
    assert dict(os.environ) == before and keys.resolve_secret() == "public sample key"
    (tmp_path / "key").write_text("real key\nsecond line\n")
    monkeypatch.setenv("PANELKIT_SECRET_FILE", str(tmp_path / "key"))
    assert keys.resolve_secret() == "real key"
    monkeypatch.setenv("PANELKIT_SECRET", "")
    with pytest.raises(ValueError):
        keys.resolve_secret()


def test_long_keys_make_folder_tags():
    assert len(secret_tag("k" * 128)) == 16 and secret_tag("k" * 128) != secret_tag("k" * 129)


def test_records_without_farm_id_bypass_the_joins(spark):
    rows = [(1, "2020-01-01", "a", "t", 0.0, None), (None, "2020-01-02", "b", "t", 1.0, None), (2, "2020-01-03", "c", "t", 0.5, 0.0)]
    milk = spark.createDataFrame([(1, 2020, "1'000", 0), (1, 2020, "7", 1)], "bbs_id long, jahr int, milch_kg string, _ordinal long")
    frame = panel.inspections_frame(inspections(spark, rows), 2019)
    out = panel.enrich_known_farms(frame, lambda known: panel.attach_milk(known, milk))
    assert sorted((r.type, r.milk) for r in out.collect()) == [("a", 1000.0), ("b", 0.0), ("c", 0.0)]


def test_register_rows_without_cantonal_id_bypass_the_nutrients(spark):
    """The nutrient row named NA would meet them if their missing id were joined as text."""
    register = table(spark, "farm_structure", [
        dict(bbs_id=i, jahr=2020, kt_id_b=kt, ha_ln="5") for i, kt in enumerate(["BE1", None, " ", "NA", "BE2", None])])
    flows = table(spark, "nutrient_flows", [
        dict(kt_id_b=kt, jahr=2020, hofduenger_bilan_kg_nges=n) for kt, n in [("BE1", 7.0), ("BE1", 8.0), ("NA", 9.0)]])
    out = panel.structure_with_nutrients(register, flows)
    assert sorted((r._fid, r.LN, r.hofNtot, r.recMg) for r in out.collect()) == [
        (0, 5.0, 7.0, 0.0), (0, 5.0, 8.0, 0.0), *[(i, 5.0, 0.0, 0.0) for i in range(1, 6)]]


def test_every_source_scan_has_the_year_cutoff(spark, scratch):
    tables = {}
    for name, columns in config.REQUIRED_COLUMNS.items():
        kinds = {"jahr": "int", "bbs_id": "long", "agis_nummer": "long"}
        schema = ", ".join(f"`{c}` {kinds.get(c, 'double' if 'percent' in c else 'string')}" for c in columns)
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
        tables[name] = spark.read.parquet(f"{scratch}/{name}.parquet")
    kept = panel.sources_since(tables, 2019)
    for name, df in kept.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert ("GreaterThanOrEqual(jahr,2019)" in plan) == (name != "inspections")


def test_written_panel_may_be_empty(spark, scratch):
    inspections(spark, [(1, "2020-01-01", "a", "t", 0.0, None)]).write.parquet(f"{scratch}/inspections.parquet")
    out = stage_jobs.write_panel_job(spark, scratch, secret="k" * 128, min_year=2100, path=f"{scratch}/out")
    assert out.count() == 0 and out.columns == list(panel.INSPECTION_OUTPUT)


def test_codes_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        levels = spark.range(300_000).selectExpr("cast(id as string) AS level")
        codes = operator_jobs.category_codes(levels, ["level"])
        assert codes.selectExpr("min(code)", "max(code)", "count(distinct code)").first()[:] == (1, 300_000, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_required_columns_are_those_that_are_read():
    assert "kanton" not in config.REQUIRED_COLUMNS["nutrient_flows"]
    assert config.REQUIRED_COLUMNS["milk_deliveries"] == ("bbs_id", "jahr", "milch_kg")


def test_defaults_and_complete_cases(spark):
    left = spark.createDataFrame([(1, "x"), (2, None)], "k int, a string")
    right = spark.createDataFrame([(1, 5.0), (3, 7.0)], "k int, v double")
    joined = left_join_default(left, right, ["k"], {"v": 0.0})
    assert sorted((r.k, r.v) for r in joined.collect()) == [(1, 5.0), (2, 0.0)]
    assert [r.k for r in complete_cases(joined).collect()] == [1]
