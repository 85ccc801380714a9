"""The original delimited extracts, under their own headers. All rows are made up for the test."""

import pytest

from conftest import TEST_KEY
from panelkit import config
from panelkit.operators.columns import MissingColumnError
from panelkit.plans import panel, stage_jobs
from panelkit.sources.extracts import fold_header, read_extract
from test_golden_panel import golden_tables

HEADERS = {
    "AGIS Nummer": "agis_nummer", "v_theme": "v_theme", "CurrentPercentFail": "current_percent_fail", "KT_ID_B": "kt_id_b",
    "BBS ID (as number)": "bbs_id", "BBS_ID": "bbs_id", "LegalForm": "legal_form", "ha LN": "ha_ln", "GVE total": "gve_total",
    "Nachweis erfüllt": "nachweis_erfuellt", "Hat Strukturen im Sömmerungsgebiet": "hat_strukturen_im_soemmerungsgebiet",
    "Gründungsjahr": "gruendungsjahr", "Hofdünger Anz. Lieferungen tot": "hofduenger_anz_lieferungen_tot",
    "Recyclingdünger Bilan kg K2O": "recyclingduenger_bilan_kg_k2o", "Kultur++": "kultur", "﻿Jahr": "jahr",
    "Hobbytierhaltung (Liebhabertiere)": "hobbytierhaltung_liebhabertiere", "Übriges Geflügel": "uebriges_gefluegel",
    "Flächen mit Kulturen in ganzjährig geschütztem Anbau": "flaechen_mit_kulturen_in_ganzjaehrig_geschuetztem_anbau",
}


def test_headers_fold_to_the_names_of_the_panel():
    assert {h: fold_header(h) for h in HEADERS} == HEADERS


def test_text_extracts_give_the_same_panel(spark, tmp_path):
    tables, paths = golden_tables(spark), {}
    original = {name: header for header, name in HEADERS.items()}
    for name, table in tables.items():
        sep = {"land_area": ";", "animals_yearround": ";", "animals_summering": "\t"}.get(name, ",")
        columns = [c for c in table.columns if c != "_ordinal"]
        lines = [sep.join(original.get(c, c) for c in columns)]
        lines += [sep.join("" if v is None else str(v) for v in r) for r in table.select(*columns).collect()]
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        paths[name] = str(tmp_path / name)
    got = stage_jobs.panel_from_extracts(spark, paths, TEST_KEY)
    want = panel.assemble_panel(tables, TEST_KEY)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    with pytest.raises(ValueError):
        stage_jobs.panel_from_extracts(spark, {n: paths[n] for n in config.TABLES[1:]}, TEST_KEY)


def test_first_milk_record_follows_the_order_of_lines(spark, tmp_path):
    lines = ["BBS ID (as number),Jahr,Milch kg"] + [f"{i % 500},2020,{i}" for i in range(20_000)]
    (tmp_path / "milk.csv").write_text("\n".join(lines), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        table = read_extract(spark, str(tmp_path / "milk.csv"), "milk_deliveries")
        first = {r._fid: r.milk for r in panel.milk_frame(table).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert first == {i: float(i) for i in range(500)}


def test_missing_and_ambiguous_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("BBS ID (as number),Jahr\n1,2020\n", encoding="utf-8")
    with pytest.raises(MissingColumnError):
        read_extract(spark, str(tmp_path / "a.csv"), "crop_areas")
    (tmp_path / "b.csv").write_text("BBS_ID,BBS ID,Jahr,Kultur++,ha\n1,1,2020,x,1\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_extract(spark, str(tmp_path / "b.csv"), "crop_areas")


def test_saved_panel_reads_back_equal(spark, tmp_path):
    from conftest import data_dir

    saved = stage_jobs.save_panel_job(spark, data_dir("0.001"), TEST_KEY, path=str(tmp_path / "panel"))
    want = stage_jobs.assemble_panel_job(spark, data_dir("0.001"), TEST_KEY)
    assert saved.dtypes == want.dtypes
    assert sorted(map(str, saved.collect())) == sorted(map(str, want.collect()))
