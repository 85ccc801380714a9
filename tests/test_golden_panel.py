"""A hand-derived panel: six inspection records across every source, with fan-out, fills and shares.

All ids and values are made up for the test.
"""

import hashlib
import hmac
import math

import pytest
from pyspark.sql import functions as F

from conftest import TEST_KEY, data_dir
from panelkit import config
from panelkit.plans import panel


def table(spark, name, rows):
    schema = spark.read.parquet(f"{data_dir('0.001')}/{name}.parquet").schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def golden_tables(spark):
    insp = [
        dict(agis_nummer=1001, kontrolldatum="2020-03-04", current_percent_fail=0.0, previous_percent_fail=None),
        dict(agis_nummer=1001, kontrolldatum="2020-09-01", current_percent_fail=0.25, previous_percent_fail=0.0),
        dict(agis_nummer=1002, kontrolldatum="2020-05-05", current_percent_fail=1.0, previous_percent_fail=1.5),
        dict(agis_nummer=1003, kontrolldatum="2021-06-06", current_percent_fail=0.0, previous_percent_fail=0.1),
        dict(agis_nummer=1001, kontrolldatum="2018-12-31", current_percent_fail=0.0, previous_percent_fail=0.0),
        dict(agis_nummer=1002, kontrolldatum=None, current_percent_fail=0.0, previous_percent_fail=0.0),
    ]
    for r in insp:
        r.update(type="A", v_theme="Tierschutz")
    milk = table(spark, "milk_deliveries", [
        dict(bbs_id=1001, jahr=2020, milch_kg="120'000"), dict(bbs_id=1001, jahr=2020, milch_kg="5")])
    milk = milk.withColumn("_ordinal", F.struct(F.lit("f").alias("f"), F.monotonically_increasing_id().alias("r")))
    return {
        "inspections": table(spark, "inspections", insp),
        "farm_structure": table(spark, "farm_structure", [
            dict(bbs_id=1001, kt_id_b="BE1", jahr=2020, ha_ln="1'000", kanton="BE"),
            dict(bbs_id=1002, kt_id_b="ZH2", jahr=2020, ha_ln="0", kanton="ZH")]),
        "nutrient_flows": table(spark, "nutrient_flows", [
            dict(kt_id_b="BE1", jahr=2020, kanton="BE", hofduenger_anz_lieferungen_tot=3.0)]),
        "milk_deliveries": milk.coalesce(1),
        "land_area": table(spark, "land_area", [
            dict(bbs_id=1001, jahr=2020, kanton="BE", zone="Tal", gruenflaeche=0.5, baeume=None)]),
        "crop_areas": table(spark, "crop_areas", [
            dict(bbs_id=1001, jahr=2020, kultur="Brotgetreide", ha="100"),
            dict(bbs_id=1001, jahr=2020, kultur="Brotgetreide", ha="150"),
            dict(bbs_id=1001, jahr=2020, kultur="Kartoffeln", ha="10"),
            dict(bbs_id=1001, jahr=2020, kultur="Kartoffeln", ha=None),
            dict(bbs_id=1001, jahr=2020, kultur="Unbekannt", ha="7"),
            dict(bbs_id=1002, jahr=2020, kultur="Brotgetreide", ha="2")]),
        "animals_yearround": table(spark, "animals_yearround", [
            dict(bbs_id=1001, jahr=2020, kanton="BE", rindergattung_und_wasserbueffel="0.75"),
            dict(bbs_id=1002, jahr=2020, kanton="ZH", rindergattung_und_wasserbueffel=None)]),
        "animals_summering": table(spark, "animals_summering", [
            dict(bbs_id=1001, jahr=2020, kanton="BE", rindergattung_und_wasserbueffel="0.25")]),
    }


def h(msg):
    return hmac.new(TEST_KEY.encode(), msg.encode(), hashlib.blake2b).hexdigest()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_golden_panel(spark):
    out = panel.assemble_panel(golden_tables(spark), TEST_KEY, min_year=2019)
    assert len(out.columns) == 76 and list(out.columns) == list(panel.PANEL_COLUMNS)
    fields = ["ID", "farm", "date", "result", "previous", "hofDeliv", "milk", "grassArea", "trees",
              "breadCereals", "potatos", "cattle"]
    got = sorted((tuple(norm(v) for v in r) for r in out.select(
        *fields[:2], F.col("date").cast("string"), *fields[3:]).collect()), key=str)
    inf = float("inf")
    expected = [
        (1001, 2020, "2020-03-04", "Pass", None, 3.0, 120000.0, 50.0, 0.0, 25.0, None, 25.0),
        (1001, 2020, "2020-03-04", "Pass", None, 3.0, 120000.0, 50.0, 0.0, 25.0, None, 75.0),
        (1001, 2020, "2020-09-01", "Fail", "Pass", 3.0, 120000.0, 50.0, 0.0, 25.0, None, 25.0),
        (1001, 2020, "2020-09-01", "Fail", "Pass", 3.0, 120000.0, 50.0, 0.0, 25.0, None, 75.0),
        (1002, 2020, "2020-05-05", "Fail", None, 0.0, 0.0, None, None, inf, "NaN", 0.0),
        (1003, 2021, "2021-06-06", "Pass", "Fail", None, 0.0, None, None, None, None, None),
    ]
    want = sorted(((h(f"{i}_{y}"), h(str(i)), *rest) for i, y, *rest in expected), key=str)
    assert got == want


def test_panel_has_no_raw_identifier(spark):
    out = panel.assemble_panel(golden_tables(spark), TEST_KEY, min_year=2019)
    raw = {"agis_nummer", "bbs_id", "kt_id_b", "_fid", "_yr", "_kt"}
    assert not raw & set(out.columns)
    assert set(config.CROP_GROUPS.values()) <= set(out.columns)


def test_panel_fails_on_a_missing_required_column(spark):
    from panelkit.operators.columns import MissingColumnError

    tables = golden_tables(spark)
    tables["land_area"] = tables["land_area"].drop("andere_elemente")
    with pytest.raises(MissingColumnError):
        panel.assemble_panel(tables, TEST_KEY)


def test_further_source_columns_follow_the_panel(spark):
    """Register values stay as they are; numbers of the nutrient extract are 0 where a farm has no nutrient row."""
    tables = golden_tables(spark)
    tables["farm_structure"] = tables["farm_structure"].withColumn("Language region", F.when(F.col("bbs_id") == 1001, "de"))
    tables["nutrient_flows"] = tables["nutrient_flows"].withColumn("trips", F.lit(4))
    further = {"farm_structure": ["Language region"], "nutrient_flows": ["trips", "kanton"]}
    out = panel.assemble_panel(tables, TEST_KEY, 2019, further)
    assert out.columns == [*panel.PANEL_COLUMNS, "Language region", "trips", "kanton"]
    got = {r.farm: tuple(r)[-3:] for r in out.collect()}
    assert got == {h("1001"): ("de", 4, "BE"), h("1002"): (None, 0, None), h("1003"): (None, None, None)}
    assert out.drop("Language region", "trips", "kanton").exceptAll(panel.assemble_panel(tables, TEST_KEY, 2019)).isEmpty()


@pytest.mark.parametrize("further", [
    {"farm_structure": ["BBS_ID"]}, {"nutrient_flows": ["kt_id_b"]}, {"farm_structure": ["x"], "nutrient_flows": ["X"]},
    {"farm_structure": ["LN"]}, {"land_area": ["zone"]},
])
def test_further_columns_show_no_ids_and_clash_with_none(further):
    with pytest.raises(ValueError):
        panel.check_further(further)
