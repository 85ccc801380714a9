"""Reports and single steps on a few made-up rows, against results worked out by hand."""

import pytest

from conftest import TEST_KEY
from panelkit.plans import operator_jobs, reports, stage_jobs
from test_golden_panel import golden_tables, h, table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("extracts")
    tables = golden_tables(spark)
    more = {
        "nutrient_flows": [dict(kt_id_b="XX9", jahr=2020), dict(kt_id_b="XX9", jahr=2020), dict(kt_id_b="BE1", jahr=2021)],
        "inspections": [
            dict(agis_nummer=None, kontrolldatum="2020-01-02", v_theme="TIERSCHUTZ", current_percent_fail=0.0),
            dict(agis_nummer=1003, kontrolldatum="2021-02-30", v_theme="Tierschutz", current_percent_fail=9.0),
            dict(agis_nummer=1003, kontrolldatum="2021-02-03", v_theme=" Tierschutz ", current_percent_fail=9.0)],
        "crop_areas": [dict(bbs_id=1001, jahr=2020, kultur=None, ha="n.v."), dict(bbs_id=1002, jahr=2020, kultur="Unbekannt", ha="1'000.5")],
    }
    for name, df in tables.items():
        df = df.drop("_ordinal")
        df = df.unionByName(table(spark, name, more[name])) if name in more else df
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("report, expected", [
    (reports.orphan_nutrient_keys, {("XX9", 2020, 2), ("BE1", 2021, 1)}),
    (reports.join_fanout_report, {("nutrient_flows", "XX9_2020", 2), ("animals", "1001_2020", 2)}),
    (reports.unmapped_crops_report, {("Unbekannt", 2, 1007.5), (None, 1, None)}),
    (reports.unparseable_values_report, {("crop_areas", "ha", "n.v.", 1)}),
    (reports.source_coverage_by_year, {(2020, 4, 3, 2, 2, 3, 3), (2021, 2, 0, 0, 0, 0, 0)}),
])
def test_report(spark, folder, report, expected):
    rows = report(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_unusable_inspections_are_set_aside(spark, folder):
    rows = reports.quarantine_inspection_rows(spark, folder).collect()
    assert sorted((r.agis_nummer or 0, r.kontrolldatum or "", r.reason) for r in rows) == [
        (0, "2020-01-02", "no_farm_id"), (1002, "", "bad_date"), (1003, "2021-02-03", "bad_result"), (1003, "2021-02-30", "bad_date")]


def test_headers_are_checked_by_exact_name(spark, folder, tmp_path):
    assert all(r.present for r in reports.validate_extract_headers(spark, folder).collect())
    for name in golden_tables(spark):
        df = stage_jobs.read_table(spark, folder, name)
        df.withColumnsRenamed({"ha_ln": "HA_LN", "milch_kg": "milch"}).write.parquet(f"{tmp_path}/{name}.parquet")
    missing = {(r.table_name, r.column_name) for r in reports.validate_extract_headers(spark, str(tmp_path)).collect() if not r.present}
    assert missing == {("farm_structure", "ha_ln"), ("milk_deliveries", "milch_kg")}


def test_records_of_one_theme(spark, folder):
    rows = operator_jobs.filter_theme_job(spark, folder, TEST_KEY).collect()
    assert sorted((r.farm, str(r.date), r.theme) for r in rows) == sorted(
        (h(str(farm)), date, "Tierschutz") for farm, date in [
            (1001, "2020-03-04"), (1001, "2020-09-01"), (1002, "2020-05-05"), (1003, "2021-06-06"), (1003, "2021-02-03")])


def test_inspected_farms_with_their_records(spark, folder):
    rows = operator_jobs.distinct_groups_job(spark, folder, TEST_KEY).collect()
    assert {r.farm: r.records for r in rows} == {h("1001"): 2, h("1002"): 1, h("1003"): 2, None: 1} and len(rows) == 4


def test_register_with_nutrients_and_filled_land_use(spark, folder):
    flows = {r.farm_id: (r.hofDeliv, r.recMg) for r in operator_jobs.bridge_join_job(spark, folder).collect()}
    assert flows == {1001: (3.0, 0.0), 1002: (0.0, 0.0)}
    [filled], [scaled] = (job(spark, folder).collect() for job in (operator_jobs.fill_zero_job, operator_jobs.scale_percent_job))
    assert (filled.gruenflaeche, filled.baeume, filled.total) == (0.5, 0.0, None)
    assert (scaled.gruenflaeche, scaled.baeume) == (50.0, None)


def test_register_attributes(spark):
    row = dict(bbs_id=5, jahr=2020, kt_id_b=None, betriebsform_neu=" Milch ", legal_form="", kanton="BE", zone_neu="NA", ha_ln="1'234.5",
               sak="n/a", gve_total="0", hat_dz="T", hat_sb="ja", nachweis_erfuellt=None, hat_biobeitraege="false",
               erhebungsnorm_erfuellt="1", jahrgang_bl="0", gruendungsjahr="1'987.0", hat_strukturen="F", hat_strukturen_im_soemmerungsgebiet="x")
    [got] = stage_jobs.panel.prepare_structure(table(spark, "farm_structure", [row]), TEST_KEY).collect()
    assert tuple(got) == (h("5_2020"), h("NA_2020"), "Milch", None, "BE", None, 1234.5, None, 0.0, "T", "ja", None, "false", "1", None, 1987, None)
