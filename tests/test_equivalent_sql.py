"""Each job against its equivalent SQL in DuckDB, over the sf0.01 extracts."""

import hashlib
import hmac

import pytest

from compare import compare, duck
from conftest import TEST_KEY, data_dir
from panelkit.plans import farm_history as H
from panelkit.plans import operator_jobs as O
from panelkit.plans import reports as Rp
from panelkit.plans import stage_jobs as S
from panelkit.streaming import jobs as St

PLAIN = {
    "parse_date": (O.parse_date_job, O.PARSE_DATE_SQL),
    "extract_year": (O.extract_year_job, O.EXTRACT_YEAR_SQL),
    "parse_numeric": (O.parse_numeric_job, O.PARSE_NUMERIC_SQL),
    "parse_integer": (O.parse_integer_job, O.PARSE_INTEGER_SQL),
    "sentinel_to_null": (O.sentinel_to_null_job, O.SENTINEL_TO_NULL_SQL),
    "binarize_outcome": (O.binarize_outcome_job, O.BINARIZE_OUTCOME_SQL),
    "label_levels": (O.label_levels_job, O.LABEL_LEVELS_SQL),
    "combine_flags": (O.combine_flags_job, O.COMBINE_FLAGS_SQL),
    "recode_values": (O.recode_values_job, O.RECODE_VALUES_SQL),
    "composite_key": (O.composite_key_job, O.COMPOSITE_KEY_SQL),
    "fill_zero": (O.fill_zero_job, O.FILL_ZERO_SQL),
    "scale_percent": (O.scale_percent_job, O.SCALE_PERCENT_SQL),
    "share_of_total": (O.share_of_total_job, O.SHARE_OF_TOTAL_SQL),
    "rename_columns": (O.rename_columns_job, O.RENAME_COLUMNS_SQL),
    "keep_columns": (O.keep_columns_job, O.KEEP_COLUMNS_SQL),
    "drop_columns": (O.drop_columns_job, O.DROP_COLUMNS_SQL),
    "filter_min_year": (O.filter_min_year_job, O.FILTER_MIN_YEAR_SQL),
    "complete_cases": (O.complete_cases_job, O.COMPLETE_CASES_SQL),
    "column_cardinality": (O.column_cardinality_job, O.COLUMN_CARDINALITY_SQL),
    "drop_constant_columns": (O.drop_constant_columns_job, O.DROP_CONSTANT_COLUMNS_SQL),
    "left_enrich": (O.left_enrich_job, O.LEFT_ENRICH_SQL),
    "bridge_join": (O.bridge_join_job, O.BRIDGE_JOIN_SQL),
    "partition_by_membership": (O.partition_by_membership_job, O.PARTITION_BY_MEMBERSHIP_SQL),
    "union_sources": (O.union_sources_job, O.UNION_SOURCES_SQL),
    "pivot_sum": (O.pivot_sum_job, O.PIVOT_SUM_SQL),
    "encode_categories": (O.encode_categories_job, O.ENCODE_CATEGORIES_SQL),
    "encode_inspection_categories": (O.encode_inspection_categories_job, O.ENCODE_INSPECTION_CATEGORIES_SQL),
    "orphan_nutrient_keys": (Rp.orphan_nutrient_keys, Rp.ORPHAN_NUTRIENT_KEYS_SQL),
    "source_coverage_by_year": (Rp.source_coverage_by_year, Rp.SOURCE_COVERAGE_BY_YEAR_SQL),
    "quarantine_inspection_rows": (Rp.quarantine_inspection_rows, Rp.QUARANTINE_INSPECTION_ROWS_SQL),
    "join_fanout_report": (Rp.join_fanout_report, Rp.JOIN_FANOUT_REPORT_SQL),
    "unparseable_values_report": (Rp.unparseable_values_report, Rp.UNPARSEABLE_VALUES_REPORT_SQL),
    "unmapped_crops_report": (Rp.unmapped_crops_report, Rp.UNMAPPED_CROPS_REPORT_SQL),
}

PSEUDONYMOUS = {
    "assemble_panel": (S.assemble_panel_job, S.ASSEMBLE_PANEL_SQL),
    "prepare_inspections": (S.prepare_inspections_job, S.PREPARE_INSPECTIONS_SQL),
    "prepare_structure": (S.prepare_structure_job, S.PREPARE_STRUCTURE_SQL),
    "attach_nutrients": (S.attach_nutrients_job, S.ATTACH_NUTRIENTS_SQL),
    "attach_milk": (S.attach_milk_job, S.ATTACH_MILK_SQL),
    "attach_area": (S.attach_area_job, S.ATTACH_AREA_SQL),
    "attach_crop_shares": (S.attach_crop_shares_job, S.ATTACH_CROP_SHARES_SQL),
    "attach_animals": (S.attach_animals_job, S.ATTACH_ANIMALS_SQL),
    "milk_by_farm_year": (S.milk_by_farm_year_job, S.MILK_BY_FARM_YEAR_SQL),
    "crop_hectares_wide": (S.crop_hectares_wide_job, S.CROP_HECTARES_WIDE_SQL),
    "animals_stacked": (S.animals_stacked_job, S.ANIMALS_STACKED_SQL),
    "crop_shares_by_farm_year": (S.crop_shares_by_farm_year_job, S.CROP_SHARES_BY_FARM_YEAR_SQL),
    "inspection_history": (H.inspection_history_job, H.INSPECTION_HISTORY_SQL),
    "latest_register_state": (H.latest_register_state_job, H.LATEST_REGISTER_STATE_SQL),
    "time_to_next_failure": (H.time_to_next_failure_job, H.TIME_TO_NEXT_FAILURE_SQL),
    "write_panel": (S.write_panel_job, S.PREPARE_INSPECTIONS_SQL),
    "stream_inspections": (St.stream_inspections, S.PREPARE_INSPECTIONS_SQL),
    "stream_milk_first": (St.stream_milk_first, S.MILK_BY_FARM_YEAR_SQL),
    "stream_crop_hectares": (St.stream_crop_hectares, S.CROP_HECTARES_WIDE_SQL),
}


@pytest.fixture(scope="module")
def con():
    base = data_dir("0.01")
    c = duck(base)
    c.execute("CREATE OR REPLACE VIEW milk_deliveries AS SELECT * FROM "
              f"read_parquet('{base}/milk_deliveries.parquet', file_row_number=true)")
    key = TEST_KEY.encode()
    c.create_function("pseudonym", lambda m: hmac.new(key, m.encode(), hashlib.blake2b).hexdigest(),
                      ["VARCHAR"], "VARCHAR")
    return c


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_plain_job_matches_sql(spark, con, name):
    job, sql = PLAIN[name]
    ok, msg = compare(job(spark, data_dir("0.01")), con, sql)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(PSEUDONYMOUS))
def test_pseudonymous_job_matches_sql(spark, con, name):
    job, sql = PSEUDONYMOUS[name]
    ok, msg = compare(job(spark, data_dir("0.01"), TEST_KEY), con, sql)
    assert ok, msg
