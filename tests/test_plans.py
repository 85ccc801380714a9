"""Physical-plan properties that matter at scale: pushdown, pruning, shuffles and Python stages."""

import io
from contextlib import redirect_stdout

from conftest import TEST_KEY, data_dir
from panelkit.plans import operator_jobs, panel, split_jobs, stage_jobs


def plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_filter_and_projection_reach_the_scan(spark):
    p = plan(operator_jobs.filter_min_year_job(spark, data_dir("0.01")))
    assert "GreaterThanOrEqual(jahr,2019)" in p
    p = plan(operator_jobs.keep_columns_job(spark, data_dir("0.01")))
    assert "ReadSchema: struct<bbs_id:bigint,jahr:int,kanton:string>" in p


def test_pivot_shuffles_once(spark):
    p = plan(operator_jobs.pivot_sum_job(spark, data_dir("0.01")))
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in p


def test_panel_plan_has_no_cartesian_and_no_row_udf(spark):
    p = plan(stage_jobs.assemble_panel_job(spark, data_dir("0.01"), TEST_KEY))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p
    # Records with and without a farm id take separate branches; each record is hashed in one stage.
    known, unknown = p.split("\n   +- ", 1)
    assert known.count("ArrowEvalPython") == unknown.count("ArrowEvalPython") == 1


def test_split_rows_are_hashed_once(spark):
    frame = panel.panel_frame(stage_jobs.load_tables(spark, data_dir("0.01")), known_farms=True)
    p = plan(split_jobs.complete_rows(frame.where("theme = 'Tierschutz'"), ["farm", "result", "milk"], TEST_KEY))
    assert p.count("ArrowEvalPython") == 1
