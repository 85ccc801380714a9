"""Delimited readers and the panel sink on small made-up files."""

import pytest
from panelkit.sources.tables import write_panel

LONG = "x" * 5000


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_write_panel_replaces_in_full(spark, tmp_path):
    df = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, year int")
    target = str(tmp_path / "panel")
    write_panel(df, target)
    write_panel(df, target)
    back = spark.read.parquet(target)
    assert back.count() == 2 and sorted(back.columns) == ["v", "year"]
    write_panel(df.where("year = 2021"), target)
    assert [r.year for r in spark.read.parquet(target).collect()] == [2021]
