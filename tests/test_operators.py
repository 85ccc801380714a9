"""Projection, join and reshaping operators on small made-up tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit.operators import columns, combine, reshape
from panelkit.operators.columns import MissingColumnError


def test_rename_checks(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert columns.rename_columns(df, {"a": "x"}).columns == ["x", "b"]
    with pytest.raises(MissingColumnError):
        columns.rename_columns(df, {"A": "x"})
    with pytest.raises(ValueError):
        columns.rename_columns(df, {"a": "b"})


def test_keep_and_drop(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "a int, b string, c double")
    assert columns.keep_columns(df, ["c", "a", "c"]).columns == ["c", "a"]
    with pytest.raises(MissingColumnError):
        columns.keep_columns(df, ["z"])
    assert columns.drop_columns(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(MissingColumnError):
        columns.drop_columns(df, ["b", "z"])
    assert columns.drop_columns(df, ["b", "z"], strict=False).columns == ["a", "c"]


def test_pivot_sum_rules(spark):
    rows = [(1, "g1", 1.0), (1, "g1", 2.0), (1, "g2", None), (1, "g2", 3.0), (2, "other", 5.0), (2, None, 1.0),
            (3, "g2", 4.0)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    for d in (df, df.repartition(4, "g")):
        got = {r.id: (r.g1, r.g2) for r in reshape.pivot_sum(d, ["id"], "g", "v", ["g1", "g2"]).collect()}
        assert got == {1: (3.0, None), 2: (0.0, 0.0), 3: (0.0, 4.0)}


def test_dedup_first_follows_file_order(spark, tmp_path):
    folder = tmp_path / "t"
    folder.mkdir()
    # Three files; the key (1, 2020) first appears in the second row of the first file.
    pq.write_table(pa.table({"k": [9, 1, 1], "y": [2020] * 3, "v": ["a", "first", "x"]}), folder / "part-0.parquet")
    pq.write_table(pa.table({"k": [1, 2], "y": [2020] * 2, "v": ["later", "b"]}), folder / "part-1.parquet")
    pq.write_table(pa.table({"k": [2, 9], "y": [2020] * 2, "v": ["c", "d"]}), folder / "part-2.parquet")
    df = reshape.with_file_order(spark.read.parquet(str(folder)))
    got = {(r.k, r.v) for r in reshape.dedup_first(df.repartition(5), ["k", "y"]).collect()}
    assert got == {(1, "first"), (2, "b"), (9, "a")}


def test_left_enrich_fanout_and_check(spark):
    left = spark.createDataFrame([(1, 2020), (2, 2020), (None, 2020)], "id long, y int")
    right = spark.createDataFrame([(1, 2020, "a"), (1, 2020, "b")], "id long, y int, v string")
    out = combine.left_enrich(left, right, ["id", "y"])
    assert out.count() == 4
    with pytest.raises(combine.DuplicateKeyError):
        combine.left_enrich(left, right, ["id", "y"], check_unique=True)


def test_membership_never_multiplies(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    keys = spark.createDataFrame([(1,), (1,), (3,), (None,)], "id long")
    got = {(r.id, r.in_set) for r in combine.mark_membership(df, keys, ["id"]).collect()}
    assert got == {(1, True), (2, False), (3, True)}
    inside, outside = combine.partition_by_membership(df, keys, ["id"])
    assert inside.count() + outside.count() == 3


def test_cardinality_counts_null(spark):
    df = spark.createDataFrame([("a", 1), ("A", None), ("a ", 1), (None, 1)], "s string, n int")
    got = {r.column_name: r.distinct for r in reshape.column_cardinality(df).collect()}
    assert got == {"s": 4, "n": 2}


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k int")
    assert sorted(combine.union_sources(a, b).collect()) == sorted([a.first(), a.first()])


def test_category_codes_across_ranges(spark):
    from panelkit.plans.operator_jobs import category_codes

    words = [f"w{i:03d}" for i in range(300)] + ["B", "a", "Ä", None]
    years = [2024, 2019, 2021, 2019, None]
    rows = [(w, years[i % len(years)]) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "t string, y int")
    got = {(r.column_name, r.level): r.code for r in category_codes(df, ["t", "y"], numeric=("y",), partitions=7).collect()}
    text = sorted({w for w in words if w is not None})
    assert {lvl: c for (col, lvl), c in got.items() if col == "t"} == {w: i + 1 for i, w in enumerate(text)}
    assert {lvl: c for (col, lvl), c in got.items() if col == "y"} == {"2019": 1, "2021": 2, "2024": 3}
