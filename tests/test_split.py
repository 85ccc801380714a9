"""Group sampling and the farm-grouped split on small made-up panels."""

import math

import pytest
from pyspark.sql import functions as F

from panelkit.operators.sampling import group_split, sample_groups


def split_input(spark):
    rows = []
    for farm in range(1, 13):
        for k in range(3):
            rows.append((f"f{farm:02d}", "A", None if farm == 12 else float(farm * 10 + k), "same", "Pass" if k else "Fail"))
    for farm in range(1, 5):
        rows.append((f"f{farm:02d}", "B", 1.0, "same", "Pass"))
    return spark.createDataFrame(rows, "farm string, theme string, p1 double, p2 string, result string")


def test_group_split_counts_and_disjoint(spark):
    s = group_split(split_input(spark), "A", ["p1", "p2", "result"], 0.8, seed=7)
    assert s.kept_columns == ["farm", "p1", "result"]
    train, test = s.train.collect(), s.test.collect()
    assert len(train) == 24 and len(test) == 9
    tf, sf = {r.farm for r in train}, {r.farm for r in test}
    assert len(tf) == 8 and len(sf) == 3 and not tf & sf and "f12" not in tf | sf


def test_group_split_keeps_named_groups(spark):
    s = group_split(split_input(spark), "A", ["p1"], 0.8, seed=7, groups=["result", "p1"])
    plain = group_split(split_input(spark), "A", ["p1"], 0.8, seed=7)
    assert s.kept_columns == ["farm", "p1", "result"]
    assert s.train.drop("result").exceptAll(plain.train).isEmpty() and s.train.count() == plain.train.count()


def test_group_split_same_seed_same_split(spark):
    df = split_input(spark)
    a = {r.farm for r in group_split(df, "A", ["p1"], 0.8, seed=3).train.collect()}
    b = {r.farm for r in group_split(df.repartition(5), "A", ["p1"], 0.8, seed=3).train.collect()}
    assert a == b


@pytest.mark.parametrize("fraction", [0.0, 0.37, 0.8, 1.0])
def test_sample_groups_exact_and_partition_independent(spark, fraction):
    keys = spark.range(1000).select((F.col("id") * 7919).alias("k"))
    dup = keys.unionByName(keys.limit(100))
    a = sample_groups(dup.repartition(3), "k", fraction, seed=11, bucket_bits=4)
    b = sample_groups(keys.repartition(7), "k", fraction, seed=11, bucket_bits=4)
    ca = {r.k for r in a.where("chosen").collect()}
    cb = {r.k for r in b.where("chosen").collect()}
    assert len(ca) == math.floor(fraction * 1000) and ca == cb
    assert a.count() == 1000


def test_sample_groups_by_strata(spark):
    rows = [("x", i) for i in range(50)] + [("y", i) for i in range(7)]
    df = spark.createDataFrame(rows, "s string, k long")
    got = sample_groups(df, "k", 0.5, seed=1, by=["s"], bucket_bits=3)
    counts = {r.s: r.c for r in got.groupBy("s").agg(F.sum(F.col("chosen").cast("int")).alias("c")).collect()}
    assert counts == {"x": 25, "y": 3}
    assert sample_groups(df, "k", 0.5, seed=2, by=["s"]).where("chosen").count() == 28
