"""Keeping the panel up to date with new deliveries, with every earlier version still readable.

A store holds, for each version, the rows that are new in it and the IDs whose earlier rows it takes back. Reading a
version leaves out what was taken back up to then. An update so writes only farm-years that changed, and replaces or
deletes nothing.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.plans import panel
from panelkit.plans.workspace import shared_dir

TOLERANCE = 1e-9  # relative; sums may come out so much apart when rows arrive in another order


def read_version(spark: SparkSession, store: str, version: int) -> DataFrame:
    """The panel as of ``version``, counted from 1."""
    rows = spark.read.parquet(f"{store}/rows").where(F.col("version") <= version)
    gone = spark.read.parquet(f"{store}/taken_back").where(F.col("version") <= version).select(
        F.col("ID").alias("_id"), F.col("version").alias("_version"))
    kept = rows.join(gone, (F.col("ID") == F.col("_id")) & (F.col("_version") > F.col("version")), "left_anti")
    return kept.select(*panel.PANEL_COLUMNS)


def write_version(store: str, version: int, rows: DataFrame, taken_back: DataFrame) -> None:
    """Add a version. A repeated write after a failure replaces its own folders only.

    Most of a row are its two hexadecimal pseudonyms, which Zstandard halves and Spark's default codec does not.
    """
    for df, name in ((rows, "rows"), (taken_back.select("ID"), "taken_back")):
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{store}/{name}/version={version}")


def signatures(rows: DataFrame, count: str) -> DataFrame:
    """Per ID, the number of its rows and sums over them that no order of rows changes.

    ``hash`` covers every value. ``plain`` leaves out finite doubles, whose weighted ``total`` and ``size`` stand beside it.
    """
    doubles = [c for c, kind in rows.dtypes if kind == "double"]
    finite = {c: F.abs(c) < float("inf") for c in doubles}
    missing = F.array(*[F.col(c).isNull() for c in rows.columns])  # a hash passes over nulls, wherever they are
    others = [F.when(finite[c], 0.0).otherwise(F.col(c)) if c in finite else F.col(c) for c in rows.columns]
    terms = [F.when(finite[c], F.col(c) * weight).otherwise(0.0) for weight, c in enumerate(doubles, 1)]
    total_hash = lambda *columns: F.sum(F.xxhash64(*columns, missing).cast("decimal(38, 0)"))
    return rows.groupBy("ID").agg(
        F.first("year").alias("year"), F.count(F.lit(1)).alias(count),
        total_hash(*rows.columns).alias("hash"), total_hash(*others).alias("plain"),
        F.sum(reduce(Column.__add__, terms)).alias("total"), F.sum(reduce(Column.__add__, map(F.abs, terms))).alias("size"))


def same_value(a: Column, b: Column, kind: str) -> Column:
    if kind != "double":
        return a.eqNullSafe(b)
    size = F.greatest(F.abs(a), F.abs(b))  # NaN counts as greater than infinity
    return a.eqNullSafe(b) | F.coalesce((F.abs(a - b) <= TOLERANCE * size) & (size < float("inf")), F.lit(False))


def differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """The IDs, with as many rows on both sides, whose rows differ by more than the order of a sum explains."""
    kinds = dict(before.dtypes)
    texts = [c for c in before.columns if kinds[c] != "double"]
    rough = [F.col(c).cast("float") for c in before.columns if kinds[c] == "double"]
    place = F.row_number().over(Window.partitionBy("ID").orderBy(*texts, *rough))
    a, b = (df.withColumn("place", place).alias(name) for df, name in ((before, "a"), (after, "b")))
    same = reduce(Column.__and__, [same_value(F.col(f"a.{c}"), F.col(f"b.{c}"), kinds[c]) for c in before.columns])
    return a.join(b, (F.col("a.ID") == F.col("b.ID")) & (F.col("a.place") == F.col("b.place"))).where(~same).select("a.ID").distinct()


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(ID, year, change, rows_before, rows_after) for each ID whose rows differ between two panels.

    Only IDs that may differ by no more than the order of a sum are compared value by value. Others with equal counts show
    in their sums that they differ: doubles within the tolerance keep the totals as close, relative to their size.
    """
    a, b = signatures(before, "rows_before"), signatures(after, "rows_after")
    b = b.withColumnsRenamed({c: f"_{c}" for c in ("year", "hash", "plain", "total", "size")})
    size = F.col("size") + F.col("_size")
    apart = (F.abs(F.col("total") - F.col("_total")) > 10 * TOLERANCE * size) & (size < float("inf"))  # ten: rounding in long sums
    both = a.join(b, "ID", "full").where(~F.col("hash").eqNullSafe(F.col("_hash"))).fillna(0, ["rows_before", "rows_after"])
    both = both.select("ID", F.coalesce("year", "_year").alias("year"), "rows_before", "rows_after",
                       ((F.col("rows_before") != F.col("rows_after")) | (F.col("plain") != F.col("_plain")) | apart).alias("sure")).checkpoint()
    # Few as a rule. Read from files, their size is known, and Spark need not shuffle the panels to find their rows.
    path = f"{shared_dir(before.sparkSession)}/panelkit/doubtful/{uuid4().hex}"
    both.where("NOT sure").select("ID").write.parquet(path)
    doubtful = before.sparkSession.read.parquet(path)
    real = differing(before.join(doubtful, "ID", "left_semi"), after.join(doubtful, "ID", "left_semi"))
    found = both.where("sure").union(both.join(real, "ID", "left_semi")).drop("sure")
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return found.select("ID", "year", change.alias("change"), "rows_before", "rows_after")


def save_first_version(store: str, rows: DataFrame) -> None:
    """Start a store with the complete panel ``rows`` as version 1."""
    write_version(store, 1, rows.select(*panel.PANEL_COLUMNS), rows.select("ID").limit(0))


def update_panel(store: str, version: int, rows: DataFrame) -> DataFrame:
    """Add to ``store`` a version that equals the complete panel ``rows`` of a newer delivery, and list what changed
    since ``version``, the last one.

    The new rows are shuffled by ID once and kept so; hashing, comparing and selecting them then moves none again.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select(*panel.PANEL_COLUMNS).repartition(partitions, "ID").persist()
    log = changes(read_version(spark, store, version), rows).checkpoint()
    write_version(store, version + 1, rows.join(log, "ID", "left_semi"), log.where("rows_before > 0"))
    rows.unpersist()
    return log
