"""A keyed table maintained from a stream by upsert, on plain Parquet.

Each micro-batch writes one folder, ``<table>/batch=<number>``. Every fourth folder also takes in the three
before it, every sixteenth the fifteen before it, and so on. A reader thus needs only a few folders, however
many batches there were, and each row is rewritten a few times at most. The batch number alone tells what a
folder covers, so no list of folders can fall out of step with them. Replaying a batch after a failure replaces
its folder and reads only earlier ones, so restarts never change or double the result.

How rows of one key from several batches become one is up to the table: the latest may replace the others, or they may
be summed up. A batch then needs nothing but its own rows, whatever came before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED = 4


def first_covered(batch: int) -> int:
    """The first batch whose rows the folder of ``batch`` holds."""
    span = 1
    while (batch + 1) % (span * MERGED) == 0:
        span *= MERGED
    return batch + 1 - span


def current_folders(batches: Iterable[int]) -> list[int]:
    """Those of the folders ``batches`` that together cover all of them; the others are no longer read."""
    current: list[int] = []
    for batch in sorted(batches, reverse=True):
        if not current or batch < first_covered(current[-1]):
            current.append(batch)
    return current


def folder_rows(spark: SparkSession, table: str, first: int = 0, before: int | None = None) -> DataFrame:
    """The rows of the folders that cover the batches from ``first`` to ``before``, with their ``batch``."""
    rows = spark.read.parquet(table)
    wanted = F.col("batch") >= first if before is None else (F.col("batch") >= first) & (F.col("batch") < before)
    batches = [r.batch for r in rows.where(wanted).select("batch").distinct().collect()]
    return rows.where(F.col("batch").isin(current_folders(batches)))


def latest_rows(rows: DataFrame, key: str = "ID") -> DataFrame:
    """The row of the latest batch for each key."""
    values = [c for c in rows.columns if c not in (key, "batch")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch").alias("_latest")).select(key, "_latest.*")


def read_upsert_table(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame] = latest_rows) -> DataFrame:
    """The current rows of the table, one per key."""
    return merge(folder_rows(spark, table))


def upsert_batch(batch: DataFrame, batch_id: int, table: str, merge: Callable[[DataFrame], DataFrame] = latest_rows) -> None:
    """Add ``batch`` (one row per key) to ``table``. ``merge`` makes one row of those that a key has in several batches;
    it gets them with their ``batch`` and leaves that column out."""
    first = first_covered(batch_id)
    if first < batch_id:
        earlier = folder_rows(batch.sparkSession, table, first, batch_id)
        batch = merge(earlier.unionByName(batch.withColumn("batch", F.lit(batch_id))))
    batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
