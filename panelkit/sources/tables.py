"""Parquet tables at rest: the extract reader and the year-partitioned panel sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.reshape import with_file_order


def table_path(base_dir: str, name: str) -> str:
    """Location of extract ``name`` below ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, file_order: bool = False) -> DataFrame:
    """Read one extract; with ``file_order`` add the row's file position as ``_ordinal``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return with_file_order(df) if file_order else df


def write_panel(df: DataFrame, path: str, partition_by: Sequence[str] = ("year",)) -> None:
    """Persist ``df`` as Parquet under ``path``, partitioned by ``partition_by``, replacing it in full.

    The overwrite replaces the whole location only when the job commits, so readers never see old and new
    rows mixed once it has finished, and writing twice leaves one copy.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )
