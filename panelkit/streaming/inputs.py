"""Noticing input files that were replaced after a stream had read them.

A file stream remembers files by name and ignores new content under a known one. The jobs therefore keep a
list of the files they were given, with size and time of change. Once a listed file differs, they start
a new generation, with its own checkpoint and table, and read everything again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, modificationTime) of the files at ``path``; their content is not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def generation_dir(spark: SparkSession, path: str, root: str) -> str:
    """The folder below ``root`` for the stream over ``path``: a new one if a file it had read was replaced."""
    files, seen_path, generation = list_files(spark, path), f"{root}/inputs", 0
    new = files
    try:
        seen = spark.read.parquet(seen_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        generation = seen.agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0]
        seen = seen.where(F.col("generation") == generation).drop("generation")
        replaced = files.join(seen.select("path"), "path", "left_semi").exceptAll(seen)
        if replaced.isEmpty():
            new = files.join(seen.select("path"), "path", "left_anti")
        else:
            generation += 1
    new.withColumn("generation", F.lit(generation)).write.mode("append").parquet(seen_path)
    return f"{root}/generation-{generation}"
