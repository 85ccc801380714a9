"""Streaming versions of the preparation stages.

Each job reads an extract as a file stream, runs until every available file is processed
(``availableNow``) and returns the resulting table. Output and checkpoints live below the session's shared
checkpoint folder, named by the job's inputs, so running the job again resumes from its checkpoint
without losing or repeating rows. If an input file was replaced since, everything is read again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.clean import parse_numeric, recode_values
from panelkit.functions.keys import resolve_secret
from panelkit.operators.reshape import ORDINAL
from panelkit.plans import panel
from panelkit.plans.panel import FID, YR
from panelkit.plans.workspace import job_dir, secret_tag
from panelkit.sources.tables import table_path
from panelkit.streaming.inputs import generation_dir, list_files
from panelkit.streaming.upsert import read_upsert_table, upsert_batch

#: Input of one micro-batch. Each batch costs several jobs, so small files share one.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, base_dir: str, name: str, file_order: bool = False) -> DataFrame:
    """Read extract ``name`` as a stream of its Parquet files (a folder of files or one file)."""
    path = table_path(base_dir, name)
    single = not list_files(spark, path).where(F.col("path").endswith("/" + posixpath.basename(path))).isEmpty()
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if single:
        df = reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    else:
        df = reader.parquet(path)
    if file_order:
        df = df.withColumn(ORDINAL, F.struct(F.col("_metadata.file_path").alias("f"),
                                             F.col("_metadata.row_index").alias("r")))
    return df


def _run(query_writer) -> None:
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_inspections(spark: SparkSession, base_dir: str, secret: str | None = None,
                       min_year: int = config.DEFAULT_MIN_YEAR, output: str | None = None) -> DataFrame:
    """Prepare inspection records as they arrive and append them to a Parquet table.

    The file sink's log and the checkpoint make each record land exactly once, however often the job
    restarts; late (old) records are processed like any other.
    """
    key = resolve_secret(secret, spark=spark)
    root = output or job_dir(spark, "stream_inspections", base_dir, min_year, secret_tag(key))
    root = generation_dir(spark, table_path(base_dir, "inspections"), root)
    prepared = panel.prepare_inspections(stream_table(spark, base_dir, "inspections"), key, min_year)
    _run(prepared.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/table"))
    return spark.read.parquet(f"{root}/table").select(*panel.INSPECTION_OUTPUT)


def _upsert_stream(rows: DataFrame, summary: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                   root: str) -> DataFrame:
    """Upsert the ``summary`` of each batch of ``rows``, one row per ``ID``, and return the rows of the table."""
    table = f"{root}/summaries/table"
    _run(rows.writeStream.foreachBatch(lambda batch, batch_id: upsert_batch(summary(batch), batch_id, table, merge))
         .option("checkpointLocation", f"{root}/summaries/checkpoint"))
    return read_upsert_table(rows.sparkSession, table, merge)


def stream_milk_first(spark: SparkSession, base_dir: str, secret: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Keep the first milk record per farm-year (file order) as records stream in; upsert it by ``ID``.

    The table keeps each record's place in the files: a later batch that brings an earlier record replaces
    it, and one that brings later records changes nothing.
    """
    key = resolve_secret(secret, spark=spark)
    root = output or job_dir(spark, "stream_milk_first", base_dir, secret_tag(key))
    root = generation_dir(spark, table_path(base_dir, "milk_deliveries"), root)
    milk = stream_table(spark, base_dir, "milk_deliveries", file_order=True)

    def summary(batch: DataFrame) -> DataFrame:
        first = batch.groupBy("bbs_id", "jahr").agg(F.min(F.struct(ORDINAL, "milch_kg")).alias("first"))
        return first.select(panel.farm_year_id("bbs_id", "jahr", key).alias("ID"), F.col("bbs_id").alias("farm_id"),
                            F.col("jahr").alias("year"), "first")

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ID", "farm_id", "year").agg(F.min("first").alias("first"))

    table = _upsert_stream(milk, summary, merge, root)
    return table.select("ID", "farm_id", "year", parse_numeric("first.milch_kg").alias("milk"))


def stream_crop_hectares(spark: SparkSession, base_dir: str, secret: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Maintain wide crop hectares per farm-year while parcel rows stream in; upsert by ``ID``.

    The table holds, per farm-year and crop group, the sum and whether a missing value was seen, so the
    result after all rows equals the batch result whatever the batch boundaries.
    """
    key = resolve_secret(secret, spark=spark)
    root = output or job_dir(spark, "stream_crop_hectares", base_dir, secret_tag(key))
    root = generation_dir(spark, table_path(base_dir, "crop_areas"), root)
    groups = config.CROP_GROUPS
    crops = stream_table(spark, base_dir, "crop_areas").select(
        F.col("bbs_id").alias(FID), F.col("jahr").alias(YR),
        recode_values("kultur", groups).alias("group"), parse_numeric("ha").alias("ha"))

    def summary(batch: DataFrame) -> DataFrame:
        aggs = []
        for i, g in enumerate(groups.values()):
            hit = F.col("group") == F.lit(g)
            aggs += [F.sum(F.when(hit, F.col("ha"))).alias(f"s{i}"),
                     F.max(hit & F.col("ha").isNull()).alias(f"n{i}")]
        return batch.groupBy(FID, YR).agg(*aggs).select(
            panel.farm_year_id(FID, YR, key).alias("ID"), F.col(FID).alias("farm_id"), F.col(YR).alias("year"),
            *[f"{kind}{i}" for i in range(len(groups)) for kind in "sn"])

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ID", "farm_id", "year").agg(
            *[total(f"{kind}{i}").alias(f"{kind}{i}") for i in range(len(groups)) for kind, total in (("s", F.sum), ("n", F.max))])

    cells = [
        F.when(F.coalesce(F.col(f"n{i}"), F.lit(False)), F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col(f"s{i}"), F.lit(0.0))).alias(g)
        for i, g in enumerate(groups.values())
    ]
    return _upsert_stream(crops, summary, merge, root).select("ID", "farm_id", "year", *cells)
