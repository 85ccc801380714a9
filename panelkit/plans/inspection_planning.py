"""Ranking the registered farms by their risk of failing an inspection in the coming year.

A farm and year is one case: what the register says of the farm in that year, what its inspections showed in the years
before, and whether it then failed. The model learns from the cases of earlier years and scores those of the coming
one, so it never sees what it is to foretell.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.clean import parse_flag
from panelkit.functions.keys import resolve_secret
from panelkit.plans import panel
from panelkit.plans.panel import FID, YR
from panelkit.plans.workspace import job_dir, secret_tag, shared_dir
from panelkit.sources.tables import read_table

CATEGORIES = ("canton", "zone", "farmType", "legalForm", "organic")
MEASURES = ("size", "livestock", "records_a_year", "fail_share", "failed_last", "previous_failed")


def cases(records: DataFrame, register: DataFrame) -> DataFrame:
    """One row per farm and register year: its attributes, its inspections of earlier years, and ``label``, 1 if it
    failed one in that year, 0 if it passed all, null if it had none with a result."""
    failed = F.col("result") == "Fail"
    yearly = records.where(F.col(FID).isNotNull()).groupBy(FID, YR).agg(
        F.count("result").alias("n"), F.count_if(failed).alias("fails"),
        F.max((F.col("previous") == "Fail").cast("double")).alias("previous"))
    past = yearly.groupBy(FID).agg(F.collect_list(F.struct(YR, "n", "fails", "previous")).alias("past"))  # a row per year
    state = F.struct(*CATEGORIES[:-1], parse_flag("organic").cast("string").alias("organic"), "LN", "GVE")
    farms = register.groupBy(FID, YR).agg(F.min(state).alias("state")).select(FID, YR, "state.*")
    earlier = F.array_sort(F.filter("past", lambda year: year[YR] < F.col(YR)))
    total = lambda name: F.aggregate("earlier", F.lit(0).cast("long"), lambda sum_, year: sum_ + year[name])
    last = F.try_element_at("earlier", F.lit(-1))
    return (
        farms.join(past, FID, "left").withColumn("earlier", F.coalesce(earlier, F.array().cast("array<struct<_yr:int,n:bigint,fails:bigint,previous:double>>")))
        .join(yearly.select(FID, YR, F.when(F.col("n") > 0, (F.col("fails") > 0).cast("double")).alias("label")), [FID, YR], "left")
        .select(
            FID, YR, "label", *[F.coalesce(name, F.lit("unknown")).alias(name) for name in CATEGORIES],
            F.log1p(F.coalesce("LN", F.lit(0.0))).alias("size"), F.log1p(F.coalesce("GVE", F.lit(0.0))).alias("livestock"),
            (total("n") / F.greatest(F.size("earlier"), F.lit(1))).alias("records_a_year"),
            ((total("fails") + 1) / (total("n") + 3)).alias("fail_share"),
            F.coalesce((last["fails"] > 0).cast("double"), F.lit(0.3)).alias("failed_last"),
            F.coalesce(last["previous"], F.lit(0.3)).alias("previous_failed"))
    )


def ranked(scored: DataFrame) -> DataFrame:
    """``scored`` (farm, p_fail) with its place by falling risk. Places are counted range by range, so that no task
    sorts all farms."""
    order = [F.desc("p_fail"), F.col("farm")]
    shared_dir(scored.sparkSession)
    # Written once: a second range partitioning could draw other borders.
    ranges = scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row per task
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranges.withColumn("place", place).join(before, "part").select("farm", "p_fail", (F.col("before") + F.col("place")).alias("rank"))


def rank_farms_for_inspection_job(spark: SparkSession, base_dir: str, secret: str | None = None, year: int = 2024,
                                  model_path: str | None = None) -> DataFrame:
    """(farm, p_fail, rank) for every farm of the register of ``year``, also those never inspected.

    Only inspections dated before ``year`` are read. The fitted model is saved to ``model_path``, by default below the
    shared checkpoint folder. Without an earlier year in which some farms failed and others passed, every farm has
    the same risk.
    """
    key = resolve_secret(secret, spark=spark)
    records = panel.inspections_frame(read_table(spark, base_dir, "inspections"), 0).where(F.col(YR) < year)
    register = panel.structure_frame(read_table(spark, base_dir, "farm_structure")).where(F.col(YR) <= year)
    shared_dir(spark)
    table = cases(records, register).checkpoint()
    known = table.where(F.col("label").isNotNull() & (F.col(YR) < year))
    coming = table.where(F.col(YR) == year)
    if known.select("label").distinct().count() < 2:
        scored = coming.withColumn("p_fail", F.lit(0.5))
    else:
        codes, flags = [f"{name}_code" for name in CATEGORIES], [f"{name}_flags" for name in CATEGORIES]
        model = Pipeline(stages=[
            StringIndexer(inputCols=list(CATEGORIES), outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags),
            VectorAssembler(inputCols=[*flags, *MEASURES], outputCol="features"),
            LogisticRegression(regParam=0.005, maxIter=100),
        ]).fit(known)
        model.write().overwrite().save(model_path or job_dir(spark, "rank_farms", base_dir, year, secret_tag(key)) + "/model")
        scored = model.transform(coming).withColumn("p_fail", vector_to_array("probability")[1])
    return ranked(scored.select(panel.farm_pseudonym(FID, key).alias("farm"), "p_fail"))
