"""Differentially private release of inspection outcomes, in place of record-level pseudonymous data.

The release has one row per canton of a public list, whether or not any farm lies there: noisy numbers of farms
and of failing farms. The protected unit is the farm. Each farm has a total weight of 1, split evenly over
the cantons it appears in, and adds its weight to the farms and its weight times its share of failed
inspections to the failing ones. So all records of a farm together move the whole release by at most 2, however
many there are, and Laplace noise of scale ``2 / epsilon`` on every value gives ``epsilon``-differential
privacy, up to the rounding of floating-point numbers.

The noise comes from the operating system's random source and cannot be drawn again. Every run is a new
release and spends its ``epsilon`` anew, so publish one and keep it.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import SystemRandom

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.plans import panel
from panelkit.plans.panel import FID, KEYS, YR
from panelkit.plans.stage_jobs import load_tables
from panelkit.plans.workspace import shared_dir

# The Swiss cantons.
CANTONS = tuple("AG AI AR BE BL BS FR GE GL GR JU LU NE NW OW SG SH SO SZ TG TI UR VD VS ZG ZH".split())
OTHER = "other"


def farm_weights(records: DataFrame, cantons: Sequence[str]) -> DataFrame:
    """What each farm adds to each canton: (canton, weight, failing), with weights of 1 per farm in all.

    ``records`` has ``_fid``, canton and result; unlisted and missing cantons count as ``other``.
    """
    canton = F.when(F.col("canton").isin(*cantons), F.col("canton")).otherwise(OTHER)
    labelled = records.where(F.col(FID).isNotNull() & F.col("result").isNotNull())
    per_farm = labelled.groupBy(FID, canton.alias("canton")).agg(
        F.avg((F.col("result") == "Fail").cast("double")).alias("failing"))
    weight = F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy(FID))  # a farm has one row per canton
    return per_farm.select(FID, "canton", weight.alias("weight"), (weight * F.col("failing")).alias("failing"))


def dp_outcome_release(records: DataFrame, epsilon: float, cantons: Sequence[str] = CANTONS) -> DataFrame:
    """One row per canton and ``other``: canton, farms, failing, fail_rate and epsilon. Stored when made."""
    if not epsilon > 0:
        raise ValueError("epsilon must be positive")
    spark, random = records.sparkSession, SystemRandom()

    def noise() -> float:
        return (random.expovariate(1.0) - random.expovariate(1.0)) * 2.0 / epsilon

    cells = spark.createDataFrame(
        [(c, noise(), noise()) for c in dict.fromkeys([*cantons, OTHER])], "canton string, _farms double, _failing double")
    exact = farm_weights(records, cantons).groupBy("canton").agg(
        F.sum("weight").alias("weight"), F.sum("failing").alias("failing"))
    noisy = cells.join(exact, "canton", "left").select(
        "canton",
        F.greatest(F.coalesce("weight", F.lit(0.0)) + F.col("_farms"), F.lit(0.0)).alias("farms"),
        F.greatest(F.coalesce("failing", F.lit(0.0)) + F.col("_failing"), F.lit(0.0)).alias("failing"),
    )
    shared_dir(spark)
    return noisy.withColumn(
        "fail_rate", F.when(F.col("farms") > 0, F.least(F.col("failing") / F.col("farms"), F.lit(1.0)))
    ).withColumn("epsilon", F.lit(float(epsilon))).checkpoint()


def anonymize_panel_dp_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                           min_year: int = config.DEFAULT_MIN_YEAR, epsilon: float = 1.0,
                           cantons: Sequence[str] = CANTONS) -> DataFrame:
    """The panel's inspection outcomes as differentially private numbers of farms per canton.

    ``secret`` is accepted like everywhere in the panel; no pseudonym enters the release.
    """
    tables = panel.sources_since(load_tables(spark, base_dir), min_year)
    records = panel.inspections_frame(tables["inspections"], min_year).where(F.col(FID).isNotNull())
    register = panel.structure_frame(tables["farm_structure"]).select(FID, YR, "canton")
    return dp_outcome_release(records.select(FID, YR, "result").join(register, KEYS, "left"), epsilon, cantons)
