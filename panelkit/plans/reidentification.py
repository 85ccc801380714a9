"""How far panel attributes single out farms although their ids are pseudonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.plans import panel
from panelkit.plans.panel import FID, KEYS, YR
from panelkit.sources.tables import read_table

ATTRIBUTES = ("canton", "zone", "farmType", "legalForm", "farmerBirthYear", "foundingYear")


def some_farms(rows: DataFrame, cell: list[str], most: int) -> DataFrame:
    """``rows`` of the first ``most`` different farms of each ``cell``, numbered from 1 in ``place``."""
    place = F.dense_rank().over(Window.partitionBy(*cell).orderBy(FID))
    return rows.withColumn("place", place).where(F.col("place") <= most)


def combination_risk(farms: DataFrame, k: int, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Per year and non-empty subset of ``attributes``: farms, unique_farms and farms_below_k.

    ``farms`` has ``_fid``, ``_yr`` and the attributes; null counts as a value. A farm with several rows a
    year has several combinations and counts once, by its rarest. A combination that k farms share exposes none
    of them, however many more there are, so no more than k farms of each are carried on.
    """
    def included(i: int):
        return F.col("subset").bitwiseAND(1 << i) != 0

    enough = max(k, 2)
    combination = F.struct(*[F.when(included(i), F.col(name)).alias(name) for i, name in enumerate(attributes)])
    held = (
        some_farms(farms.select(*KEYS, *attributes), [YR, *attributes], enough)
        .withColumn("subset", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(attributes) - 1))))
        .select(*KEYS, "subset", combination.alias("combination"))
    )
    cell = [YR, "subset", "combination"]
    exposed = (
        some_farms(held, cell, enough).withColumn("sharing", F.max("place").over(Window.partitionBy(*cell)))
        .where(F.col("sharing") < enough)
        .groupBy(YR, "subset", FID).agg(F.min("sharing").alias("sharing"))
        .groupBy(YR, "subset").agg(
            F.count_if(F.col("sharing") == 1).alias("unique_farms"), F.count_if(F.col("sharing") < k).alias("farms_below_k"))
    )
    years = farms.select(*KEYS).distinct().groupBy(YR).agg(F.count(F.lit(1)).alias("farms"))
    subsets = years.withColumn("subset", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(attributes) - 1))))
    names = F.concat_ws("+", *[F.when(included(i), F.lit(name)) for i, name in enumerate(attributes)])
    return subsets.join(exposed, [YR, "subset"], "left").fillna(0, ["unique_farms", "farms_below_k"]).select(
        F.col(YR).alias("year"), names.alias("attributes"), "farms", "unique_farms", "farms_below_k")


def reidentification_risk_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                              min_year: int = config.DEFAULT_MIN_YEAR, k: int = 5) -> DataFrame:
    """How many inspected farms each combination of register attributes singles out, per year.

    ``secret`` is accepted like everywhere in the panel; no count depends on it.
    """
    inspected = panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year).select(*KEYS)
    register = read_table(spark, base_dir, "farm_structure").where(F.col("jahr") >= min_year)
    register = panel.structure_frame(register).select(*KEYS, *ATTRIBUTES)
    # Sorted, as the register's files are far smaller than its rows in memory, where a broadcast would hold them.
    farms = inspected.where(F.col(FID).isNotNull()).distinct().join(register.hint("merge"), KEYS, "left")
    return combination_risk(farms, k)
