"""Filling missing measures of the farm register with estimates and honest intervals.

Measures differ between farms far more than between the years of one farm, and by factors rather than amounts. A
missing value is therefore estimated from the mean logarithm of the farm's other years, or of farms of the same type
and zone if it has none. How far such an estimate is off is learned by hiding each shown value from its own
estimate; the spread of these errors, by the number of years an estimate rests on, gives the interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.plans import panel
from panelkit.plans.panel import FID, YR
from panelkit.plans.workspace import shared_dir

MEASURES = tuple(config.STRUCTURE_MEASURES.values())
MOST_YEARS = 5  # estimates from more years are about equally good


def farm_years(register: DataFrame) -> DataFrame:
    """One row per farm, year and measure: its shown value, if any, the mean of several, and its peers' name."""
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in MEASURES])
    rows = register.select(FID, YR, F.concat_ws("/", "farmType", "zone").alias("peers"), F.inline(values))
    return rows.groupBy(FID, YR, "measure").agg(F.avg("value").alias("value"), F.min("peers").alias("peers"))


def estimates(years: DataFrame, coverage: float = 0.9) -> DataFrame:
    """(farm, year, measure, estimate, low, high) for the rows of :func:`farm_years` without a value.

    A farm that only shows zeros is expected to stay at 0. Where a measure has no positive value at all, the
    estimate is 1, within the widest interval.
    """
    farm = Window.partitionBy(FID, "measure")  # a row per year
    log = F.when(F.col("value") > 0, F.log("value"))
    rows = years.withColumn("log", log).withColumns({
        "own": F.count("log").over(farm) - F.col("log").isNotNull().cast("int"),
        "total": F.coalesce(F.sum("log").over(farm), F.lit(0.0)) - F.coalesce("log", F.lit(0.0)),
        "zeros": F.count_if(F.col("value") == 0).over(farm),
    })
    peers = years.withColumn("log", log).groupBy("measure", "peers").agg(F.avg("log").alias("of_peers"))
    overall = years.withColumn("log", log).groupBy("measure").agg(F.avg("log").alias("of_all"))
    rows = rows.join(peers, ["measure", "peers"], "left").join(overall, "measure", "left").withColumns({
        "years": F.least("own", F.lit(MOST_YEARS)),
        "centre": F.when(F.col("own") > 0, F.col("total") / F.col("own")).otherwise(F.coalesce("of_peers", "of_all", F.lit(0.0))),
    })
    # Each shown value is also judged as if its farm had no other, so that such farms have an interval as well.
    tried = rows.where("log IS NOT NULL").select("measure", F.inline(F.array(
        F.struct("years", (F.col("log") - F.col("centre")).alias("error")),
        F.struct(F.lit(0).cast("long").alias("years"), (F.col("log") - F.coalesce("of_peers", "of_all")).alias("error")))))
    tail = (1 - coverage) / 2
    errors = tried.groupBy("measure", "years").agg(F.percentile_approx("error", [tail, 0.5, 1 - tail], 10_000).alias("error"))
    missing = rows.where("value IS NULL").withColumn("years", F.col("years").cast("long")).join(errors, ["measure", "years"], "left")
    low, middle, high = (F.exp(F.col("centre") + F.coalesce(F.col("error")[i], F.lit(wide))) for i, wide in enumerate((-3.0, 0.0, 3.0)))
    idle = (F.col("own") == 0) & (F.col("zeros") > 0)
    return missing.select(
        F.col(FID).alias("farm_id"), F.col(YR).alias("year"), "measure", F.when(idle, 0.0).otherwise(middle).alias("estimate"),
        F.when(idle, 0.0).otherwise(low).alias("low"), high.alias("high"))


def fill_missing_measures(structure: DataFrame, path: str) -> DataFrame:
    """The estimates for every farm-year of the register ``structure`` that shows no value of a measure.

    Also writes the filled register to ``path``: every row with its attributes, shown measures unchanged, and missing
    ones taken from another row of the farm-year or else estimated, which ``estimated`` lists. An empty register gives
    empty results.
    """
    shared_dir(structure.sparkSession)
    register = panel.structure_frame(structure).drop(panel.KT)
    years = farm_years(register).checkpoint()
    found = estimates(years).checkpoint()
    known = years.where("value IS NOT NULL").select(FID, YR, "measure", "value", F.lit(False).alias("guessed")).union(
        found.select("farm_id", "year", "measure", "estimate", F.lit(True)))
    wide = known.groupBy(FID, YR).agg(
        *[F.max(F.when(F.col("measure") == name, F.col("value"))).alias(f"_{name}") for name in MEASURES],
        F.array_sort(F.collect_set(F.when(F.col("guessed"), F.col("measure")))).alias("estimated"))
    filled = register.join(wide, [FID, YR]).withColumns({name: F.coalesce(name, f"_{name}") for name in MEASURES})
    filled.withColumnsRenamed({FID: "farm_id", YR: "year"}).select(
        "farm_id", "year", *config.STRUCTURE_OUTPUT, "estimated").write.mode("overwrite").parquet(path)
    return found
