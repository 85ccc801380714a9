"""How strongly each farm and inspection attribute drives the risk of failing, all others held equal."""

from __future__ import annotations

from math import exp

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.clean import FALSE_TOKENS, TRUE_TOKENS
from panelkit.operators.rows import complete_cases
from panelkit.plans import panel
from panelkit.plans.stage_jobs import load_tables
from panelkit.plans.workspace import shared_dir

CATEGORIES = ("previous", "theme", "canton", "zone", "farmType", "organic")
MEASURES = ("LN", "milk", "grassArea", "cattle")


def driver_effects(records: DataFrame, penalty: float) -> DataFrame:
    """One row per level of each category and one per measure: driver, level, records, fails, odds_ratio.

    A ridge-penalised logistic regression of failing on all levels and the standardised measures; only the
    intercept is free of the penalty. Rows that miss the result or a driver are left out. Without any row
    the measures stand alone, with an odds ratio of 1. Only the levels and their effects reach the driver.
    """
    if not penalty > 0:
        raise ValueError("the penalty must be positive: without it the effects of levels are not determined")
    shared_dir(records.sparkSession)
    rows = complete_cases(records.select("result", *CATEGORIES, *MEASURES)).checkpoint()
    spread = rows.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    effects = [(name, "", 1.0) for name in MEASURES]
    if spread[0] is not None:
        scaled = {
            name: (F.col(name) - spread[f"avg_{name}"]) / (spread[f"stddev_pop_{name}"] or 1.0) for name in MEASURES
        }
        codes, flags = [f"{name}_code" for name in CATEGORIES], [f"{name}_flags" for name in CATEGORIES]
        fitted = Pipeline(stages=[
            StringIndexer(inputCols=list(CATEGORIES), outputCols=codes),
            OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=[*flags, *MEASURES], outputCol="features"),
            LogisticRegression(regParam=penalty, standardization=False, maxIter=1000, tol=1e-12),
        ]).fit(rows.withColumns(scaled).withColumn("label", (F.col("result") == "Fail").cast("double")))
        levels = [(name, level) for name, labels in zip(CATEGORIES, fitted.stages[0].labelsArray) for level in labels]
        drivers = [*levels, *[(name, "") for name in MEASURES]]
        effects = [(*driver, exp(b)) for driver, b in zip(drivers, fitted.stages[-1].coefficients.toArray())]

    held = [F.struct(F.lit(name).alias("driver"), F.col(name).alias("level")) for name in CATEGORIES]
    held += [F.struct(F.lit(name).alias("driver"), F.lit("").alias("level")) for name in MEASURES]
    counts = rows.select("result", F.inline(F.array(*held))).groupBy("driver", "level").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("result") == "Fail").alias("fails"))
    ratios = records.sparkSession.createDataFrame(effects, "driver string, level string, odds_ratio double")
    return ratios.join(counts, ["driver", "level"], "left").fillna(0, ["records", "fails"]).select(
        "driver", "level", "records", "fails", "odds_ratio")


def risk_driver_effects_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                            min_year: int = config.DEFAULT_MIN_YEAR, penalty: float = 0.001) -> DataFrame:
    """The drivers of failed inspections over the whole panel, as odds ratios.

    ``secret`` is accepted like everywhere in the panel; no effect depends on it.
    """
    organic = F.when(F.col("organic").isin(*TRUE_TOKENS, "1"), "true").when(F.col("organic").isin(*FALSE_TOKENS, "0"), "false")
    return driver_effects(panel.panel_frame(load_tables(spark, base_dir), min_year).withColumn("organic", organic), penalty)
