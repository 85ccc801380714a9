"""How far the measures of the panel have shifted from one year to the next.

Each year leaves a small summary per measure: its quantiles, from Spark's mergeable sketches, and its counts. Two
years are compared by their summaries alone, so a new delivery is read once and earlier ones not again.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelkit import config
from panelkit.plans import panel
from panelkit.plans.stage_jobs import load_tables
from panelkit.plans.workspace import shared_dir

#: Steps between the quantiles of a summary. A share read from them is off by one step at most, so a shift by two.
STEPS = 512


def summarise(records: DataFrame) -> DataFrame:
    """One row per year and double column: measure, records, missing (null or NaN) and the quantiles of the rest,
    null if there are none."""
    grid = [i / STEPS for i in range(STEPS + 1)]
    parts = []
    for name in (c for c, kind in records.dtypes if kind == "double"):
        value = F.when(~F.isnan(name), F.col(name))
        parts.append(F.struct(
            F.lit(name).alias("measure"), (F.count(F.lit(1)) - F.count(value)).alias("missing"),
            F.percentile_approx(value, grid, 20 * STEPS).alias("quantiles")))
    years = records.groupBy("year").agg(F.count(F.lit(1)).alias("records"), F.array(*parts).alias("parts"))
    return years.select("year", "records", F.inline("parts"))


def stored_summaries(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.parquet(store)
    except AnalysisException:
        return None


def add_years(records: DataFrame, store: str) -> DataFrame:
    """Summarise the years of ``records`` that ``store`` lacks, add them to it and return all summaries."""
    stored = stored_summaries(records.sparkSession, store)
    if stored is not None:
        records = records.where(~F.col("year").isin([r[0] for r in stored.select("year").distinct().collect()]))
    summarise(records).coalesce(1).write.mode("append").partitionBy("year").parquet(store)
    return stored_summaries(records.sparkSession, store)


@F.pandas_udf(DoubleType())
def largest_gap(a: pd.Series, b: pd.Series) -> pd.Series:
    """The largest distance between two distribution functions, each given by its quantiles."""

    def gap(x: np.ndarray | None, y: np.ndarray | None) -> float | None:
        if x is None or y is None:
            return None
        at = np.concatenate([x, y])
        return float(np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max())

    return pd.Series([gap(x, y) for x, y in zip(a, b)], dtype="float64")


def shifts(summaries: DataFrame) -> DataFrame:
    """(measure, year, records, missing_share, shift) for each year whose year before is summarised too."""
    before = summaries.select("measure", (F.col("year") + 1).alias("year"), F.col("quantiles").alias("earlier"))
    return summaries.join(before, ["measure", "year"]).select(
        "measure", "year", "records", (F.col("missing") / F.col("records")).alias("missing_share"),
        F.when(F.col("quantiles").isNotNull() & F.col("earlier").isNotNull(), largest_gap("quantiles", "earlier")).alias("shift"))


def panel_drift_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                    min_year: int = config.DEFAULT_MIN_YEAR, store: str | None = None) -> DataFrame:
    """The shift of every measure of the panel against the year before, from 0 (same) to 1 (no overlap).

    ``store`` is the folder with the summaries of earlier deliveries; years that it holds are not read again. By
    default every run starts a new one. ``secret`` is accepted like everywhere in the panel; no shift depends on it.
    """
    store = store or f"{shared_dir(spark)}/panelkit/panel_drift/{uuid4().hex}"
    return shifts(add_years(panel.panel_frame(load_tables(spark, base_dir), min_year), store)).select(
        "measure", F.col("year").cast("int").alias("year"), "records", "missing_share", "shift")
