"""Releasing inspection results with attributes so coarse that every combination covers at least k farms.

Each attribute has levels from its exact value to ``*``. A coarser level merges combinations and never splits
them, so the records to suppress can only become fewer. The finest allowed level of the most important attribute
is therefore found with all others at their coarsest, then that of the next one, and so on: a walk through the
lattice of schemes with one pass over the data for each attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.keys import resolve_secret
from panelkit.plans import panel
from panelkit.plans.panel import FID, YR
from panelkit.plans.workspace import shared_dir
from panelkit.sources.tables import read_table

ATTRIBUTES = ("canton", "zone", "farmType", "legalForm", "farmerBirthYear", "foundingYear")


def levels(name: str, years: Sequence[str] = tuple(config.STRUCTURE_YEARS.values())) -> list[Column]:
    """An attribute from fine to coarse. Years go by ten and by twenty; a null stays one below the last level."""
    value = F.col(name).cast("string")
    if name not in years:
        return [value, F.lit("*")]

    def span(size: int) -> Column:
        first = F.floor(F.col(name) / size) * size
        return F.concat(first.cast("string"), F.lit("-"), (first + size - 1).cast("string"))

    return [value, span(10), span(20), F.lit("*")]


def suppressed(farms: DataFrame, attributes: Sequence[str], schemes: list[list[int]], k: int) -> list[int]:
    """How many records each scheme suppresses. ``farms`` counts the records of each farm, year and combination."""
    coarse = [F.struct(*[levels(name)[level].alias(name) for name, level in zip(attributes, scheme)]) for scheme in schemes]
    rows = farms.select("farm", "year", "records", F.posexplode(F.array(*coarse)).alias("scheme", "values"))
    small = rows.groupBy("scheme", "year", "values").agg(F.sum("records").alias("records"), F.count_distinct("farm").alias("farms"))
    lost = {r["scheme"]: r["lost"] for r in small.where(F.col("farms") < k).groupBy("scheme").agg(F.sum("records").alias("lost")).collect()}
    return [lost.get(i, 0) for i in range(len(schemes))]


def finest_scheme(farms: DataFrame, attributes: Sequence[str], k: int, max_suppressed: float) -> list[int] | None:
    """One level per attribute, or nothing if even the coarsest scheme suppresses more than ``max_suppressed``."""
    most = max_suppressed * (farms.agg(F.sum("records")).first()[0] or 0)
    top = [len(levels(name)) - 1 for name in attributes]
    chosen: list[int] = []
    for i in range(len(attributes)):
        schemes = [[*chosen, level, *top[i + 1 :]] for level in range(top[i] + 1)]
        allowed = [scheme for scheme, lost in zip(schemes, suppressed(farms, attributes, schemes, k)) if lost <= most]
        if not allowed:
            return None
        chosen.append(allowed[0][i])
    return chosen


def anonymous_release(records: DataFrame, attributes: Sequence[str], k: int, max_suppressed: float) -> DataFrame:
    """``records`` (farm, year, ``attributes`` and others) with coarse attributes and without the farm.

    Records whose year and attributes together cover fewer than ``k`` farms are left out. Without a scheme that
    keeps enough of them, and for an empty table, there are no rows.
    """
    shared_dir(records.sparkSession)
    farms = records.groupBy("farm", "year", *attributes).agg(F.count(F.lit(1)).alias("records")).checkpoint()
    scheme = finest_scheme(farms, attributes, k, max_suppressed)
    coarse = {name: levels(name)[level] for name, level in zip(attributes, scheme or [0] * len(attributes))}
    released = records.withColumns(coarse).drop("farm")
    if scheme is None:
        return released.limit(0)
    keys = ["year", *attributes]
    safe = farms.withColumns(coarse).groupBy(*keys).agg(F.count_distinct("farm").alias("farms")).where(F.col("farms") >= k)
    safe = safe.select(*[F.col(c).alias(f"_{c}") for c in keys])
    same = [released[c].eqNullSafe(safe[f"_{c}"]) for c in keys]
    return released.join(safe, same, "left_semi")


def k_anonymous_panel_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                          min_year: int = config.DEFAULT_MIN_YEAR, k: int = 5, max_suppressed: float = 0.05,
                          attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Inspection results with farm attributes, of which every combination covers at least ``k`` farms.

    ``attributes`` go by importance: the first keeps the finest level. ``secret`` must be valid like everywhere
    in the panel; no result depends on it.
    """
    resolve_secret(secret, spark=spark)
    records = panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year).where(F.col(FID).isNotNull())
    register = panel.structure_frame(read_table(spark, base_dir, "farm_structure")).select(FID, YR, *attributes)
    joined = records.join(register, [FID, YR], "left").withColumnRenamed(FID, "farm")
    released = anonymous_release(joined.select("farm", "year", *attributes, "theme", "result", "previous"), attributes, k, max_suppressed)
    return released.select("year", *attributes, "theme", "result", "previous")
