"""What is known of a farm at an inspection: its earlier visits, its latest register state, and how long it
goes without failing again.

A farm's visits are first reduced to one row per day, and its register to one row per year. Only these short
lists are put in order, so a farm with very many records costs no more there than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.keys import resolve_secret
from panelkit.plans import panel
from panelkit.plans.operator_jobs import PREPARED_INSPECTIONS_SQL
from panelkit.plans.panel import FID, YR
from panelkit.plans.stage_jobs import _P_COLS, PREPARED_STRUCTURE_SQL
from panelkit.sources.tables import read_table

HISTORY = ("earlier_visits", "failed_visits", "days_since_visit", "days_since_fail", "last_in_theme")


def with_history(records: DataFrame, known: DataFrame) -> DataFrame:
    """``records`` with what the earlier rows of ``known`` say of the same farm; both carry a farm id.

    ``Fail`` sorts before ``Pass``, so the least result of a day is its worst.
    """
    farm = Window.partitionBy(FID).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    visits = known.groupBy(FID, "date").agg(F.min("result").alias("worst")).select(
        FID, "date",
        F.count("date").over(farm).alias("earlier_visits"),
        F.count_if(F.col("worst") == "Fail").over(farm).alias("failed_visits"),
        F.date_diff("date", F.max("date").over(farm)).alias("days_since_visit"),
        F.date_diff("date", F.max(F.when(F.col("worst") == "Fail", F.col("date"))).over(farm)).alias("days_since_fail"),
    )
    theme = Window.partitionBy(FID, "theme").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    themes = known.where("theme IS NOT NULL").groupBy(FID, "theme", "date").agg(F.min("result").alias("worst")).select(
        FID, "theme", "date", F.last("worst", ignorenulls=True).over(theme).alias("last_in_theme"))
    return records.join(visits, [FID, "date"], "left").join(themes, [FID, "theme", "date"], "left")


def inspection_history_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                           min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Prepared inspection records with the farm's earlier visits, also those before ``min_year``.

    Rows of the same day are no history. Records without a farm id have none.
    """
    key = resolve_secret(secret, spark=spark)
    inspections = read_table(spark, base_dir, "inspections")
    known = panel.inspections_frame(inspections, 0).where(F.col(FID).isNotNull())
    frame = panel.enrich_known_farms(panel.inspections_frame(inspections, min_year), lambda records: with_history(records, known))
    return panel.with_pseudonyms(frame, key).select(*panel.INSPECTION_OUTPUT, *HISTORY)


def with_latest_state(records: DataFrame, register: DataFrame) -> DataFrame:
    """``records`` with the register rows of the farm's latest year that is not after theirs."""
    years = register.groupBy(FID).agg(F.collect_set(YR).alias("years"))  # calendar years, so a short list
    asked = records.select(FID, YR).distinct().join(years, FID)
    met = asked.select(FID, YR, F.array_max(F.filter("years", lambda year: year <= F.col(YR))).alias("register_year"))
    states = met.join(register.withColumnRenamed(YR, "register_year"), [FID, "register_year"])
    return records.join(states, [FID, YR], "left")


def latest_register_state_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                              min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Prepared inspection records with the farm's latest register state known in their year.

    Several register rows of that year multiply a record. A record without an earlier register row stays once,
    with nulls.
    """
    key = resolve_secret(secret, spark=spark)
    register = panel.structure_frame(read_table(spark, base_dir, "farm_structure")).drop(panel.KT)
    records = panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year)
    frame = panel.enrich_known_farms(records, lambda known: with_latest_state(known, register))
    return panel.with_pseudonyms(frame, key).select(*panel.INSPECTION_OUTPUT, "register_year", *config.STRUCTURE_OUTPUT)


def failure_free_spells(visits: DataFrame) -> DataFrame:
    """(after, days, failed) for each visit that has a later one: its outcome, the days until the farm fails again
    or is seen last, and which of both. ``visits`` holds farm, date and result, repeats included."""
    later = Window.partitionBy(FID).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = visits.groupBy(FID, "date").agg(F.min("result").alias("after")).select(
        "after", "date", F.max("date").over(later).alias("last"),
        F.min(F.when(F.col("after") == "Fail", F.col("date"))).over(later).alias("fail"))
    return days.where("last IS NOT NULL").select(
        "after", F.date_diff(F.coalesce("fail", "last"), "date").alias("days"), F.col("fail").isNotNull().alias("failed"))


def survival(spells: DataFrame) -> DataFrame:
    """The product-limit estimate per outcome: one row for each length at which a spell ends in failure."""
    lengths = spells.groupBy("after", "days").agg(F.count(F.lit(1)).alias("spells"), F.count_if("failed").alias("fails"))
    by_length = Window.partitionBy("after").orderBy("days")  # a row per length, so at most the days on record
    at_least = Window.partitionBy("after").orderBy(F.desc("days"))
    return (
        lengths.withColumn("at_risk", F.sum("spells").over(at_least)).where("fails > 0")
        .withColumn("survival", F.product(1 - F.col("fails") / F.col("at_risk")).over(by_length))
        .select("after", "days", "at_risk", "fails", "survival")
    )


def time_to_next_failure_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                             min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """How long farms go without failing again, after a passed and after a failed visit.

    ``secret`` is accepted like everywhere in the panel; no estimate depends on it.
    """
    records = panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year)
    return survival(failure_free_spells(records.where(F.col(FID).isNotNull() & F.col("result").isNotNull())))


# ---- equivalent SQL (DuckDB); the first two call the pseudonym function ----------------------------------

_ALL_YEARS = PREPARED_INSPECTIONS_SQL.rsplit(" WHERE ", 1)[0]
_EARLIER = "h.agis_nummer = p.agis_nummer AND h.date < p.date"
INSPECTION_HISTORY_SQL = f"""
WITH p AS ({PREPARED_INSPECTIONS_SQL}), days AS (
    SELECT agis_nummer, date, min(result) AS worst FROM ({_ALL_YEARS}) WHERE date IS NOT NULL GROUP BY ALL
), themes AS (
    SELECT agis_nummer, theme, date, min(result) AS worst FROM ({_ALL_YEARS})
    WHERE date IS NOT NULL AND result IS NOT NULL GROUP BY ALL
)
SELECT {_P_COLS},
    CASE WHEN agis_nummer IS NOT NULL THEN (SELECT count(*) FROM days h WHERE {_EARLIER}) END AS earlier_visits,
    CASE WHEN agis_nummer IS NOT NULL THEN (SELECT count(*) FROM days h WHERE {_EARLIER} AND worst = 'Fail') END AS failed_visits,
    CAST(p.date - (SELECT max(h.date) FROM days h WHERE {_EARLIER}) AS INTEGER) AS days_since_visit,
    CAST(p.date - (SELECT max(h.date) FROM days h WHERE {_EARLIER} AND worst = 'Fail') AS INTEGER) AS days_since_fail,
    (SELECT arg_max(h.worst, h.date) FROM themes h WHERE {_EARLIER} AND h.theme = p.theme) AS last_in_theme
FROM p"""

LATEST_REGISTER_STATE_SQL = f"""
WITH p AS (
    SELECT *, (SELECT max(jahr) FROM farm_structure f WHERE f.bbs_id = q.agis_nummer AND f.jahr <= q.year) AS register_year
    FROM ({PREPARED_INSPECTIONS_SQL}) q
)
SELECT {_P_COLS}, p.register_year, {", ".join(f"s.{c}" for c in config.STRUCTURE_OUTPUT)}
FROM p LEFT JOIN ({PREPARED_STRUCTURE_SQL}) s ON s.bbs_id = p.agis_nummer AND s.jahr = p.register_year"""

TIME_TO_NEXT_FAILURE_SQL = f"""
WITH visits AS (
    SELECT agis_nummer, date, min(result) AS after FROM ({PREPARED_INSPECTIONS_SQL})
    WHERE agis_nummer IS NOT NULL AND result IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT v.after, min(l.date) FILTER (l.after = 'Fail') AS fail, coalesce(fail, max(l.date)) - v.date AS days
    FROM visits v JOIN visits l ON l.agis_nummer = v.agis_nummer AND l.date > v.date GROUP BY v.agis_nummer, v.date, v.after
), lengths AS (
    SELECT after, days, count(fail) AS fails, sum(count(*)) OVER (PARTITION BY after ORDER BY days DESC) AS at_risk
    FROM spells GROUP BY after, days
)
SELECT after, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, fails,
       product(1 - fails / at_risk) OVER (PARTITION BY after ORDER BY days) AS survival
FROM lengths WHERE fails > 0"""
