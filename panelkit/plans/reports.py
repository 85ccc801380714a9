"""Data-quality reports: what the preparation would lose, multiply or silently turn into nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import config
from panelkit.functions import clean
from panelkit.functions import sql_rules as R
from panelkit.functions.keys import composite_key
from panelkit.operators.combine import mark_membership, union_sources
from panelkit.plans import panel
from panelkit.plans.operator_jobs import PREPARED_INSPECTIONS_SQL
from panelkit.plans.panel import FID, YR
from panelkit.plans.workspace import job_dir
from panelkit.sources.tables import read_table


def validate_extract_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per extract and required column: whether the column exists under exactly that name.

    Only the Parquet footers are read.
    """
    rows = []
    for table, required in config.REQUIRED_COLUMNS.items():
        have = set(read_table(spark, base_dir, table).columns)
        rows += [(table, c, c in have) for c in dict.fromkeys(required)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def orphan_nutrient_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nutrient keys (cantonal id, year) with no register row, and how many nutrient rows carry them."""
    nf = read_table(spark, base_dir, "nutrient_flows").select("kt_id_b", "jahr")
    fs = read_table(spark, base_dir, "farm_structure").select("kt_id_b", "jahr")
    orphans = nf.join(fs, ["kt_id_b", "jahr"], "left_anti")
    return orphans.groupBy("kt_id_b", "jahr").agg(F.count(F.lit(1)).alias("rows"))


def source_coverage_by_year(spark: SparkSession, base_dir: str, secret: str | None = None,
                            min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Per inspection year: records, and how many of them find a row in each source.

    Records are counted per farm-year before the joins, so the many without a farm id are one row a year,
    and each source is reduced to its distinct farm-years. All five joins share the partitioning on
    (farm id, year). ``secret`` is accepted like everywhere in the panel; no count depends on it.
    """
    frame = panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year)
    frame = frame.groupBy(FID, YR).agg(F.count(F.lit(1)).alias("records"))

    def keys(*tables):
        parts = [read_table(spark, base_dir, t).where(F.col("jahr") >= F.lit(min_year)).select(F.col("bbs_id").alias(FID), F.col("jahr").alias(YR))
                 for t in tables]
        return union_sources(*parts)

    sources = {
        "with_structure": keys("farm_structure"),
        "with_milk": keys("milk_deliveries"),
        "with_area": keys("land_area"),
        "with_crops": keys("crop_areas"),
        "with_animals": keys("animals_yearround", "animals_summering"),
    }
    for flag, k in sources.items():
        frame = mark_membership(frame, k, [FID, YR], flag)
    return frame.groupBy(F.col(YR).alias("year")).agg(
        F.sum("records").alias("records"),
        *[F.sum(F.when(F.col(flag), F.col("records")).otherwise(0)).alias(flag) for flag in sources],
    )


def panel_quality_summary(spark: SparkSession, base_dir: str, min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Per extract: rows read, and how many of them reach the panel, lack a usable key or date, or go unused.

    Every extract has a row, also an empty one. A row counts in the first column that applies: bad date,
    bad key, joined, unused. Only a farm-year's first milk record can join. Extracts are counted per key
    before the joins, so a key that many rows share is one row there.
    """
    date = clean.parse_date(clean.clean_text("kontrolldatum"))
    rows = F.count(F.lit(1))
    inspections = read_table(spark, base_dir, "inspections")
    records = inspections.select(
        F.lit("inspections").alias("extract"), F.lit(1).alias("rows"),
        F.when(date.isNull(), "bad_date").when(F.col("agis_nummer").isNull(), "bad_key")
        .when(F.year(date) >= min_year, "joined").alias("outcome"),
    ).groupBy("extract", "outcome").agg(F.sum("rows").alias("rows"))

    inspected = (
        panel.inspections_frame(inspections, min_year).select(FID, YR).where(F.col(FID).isNotNull()).distinct()
        .withColumn("inspected", F.lit(True))
    )
    by_farm = [name for name in config.TABLES if name not in ("inspections", "nutrient_flows")]
    farm_years = union_sources(*[
        read_table(spark, base_dir, name).select(F.lit(name).alias("extract"), F.col("bbs_id").alias(FID), F.col("jahr").alias(YR))
        for name in by_farm
    ]).groupBy("extract", FID, YR).agg(rows.alias("rows")).join(inspected, [FID, YR], "left")
    joining = F.when(F.col("extract") == "milk_deliveries", F.lit(1)).otherwise(F.col("rows"))
    farm_years = farm_years.withColumn("joining", F.when(F.col("inspected"), joining).otherwise(0)).select(
        "extract", F.inline(F.array(
            F.struct(F.when(F.col(FID).isNull() | F.col(YR).isNull(), "bad_key").alias("outcome"),
                     (F.col("rows") - F.col("joining")).alias("rows")),
            F.struct(F.lit("joined").alias("outcome"), F.col("joining").cast("long").alias("rows")),
        )))

    cantonal = [F.trim("kt_id_b").alias("kt"), F.col("jahr").alias(YR)]
    register = (
        read_table(spark, base_dir, "farm_structure").select(*cantonal, F.col("bbs_id").alias(FID)).distinct()
        .join(inspected, [FID, YR], "left")
        .groupBy("kt", YR).agg(F.max(F.coalesce("inspected", F.lit(False))).alias("inspected"))
    )
    nutrients = read_table(spark, base_dir, "nutrient_flows").select(*cantonal).groupBy("kt", YR).agg(rows.alias("rows"))
    nutrients = nutrients.join(register, ["kt", YR], "left").select(
        F.lit("nutrient_flows").alias("extract"),
        F.when(F.col("inspected").isNull(), "bad_key").when(F.col("inspected"), "joined").alias("outcome"), "rows",
    )

    def total(outcome: str):
        return F.sum(F.when(F.col("outcome") == outcome, F.col("rows")))

    counts = union_sources(records, farm_years, nutrients).groupBy("extract").agg(
        F.sum("rows").alias("rows_read"), total("joined").alias("rows_joined"), total("bad_key").alias("rows_bad_key"),
        total("bad_date").alias("rows_bad_date"),
        F.sum(F.when(F.col("outcome").isNull(), F.col("rows"))).alias("rows_unused"),
    )
    extracts = spark.createDataFrame([(name,) for name in config.TABLES], "extract string")
    return extracts.join(counts, "extract", "left").fillna(0)


QUARANTINE_REASONS = ("bad_date", "no_farm_id", "bad_result")


def quarantine_reason(df: DataFrame):
    """The first reason an inspection row cannot be used, or null."""
    return (
        F.when(clean.parse_date(clean.clean_text("kontrolldatum")).isNull(), F.lit("bad_date"))
        .when(F.col("agis_nummer").isNull(), F.lit("no_farm_id"))
        .when(clean.label_levels("current_percent_fail").isNull(), F.lit("bad_result"))
    )


def quarantine_inspection_rows(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Inspection rows the preparation cannot use, with the reason, written to their own table."""
    insp = read_table(spark, base_dir, "inspections")
    bad = insp.select(*config.INSPECTION_COLUMNS, quarantine_reason(insp).alias("reason")).where(
        F.col("reason").isNotNull())
    target = path or job_dir(spark, "quarantine_inspection_rows", base_dir) + "/table"
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def join_fanout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys repeated in sources meant to hold one row per key, with their row counts."""
    def repeated(source, df, parts):
        return (
            df.select(composite_key(*parts).alias("key_text"))
            .groupBy("key_text").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(source).alias("source"), "key_text", "rows")
        )

    t = {n: read_table(spark, base_dir, n) for n in
         ("farm_structure", "nutrient_flows", "land_area", "animals_yearround", "animals_summering")}
    animals = union_sources(t["animals_yearround"].select("bbs_id", "jahr"),
                            t["animals_summering"].select("bbs_id", "jahr"))
    return union_sources(
        repeated("farm_structure", t["farm_structure"], ["bbs_id", "jahr"]),
        repeated("nutrient_flows", t["nutrient_flows"], ["kt_id_b", "jahr"]),
        repeated("land_area", t["land_area"], ["bbs_id", "jahr"]),
        repeated("animals", animals, ["bbs_id", "jahr"]),
    )


def unparseable_values_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number-text values that do not read as numbers, per table and column, with their row counts.

    Values are grouped map-side per (table, column, value) before the shuffle.
    """
    parts = []
    for table, columns in config.NUMBER_TEXT_COLUMNS.items():
        df = read_table(spark, base_dir, table)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
                          for c in columns])
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(cells)))
    cells = union_sources(*parts)
    bad = cells.where(F.col("raw_value").isNotNull() & clean.parse_numeric("raw_value").isNull())
    return bad.groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def unmapped_crops_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crop names matching no crop group, with their row counts and readable hectares."""
    crops = read_table(spark, base_dir, "crop_areas")
    unmapped = crops.where(clean.recode_values("kultur", config.CROP_GROUPS).isNull())
    return unmapped.groupBy("kultur").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(clean.parse_numeric("ha")).alias("hectares"))


# ---- equivalent SQL (DuckDB, tables registered under their names) -----------------------------------------

ORPHAN_NUTRIENT_KEYS_SQL = (
    "SELECT kt_id_b, jahr, count(*) AS rows FROM nutrient_flows n WHERE NOT EXISTS (SELECT 1 FROM farm_structure s "
    "WHERE s.kt_id_b = n.kt_id_b AND s.jahr = n.jahr) GROUP BY kt_id_b, jahr")

_COVERAGE = {
    "with_structure": "farm_structure", "with_milk": "milk_deliveries", "with_area": "land_area",
    "with_crops": "crop_areas",
}
SOURCE_COVERAGE_BY_YEAR_SQL = (
    f"WITH p AS ({PREPARED_INSPECTIONS_SQL}), a AS (SELECT bbs_id, jahr FROM animals_yearround UNION ALL "
    "SELECT bbs_id, jahr FROM animals_summering) SELECT year, count(*) AS records, "
    + ", ".join(f"CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM {t} x WHERE x.bbs_id = p.agis_nummer AND x.jahr = p.year) "
                f"THEN 1 ELSE 0 END) AS BIGINT) AS {flag}" for flag, t in _COVERAGE.items())
    + ", CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM a x WHERE x.bbs_id = p.agis_nummer AND x.jahr = p.year) "
    "THEN 1 ELSE 0 END) AS BIGINT) AS with_animals FROM p GROUP BY year")

QUARANTINE_INSPECTION_ROWS_SQL = (
    "SELECT * FROM (SELECT *, CASE WHEN " + R.date(R.text("kontrolldatum")) + " IS NULL THEN 'bad_date' "
    "WHEN agis_nummer IS NULL THEN 'no_farm_id' WHEN " + R.label("current_percent_fail") + " IS NULL "
    "THEN 'bad_result' END AS reason FROM inspections) WHERE reason IS NOT NULL")

JOIN_FANOUT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, key_text, count(*) AS rows FROM (SELECT {R.key_text(*parts)} AS key_text "
    f"FROM {table}) GROUP BY key_text HAVING count(*) > 1"
    for source, table, parts in (
        ("farm_structure", "farm_structure", ("bbs_id", "jahr")),
        ("nutrient_flows", "nutrient_flows", ("kt_id_b", "jahr")),
        ("land_area", "land_area", ("bbs_id", "jahr")),
        ("animals", "(SELECT bbs_id, jahr FROM animals_yearround UNION ALL SELECT bbs_id, jahr FROM animals_summering)",
         ("bbs_id", "jahr")),
    ))

UNPARSEABLE_VALUES_REPORT_SQL = (
    "SELECT table_name, column_name, raw_value, count(*) AS rows FROM ("
    + " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS raw_value FROM {t}"
                         for t, cols in config.NUMBER_TEXT_COLUMNS.items() for c in cols)
    + ") WHERE raw_value IS NOT NULL AND " + R.number("raw_value") + " IS NULL GROUP BY table_name, column_name, raw_value")

UNMAPPED_CROPS_REPORT_SQL = (
    "SELECT kultur, count(*) AS rows, sum(" + R.number("ha") + ") AS hectares FROM crop_areas WHERE "
    + R.recode("kultur", config.CROP_GROUPS) + " IS NULL GROUP BY kultur")
