"""Jobs that apply one operator or cleaning rule to an extract: the building blocks of the panel on real data.

Value-rule jobs (parse, label, recode, ...) return one row per distinct raw value, which is how the rule
is reviewed: a small table of every spelling in the data and what it becomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions import clean
from panelkit.functions import sql_rules as R
from panelkit.functions.keys import composite_key, resolve_secret
from panelkit.operators import columns as cols
from panelkit.operators import combine, reshape, rows, sampling
from panelkit.plans import panel
from panelkit.plans.panel import FID, YR
from panelkit.plans.workspace import shared_dir
from panelkit.sources.tables import read_table

AREA_COLUMNS = list(config.AREA_SHARES)
HOF_N, HOF_NEFF = "hofduenger_bilan_kg_nges", "hofduenger_bilan_kg_nverf"
REC_N, REC_NEFF = "recyclingduenger_bilan_kg_nges", "recyclingduenger_bilan_kg_nverf"


def _distinct(spark, base_dir, table, column):
    return read_table(spark, base_dir, table).select(column).distinct()


# ---- projections and filters -------------------------------------------------------------------------

def rename_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crop parcels with English column names; a missing source column fails."""
    mapping = {"bbs_id": "farm_id", "jahr": "year", "kultur": "crop", "ha": "ha_text"}
    return cols.rename_columns(read_table(spark, base_dir, "crop_areas"), mapping)


def keep_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register projected on an ordered list with a repeated name."""
    return cols.keep_columns(read_table(spark, base_dir, "farm_structure"), ["kanton", "jahr", "kanton", "bbs_id"])


def drop_columns_job(spark: SparkSession, base_dir: str, strict: bool = True) -> DataFrame:
    """Land area without the columns the panel does not use."""
    return cols.drop_columns(read_table(spark, base_dir, "land_area"), config.AREA_DROPPED, strict=strict)


def filter_min_year_job(spark: SparkSession, base_dir: str, min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Register rows from ``min_year`` on (numeric comparison; null years dropped)."""
    return rows.filter_min_year(read_table(spark, base_dir, "farm_structure"), min_year, "jahr")


def filter_theme_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                     min_year: int = config.DEFAULT_MIN_YEAR, theme: str = config.DEFAULT_THEME) -> DataFrame:
    """Prepared inspection records of one theme (exact match)."""
    key = resolve_secret(secret, spark=spark)
    frame = rows.filter_theme(panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year), theme)
    return panel.with_pseudonyms(frame, key).select(*panel.INSPECTION_OUTPUT)


def complete_cases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land-area rows without any null or NaN."""
    return rows.complete_cases(read_table(spark, base_dir, "land_area"))


def drop_constant_columns_job(spark: SparkSession, base_dir: str, canton: str = "BS", year: int = 2024) -> DataFrame:
    """Which register columns carry information within one canton and year: distinct counts and ``kept``."""
    fs = read_table(spark, base_dir, "farm_structure")
    subset = fs.where((F.col("kanton") == F.lit(canton)) & (F.col("jahr") == F.lit(year)))
    card = reshape.column_cardinality(subset)
    return card.withColumn("kept", F.col("distinct") >= 2)


# ---- value rules ---------------------------------------------------------------------------------------

def parse_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every inspection date spelling and the date it gives."""
    return _distinct(spark, base_dir, "inspections", "kontrolldatum").withColumn(
        "date", clean.parse_date("kontrolldatum"))


def extract_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every inspection date spelling and the calendar year of its date."""
    return _distinct(spark, base_dir, "inspections", "kontrolldatum").withColumn(
        "year", F.year(clean.parse_date("kontrolldatum")))


def parse_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every farmland text and the number it gives."""
    return _distinct(spark, base_dir, "farm_structure", "ha_ln").withColumn("value", clean.parse_numeric("ha_ln"))


def parse_integer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every founding-year text and the integer it gives."""
    return _distinct(spark, base_dir, "farm_structure", "gruendungsjahr").withColumn(
        "value", clean.parse_integer("gruendungsjahr"))


def sentinel_to_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every birth-year text and its integer, with 0 read as unknown."""
    return _distinct(spark, base_dir, "farm_structure", "jahrgang_bl").withColumn(
        "value", clean.sentinel_to_null(clean.parse_integer("jahrgang_bl")))


def binarize_outcome_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure fraction and its value rounded up."""
    return _distinct(spark, base_dir, "inspections", "current_percent_fail").withColumn(
        "outcome", clean.binarize_outcome("current_percent_fail"))


def label_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure fraction and its Pass/Fail label."""
    return _distinct(spark, base_dir, "inspections", "current_percent_fail").withColumn(
        "label", clean.label_levels("current_percent_fail"))


def combine_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of structure flags and their three-valued OR."""
    a, b = config.STRUCTURE_FLAGS
    pairs = read_table(spark, base_dir, "farm_structure").select(a, b).distinct()
    return pairs.withColumn("structures", clean.combine_flags(a, b))


def recode_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crop name and the crop group it maps to."""
    return _distinct(spark, base_dir, "crop_areas", "kultur").withColumn(
        "group", clean.recode_values("kultur", config.CROP_GROUPS))


def composite_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cantonal id and year of the register with its key text."""
    pairs = read_table(spark, base_dir, "farm_structure").select("kt_id_b", "jahr").distinct()
    return pairs.withColumn("key_text", composite_key("kt_id_b", "jahr"))


def fill_zero_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land area with missing shares as 0 (total keeps its nulls)."""
    la = read_table(spark, base_dir, "land_area").select("bbs_id", "jahr", "total", *AREA_COLUMNS)
    return la.fillna(0.0, subset=AREA_COLUMNS)


def scale_percent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land-area fractions in per cent."""
    la = read_table(spark, base_dir, "land_area").select("bbs_id", "jahr", *AREA_COLUMNS)
    return la.withColumns({c: F.col(c) * F.lit(100.0) for c in AREA_COLUMNS})


def share_of_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plant-available nitrogen as per cent of total nitrogen, for manure and recycled fertiliser."""
    nf = read_table(spark, base_dir, "nutrient_flows")
    return nf.select("kt_id_b", "jahr",
                     clean.share_of_total(HOF_NEFF, HOF_N).alias("hof_share"),
                     clean.share_of_total(REC_NEFF, REC_N).alias("rec_share"))


# ---- keys ----------------------------------------------------------------------------------------------

def assign_identifier_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                          secret_file: str | None = None) -> DataFrame:
    """Every register farm-year with its keyed farm-year pseudonym."""
    key = resolve_secret(secret, secret_file, spark=spark)
    pairs = read_table(spark, base_dir, "farm_structure").select("bbs_id", "jahr").distinct()
    return pairs.withColumn("ID", panel.farm_year_id("bbs_id", "jahr", key))


def pseudonymize_entity_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Every inspected farm id with its year-independent pseudonym."""
    key = resolve_secret(secret, spark=spark)
    ids = _distinct(spark, base_dir, "inspections", "agis_nummer")
    return ids.withColumn("farm", panel.farm_pseudonym("agis_nummer", key))


def encode_categories_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Levels of the register's categorical columns with 1-based codes in code-point order.

    ``secret`` is accepted like everywhere in the panel; no level depends on it.
    """
    frame = panel.structure_frame(read_table(spark, base_dir, "farm_structure"))
    return category_codes(frame, config.STRUCTURE_CATEGORY_OUTPUT)


def category_codes(df: DataFrame, columns, numeric: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """One row per column and distinct non-null value: the value as text and its 1-based sorted rank.

    Text sorts by code points; columns in ``numeric`` sort by value. Values are reduced to distinct
    (column, level) pairs map-side. Ranks are computed without gathering a column in one task: the
    levels are range-partitioned in sort order, each range is counted (a table of at most
    ``columns x partitions`` rows), and a level's code is the count of the ranges before it plus its
    position within its own range.
    """
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`").cast("string").alias("level"),
            (F.col(f"`{c}`").cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
        )
        for c in columns
    ]
    levels = df.select(F.inline(F.array(*entries))).where(F.col("level").isNotNull()).distinct()
    order = [F.col("column_name"), F.col("num").asc_nulls_last(), F.col("level")]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    # Written once: a second range partitioning could draw other borders.
    ranged = levels.repartitionByRange(n, *order).withColumn("__p", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("column_name", "__p").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy("column_name").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column_name", "__p", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__o"))
    within = Window.partitionBy("column_name", "__p").orderBy(F.col("num").asc_nulls_last(), F.col("level"))
    ranked = ranged.withColumn("__r", F.row_number().over(within)).join(offsets, ["column_name", "__p"], "inner")
    return ranked.select("column_name", "level", (F.col("__o") + F.col("__r")).cast("int").alias("code"))


# ---- joins, grouping, reshaping ------------------------------------------------------------------------

def left_enrich_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register rows with the land area of the same farm-year; repeated area rows multiply them."""
    left = read_table(spark, base_dir, "farm_structure").select(
        F.col("bbs_id").alias("farm_id"), F.col("jahr").alias("year"), "ha_ln")
    right = read_table(spark, base_dir, "land_area").select(
        F.col("bbs_id").alias("farm_id"), F.col("jahr").alias("year"), "total", "gruenflaeche")
    return combine.left_enrich(left, right, ["farm_id", "year"])


def bridge_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nutrient measures reached through the register's cantonal id, zero-filled, bridge key dropped."""
    bridge = read_table(spark, base_dir, "farm_structure").select(
        F.col("bbs_id").alias("farm_id"), F.col("jahr").alias("year"), "kt_id_b")
    nf = read_table(spark, base_dir, "nutrient_flows").select(
        "kt_id_b", F.col("jahr").alias("year"),
        *[F.col(s).cast("double").alias(d) for s, d in config.NUTRIENT_MEASURES.items()])
    out = combine.bridge_join(bridge, nf, ["kt_id_b", "year"], config.NUTRIENT_MEASURES.values(), ["kt_id_b"])
    return out.select("farm_id", "year", *config.NUTRIENT_MEASURES.values())


def left_join_default_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register rows with the farm-year's milk quantity, 0 when none."""
    left = read_table(spark, base_dir, "farm_structure").select(F.col("bbs_id").alias(FID), F.col("jahr").alias(YR))
    milk = panel.milk_frame(read_table(spark, base_dir, "milk_deliveries", file_order=True))
    out = combine.left_join_default(left, milk, [FID, YR], {"milk": 0.0})
    return out.select(F.col(FID).alias("farm_id"), F.col(YR).alias("year"), "milk")


def partition_by_membership_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register rows marked by whether the farm delivers milk in any year."""
    fs = read_table(spark, base_dir, "farm_structure").select(F.col("bbs_id").alias("farm_id"), F.col("jahr").alias("year"))
    keys = read_table(spark, base_dir, "milk_deliveries").select(F.col("bbs_id").alias("farm_id"))
    return combine.mark_membership(fs, keys, ["farm_id"])


def dedup_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first whole milk record per farm-year in file order."""
    milk = read_table(spark, base_dir, "milk_deliveries", file_order=True)
    return reshape.dedup_first(milk, ["bbs_id", "jahr"])


def distinct_groups_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                        min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Distinct farms of the prepared inspection records and their record counts.

    Grouping runs on the raw id (pseudonyms are one-to-one), so only one pseudonym per farm is computed.
    """
    key = resolve_secret(secret, spark=spark)
    frame = panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year)
    groups = reshape.distinct_groups(frame, FID)
    return groups.select(panel.farm_pseudonym(FID, key).alias("farm"), "records")


def column_cardinality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct values per register column, a null counting as one."""
    return reshape.column_cardinality(read_table(spark, base_dir, "farm_structure"))


def pivot_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crop hectares per farm-year, wide, one column per crop group."""
    wide = panel.crop_hectares_frame(read_table(spark, base_dir, "crop_areas"))
    return wide.withColumnsRenamed({FID: "farm_id", YR: "year"})


def union_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both livestock extracts appended by column name."""
    return combine.union_sources(read_table(spark, base_dir, "animals_yearround"),
                                 read_table(spark, base_dir, "animals_summering"))


def sample_groups_job(spark: SparkSession, base_dir: str, fraction: float = config.DEFAULT_FRACTION,
                      seed: int = config.DEFAULT_SEED) -> DataFrame:
    """Every register farm, with exactly floor(fraction * farms) of them drawn."""
    fs = read_table(spark, base_dir, "farm_structure").select(F.col("bbs_id").alias("farm_id"))
    return sampling.sample_groups(fs, "farm_id", fraction, seed)


def encode_inspection_categories_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                                     min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Levels of theme, type and year among prepared inspection records, after the cutoff, with codes."""
    frame = panel.inspections_frame(read_table(spark, base_dir, "inspections"), min_year)
    return category_codes(frame, ["theme", "type", "year"], numeric=("year",))


# ---- equivalent SQL (DuckDB, tables registered under their names) -----------------------------------------

_AREA = ", ".join(AREA_COLUMNS)

PARSE_DATE_SQL = f"SELECT kontrolldatum, {R.date('kontrolldatum')} AS date FROM (SELECT DISTINCT kontrolldatum FROM inspections)"
EXTRACT_YEAR_SQL = (f"SELECT kontrolldatum, CAST(year({R.date('kontrolldatum')}) AS INTEGER) AS year "
                    f"FROM (SELECT DISTINCT kontrolldatum FROM inspections)")
PARSE_NUMERIC_SQL = f"SELECT ha_ln, {R.number('ha_ln')} AS value FROM (SELECT DISTINCT ha_ln FROM farm_structure)"
PARSE_INTEGER_SQL = (f"SELECT gruendungsjahr, {R.integer('gruendungsjahr')} AS value "
                     f"FROM (SELECT DISTINCT gruendungsjahr FROM farm_structure)")
SENTINEL_TO_NULL_SQL = (f"SELECT jahrgang_bl, nullif({R.integer('jahrgang_bl')}, 0) AS value "
                        f"FROM (SELECT DISTINCT jahrgang_bl FROM farm_structure)")
BINARIZE_OUTCOME_SQL = (f"SELECT current_percent_fail, {R.outcome('current_percent_fail')} AS outcome "
                        f"FROM (SELECT DISTINCT current_percent_fail FROM inspections)")
LABEL_LEVELS_SQL = (f"SELECT current_percent_fail, {R.label('current_percent_fail')} AS label "
                    f"FROM (SELECT DISTINCT current_percent_fail FROM inspections)")
COMBINE_FLAGS_SQL = (
    f"SELECT hat_strukturen, hat_strukturen_im_soemmerungsgebiet, "
    f"{R.flag('hat_strukturen')} OR {R.flag('hat_strukturen_im_soemmerungsgebiet')} AS structures "
    f"FROM (SELECT DISTINCT hat_strukturen, hat_strukturen_im_soemmerungsgebiet FROM farm_structure)")
RECODE_VALUES_SQL = (f"SELECT kultur, {R.recode('kultur', config.CROP_GROUPS)} AS \"group\" "
                     f"FROM (SELECT DISTINCT kultur FROM crop_areas)")
COMPOSITE_KEY_SQL = (f"SELECT kt_id_b, jahr, {R.key_text('kt_id_b', 'jahr')} AS key_text "
                     f"FROM (SELECT DISTINCT kt_id_b, jahr FROM farm_structure)")
FILL_ZERO_SQL = ("SELECT bbs_id, jahr, total, " + ", ".join(f"{R.zero_fill(c)} AS {c}" for c in AREA_COLUMNS)
                 + " FROM land_area")
SCALE_PERCENT_SQL = "SELECT bbs_id, jahr, " + ", ".join(f"{c} * 100 AS {c}" for c in AREA_COLUMNS) + " FROM land_area"
SHARE_OF_TOTAL_SQL = (f"SELECT kt_id_b, jahr, {R.share(HOF_NEFF, HOF_N)} AS hof_share, "
                      f"{R.share(REC_NEFF, REC_N)} AS rec_share FROM nutrient_flows")
RENAME_COLUMNS_SQL = "SELECT bbs_id AS farm_id, jahr AS year, kultur AS crop, ha AS ha_text FROM crop_areas"
KEEP_COLUMNS_SQL = "SELECT kanton, jahr, bbs_id FROM farm_structure"
DROP_COLUMNS_SQL = f"SELECT bbs_id, jahr, {_AREA} FROM land_area"
FILTER_MIN_YEAR_SQL = f"SELECT * FROM farm_structure WHERE jahr >= {config.DEFAULT_MIN_YEAR}"
_LAND_AREA_ALL = ["bbs_id", "jahr", "kanton", "zone", "total", "baeume", "andere_elemente", *AREA_COLUMNS[1:]]
COMPLETE_CASES_SQL = "SELECT * FROM land_area WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in _LAND_AREA_ALL]
    + [f"NOT isnan({c})" for c in _LAND_AREA_ALL if c not in ("bbs_id", "jahr", "kanton", "zone")])

_STRUCTURE_RAW = ["bbs_id", "kt_id_b", "jahr", "betriebsform_neu", "legal_form", "kanton", "zone_neu", "ha_ln", "sak",
                  "gve_total", "hat_dz", "hat_sb", "nachweis_erfuellt", "hat_biobeitraege", "erhebungsnorm_erfuellt",
                  "jahrgang_bl", "gruendungsjahr", "hat_strukturen", "hat_strukturen_im_soemmerungsgebiet"]


def _cardinality_sql(source: str) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
             f"AS BIGINT) AS \"distinct\" FROM {source}" for c in _STRUCTURE_RAW]
    return " UNION ALL ".join(parts)


COLUMN_CARDINALITY_SQL = _cardinality_sql("farm_structure")
DROP_CONSTANT_COLUMNS_SQL = (
    "WITH subset AS (SELECT * FROM farm_structure WHERE kanton = 'BS' AND jahr = 2024), card AS ("
    + _cardinality_sql("subset") + ") SELECT column_name, \"distinct\", \"distinct\" >= 2 AS kept FROM card")

LEFT_ENRICH_SQL = ("SELECT s.bbs_id AS farm_id, s.jahr AS year, s.ha_ln, a.total, a.gruenflaeche FROM farm_structure s "
                   "LEFT JOIN land_area a ON s.bbs_id = a.bbs_id AND s.jahr = a.jahr")
BRIDGE_JOIN_SQL = ("SELECT s.bbs_id AS farm_id, s.jahr AS year, "
                   + ", ".join(f"{R.zero_fill('n.' + src)} AS {dst}" for src, dst in config.NUTRIENT_MEASURES.items())
                   + " FROM farm_structure s LEFT JOIN nutrient_flows n ON s.kt_id_b = n.kt_id_b AND s.jahr = n.jahr")
PARTITION_BY_MEMBERSHIP_SQL = ("SELECT bbs_id AS farm_id, jahr AS year, EXISTS (SELECT 1 FROM milk_deliveries m "
                               "WHERE m.bbs_id = s.bbs_id) AS in_set FROM farm_structure s")
UNION_SOURCES_SQL = "SELECT * FROM animals_yearround UNION ALL BY NAME SELECT * FROM animals_summering"

_HA = R.number("ha")
_GROUP = R.recode("kultur", config.CROP_GROUPS)
PIVOT_SUM_SQL = (
    f"WITH c AS (SELECT bbs_id, jahr, {_GROUP} AS grp, {_HA} AS ha FROM crop_areas) SELECT bbs_id AS farm_id, jahr AS year, "
    + ", ".join(
        f"CASE WHEN bool_or(grp = {R.quote(g)} AND ha IS NULL) THEN NULL "
        f"ELSE coalesce(sum(CASE WHEN grp = {R.quote(g)} THEN ha END), 0.0) END AS {g}"
        for g in config.CROP_GROUPS.values())
    + " FROM c GROUP BY bbs_id, jahr")


def _levels_sql(source: str, columns: list[str], numeric: tuple[str, ...] = ()) -> str:
    unions = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM {source}" for c in columns)
    num = " ".join(f"WHEN '{c}' THEN CAST(level AS DOUBLE)" for c in numeric) or "WHEN NULL THEN NULL"
    return (f"SELECT column_name, level, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY "
            f"(CASE column_name {num} END) NULLS LAST, level) AS INTEGER) AS code "
            f"FROM (SELECT DISTINCT column_name, level FROM ({unions}) WHERE level IS NOT NULL)")


_STRUCTURE_CATEGORIES_SQL = ", ".join(
    [f"{R.text(src)} AS {dst}" for src, dst in config.STRUCTURE_CATEGORIES.items()]
    + [f"{R.flag('hat_strukturen')} OR {R.flag('hat_strukturen_im_soemmerungsgebiet')} AS structures"])
ENCODE_CATEGORIES_SQL = (f"WITH p AS (SELECT {_STRUCTURE_CATEGORIES_SQL} FROM farm_structure) "
                         + _levels_sql("p", list(config.STRUCTURE_CATEGORY_OUTPUT)))

PREPARED_INSPECTIONS_SQL = (
    f"SELECT agis_nummer, d AS date, CAST(year(d) AS INTEGER) AS year, {R.text('type')} AS type, "
    f"{R.text('v_theme')} AS theme, {R.label('current_percent_fail')} AS result, "
    f"{R.label('previous_percent_fail')} AS previous "
    f"FROM (SELECT *, {R.date(R.text('kontrolldatum'))} AS d FROM inspections) WHERE year(d) >= {config.DEFAULT_MIN_YEAR}")
ENCODE_INSPECTION_CATEGORIES_SQL = (f"WITH p AS ({PREPARED_INSPECTIONS_SQL}) "
                                    + _levels_sql("p", ["theme", "type", "year"], numeric=("year",)))
