"""Panel stage jobs over the extracts in a folder: each takes (spark, base_dir) and returns a DataFrame.

The key for pseudonyms comes from ``secret`` or, when that is omitted, from the session or environment
(see :func:`panelkit.functions.keys.resolve_secret`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions import sql_rules as R
from panelkit.functions.keys import resolve_secret
from panelkit.plans import panel
from panelkit.plans.panel import FID, YR
from panelkit.plans.operator_jobs import PIVOT_SUM_SQL, PREPARED_INSPECTIONS_SQL
from panelkit.plans.workspace import job_dir, secret_tag
from panelkit.sources.extracts import read_extracts
from panelkit.sources.tables import read_table, write_panel


def load_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """The extracts ``names``, or all eight; milk deliveries carry their file order."""
    return {
        name: read_table(spark, base_dir, name, file_order=(name == "milk_deliveries"))
        for name in names or config.TABLES
    }


def prepare_inspections_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                            min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Dated, pseudonymous Pass/Fail inspection records from ``min_year`` on."""
    key = resolve_secret(secret, spark=spark)
    return panel.prepare_inspections(read_table(spark, base_dir, "inspections"), key, min_year)


def prepare_structure_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """The cleaned farm register: keys, categories, measures, years and the structures flag."""
    key = resolve_secret(secret, spark=spark)
    return panel.prepare_structure(read_table(spark, base_dir, "farm_structure"), key)


def attach_nutrients_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Register rows with nutrient deliveries and balances through the cantonal id."""
    key = resolve_secret(secret, spark=spark)
    t = load_tables(spark, base_dir, "farm_structure", "nutrient_flows")
    return panel.attach_nutrients(t["farm_structure"], t["nutrient_flows"], key)


def _inspection_stage(spark, base_dir, secret, min_year, sources, attach, columns):
    key = resolve_secret(secret, spark=spark)
    t = load_tables(spark, base_dir, "inspections", *sources)
    frame = panel.inspections_frame(t["inspections"], min_year)
    frame = panel.enrich_known_farms(frame, lambda known: attach(known, panel.sources_since(t, min_year)))
    return panel.with_pseudonyms(frame, key).select(*panel.INSPECTION_OUTPUT, *columns)


def attach_milk_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                    min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Inspection records with the farm-year's first milk quantity (0 when none)."""
    return _inspection_stage(spark, base_dir, secret, min_year, ["milk_deliveries"],
                             lambda f, t: panel.attach_milk(f, t["milk_deliveries"]), ["milk"])


def attach_area_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                    min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Inspection records with land-use shares in per cent."""
    return _inspection_stage(spark, base_dir, secret, min_year, ["land_area"],
                             lambda f, t: panel.attach_area(f, t["land_area"]), list(config.AREA_SHARES.values()))


def attach_crop_shares_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                           min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Inspection records with farmland ``LN`` and each crop group's share of it."""
    return _inspection_stage(
        spark, base_dir, secret, min_year, ["farm_structure", "crop_areas"],
        lambda f, t: panel.attach_crop_shares(f, t["farm_structure"], t["crop_areas"]),
        ["LN", *config.CROP_GROUPS.values()],
    )


def attach_animals_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                       min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Inspection records with livestock shares in per cent from both extracts."""
    return _inspection_stage(
        spark, base_dir, secret, min_year, ["animals_yearround", "animals_summering"],
        lambda f, t: panel.attach_animals(f, t["animals_yearround"], t["animals_summering"]),
        list(config.ANIMAL_SHARES.values()),
    )


def assemble_panel_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                       min_year: int = config.DEFAULT_MIN_YEAR,
                       further: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The complete 76-column panel, and the ``further`` register and nutrient columns."""
    key = resolve_secret(secret, spark=spark)
    return panel.assemble_panel(load_tables(spark, base_dir), key, min_year, further)


def milk_by_farm_year_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """One milk quantity per farm-year: the first delivery record in file order."""
    key = resolve_secret(secret, spark=spark)
    frame = panel.milk_frame(read_table(spark, base_dir, "milk_deliveries", file_order=True))
    return frame.select(panel.farm_year_id(FID, YR, key).alias("ID"),
                        F.col(FID).alias("farm_id"), F.col(YR).alias("year"), "milk")


def crop_hectares_wide_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Hectares per farm-year for each of the 22 crop groups."""
    key = resolve_secret(secret, spark=spark)
    wide = panel.crop_hectares_frame(read_table(spark, base_dir, "crop_areas"))
    return wide.select(panel.farm_year_id(FID, YR, key).alias("ID"), F.col(FID).alias("farm_id"),
                       F.col(YR).alias("year"), *config.CROP_GROUPS.values())


def animals_stacked_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Both livestock extracts as one table of per-cent shares keyed by farm-year."""
    key = resolve_secret(secret, spark=spark)
    t = load_tables(spark, base_dir, "animals_yearround", "animals_summering")
    stacked = panel.animals_frame(t["animals_yearround"], t["animals_summering"])
    return stacked.select(panel.farm_year_id(FID, YR, key).alias("ID"), F.col(FID).alias("farm_id"),
                          F.col(YR).alias("year"), *config.ANIMAL_SHARES.values())


def crop_shares_by_farm_year_job(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Each register farm-year's crop-group shares of its farmland, independent of inspections."""
    key = resolve_secret(secret, spark=spark)
    t = load_tables(spark, base_dir, "farm_structure", "crop_areas")
    register = panel.structure_frame(t["farm_structure"]).select(FID, YR, "LN")
    shares = panel.add_crop_shares(register, panel.crop_hectares_frame(t["crop_areas"]))
    return shares.select(panel.farm_year_id(FID, YR, key).alias("ID"), "LN", *config.CROP_GROUPS.values())


def write_panel_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                    min_year: int = config.DEFAULT_MIN_YEAR, path: str | None = None) -> DataFrame:
    """Write prepared inspection records partitioned by year, replacing earlier output; read them back."""
    key = resolve_secret(secret, spark=spark)
    target = path or job_dir(spark, "write_panel", base_dir, min_year, secret_tag(key)) + "/table"
    records = panel.prepare_inspections(read_table(spark, base_dir, "inspections"), key, min_year)
    write_panel(records, target)
    back = spark.read.schema(records.schema).parquet(target)
    return back.select(*[F.col(c) for c in panel.INSPECTION_OUTPUT])


def save_panel_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                   min_year: int = config.DEFAULT_MIN_YEAR, path: str | None = None) -> DataFrame:
    """Write the complete panel partitioned by year, replacing earlier output; read it back."""
    key = resolve_secret(secret, spark=spark)
    target = path or job_dir(spark, "save_panel", base_dir, min_year, secret_tag(key)) + "/table"
    data = panel.assemble_panel(load_tables(spark, base_dir), key, min_year)
    write_panel(data, target)
    return spark.read.schema(data.schema).parquet(target).select(*panel.PANEL_COLUMNS)


def panel_from_extracts(spark: SparkSession, paths: Mapping[str, str], secret: str | None = None,
                        min_year: int = config.DEFAULT_MIN_YEAR,
                        further: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The complete panel from the original delimited extracts, each at its path in ``paths``.

    ``further`` names more register and nutrient columns to keep, by their folded headers.
    """
    return panel.assemble_panel(read_extracts(spark, paths), resolve_secret(secret, spark=spark), min_year, further)


# ---- equivalent SQL (DuckDB) ------------------------------------------------------------------------------
# These queries call a SQL function pseudonym(text) (the keyed hash) and read milk_deliveries with its
# file_row_number, so they need a connection that provides both.

_ID = "pseudonym(" + R.key_text("p.agis_nummer", "p.year") + ")"
_FARM = "pseudonym(CAST(p.agis_nummer AS VARCHAR))"
_P_COLS = f"{_ID} AS ID, {_FARM} AS farm, p.date, p.year, p.type, p.theme, p.result, p.previous"

PREPARE_INSPECTIONS_SQL = f"SELECT {_P_COLS} FROM ({PREPARED_INSPECTIONS_SQL}) p"

_STRUCTURE_ATTRS = (
    [f"{R.text(src)} AS {dst}" for src, dst in config.STRUCTURE_CATEGORIES.items()]
    + [f"{R.number(src)} AS {dst}" for src, dst in config.STRUCTURE_MEASURES.items()]
    + [f"nullif({R.integer(src)}, 0) AS {dst}" for src, dst in config.STRUCTURE_YEARS.items()]
    + [f"{R.flag('hat_strukturen')} OR {R.flag('hat_strukturen_im_soemmerungsgebiet')} AS structures"]
)
PREPARED_STRUCTURE_SQL = (
    f"SELECT bbs_id, jahr, {R.key_text(R.text('kt_id_b'), 'jahr')} AS kt_key, {', '.join(_STRUCTURE_ATTRS)} "
    "FROM farm_structure")
_S_OUT = ", ".join(f"s.{c}" for c in config.STRUCTURE_OUTPUT)

PREPARE_STRUCTURE_SQL = (
    f"SELECT pseudonym({R.key_text('bbs_id', 'jahr')}) AS ID, pseudonym(kt_key) AS KTID, {_S_OUT} "
    f"FROM ({PREPARED_STRUCTURE_SQL}) s")

ATTACH_NUTRIENTS_SQL = (
    f"SELECT pseudonym({R.key_text('s.bbs_id', 's.jahr')}) AS ID, {_S_OUT}, "
    + ", ".join(f"{R.zero_fill('n.' + src)} AS {dst}" for src, dst in config.NUTRIENT_MEASURES.items())
    + f" FROM ({PREPARED_STRUCTURE_SQL}) s LEFT JOIN nutrient_flows n ON s.kt_key = {R.key_text('n.kt_id_b', 'n.jahr')}")

MILK_FIRST_SQL = ("SELECT bbs_id, jahr, milch_kg FROM milk_deliveries "
                  "QUALIFY row_number() OVER (PARTITION BY bbs_id, jahr ORDER BY file_row_number) = 1")

ATTACH_MILK_SQL = (
    f"SELECT {_P_COLS}, coalesce({R.number('m.milch_kg')}, 0.0) AS milk FROM ({PREPARED_INSPECTIONS_SQL}) p "
    f"LEFT JOIN ({MILK_FIRST_SQL}) m ON m.bbs_id = p.agis_nummer AND m.jahr = p.year")

MILK_BY_FARM_YEAR_SQL = (f"SELECT pseudonym({R.key_text('bbs_id', 'jahr')}) AS ID, bbs_id AS farm_id, jahr AS year, "
                         f"{R.number('milch_kg')} AS milk FROM ({MILK_FIRST_SQL})")

_AREA = ", ".join(f"{R.zero_fill(src)} * 100 AS {dst}" for src, dst in config.AREA_SHARES.items())
ATTACH_AREA_SQL = (
    f"SELECT {_P_COLS}, " + ", ".join(f"a.{c}" for c in config.AREA_SHARES.values())
    + f" FROM ({PREPARED_INSPECTIONS_SQL}) p LEFT JOIN (SELECT bbs_id, jahr, {_AREA} FROM land_area) a "
    "ON a.bbs_id = p.agis_nummer AND a.jahr = p.year")

_GROUPS = list(config.CROP_GROUPS.values())
CROP_HECTARES_WIDE_SQL = (f"SELECT pseudonym({R.key_text('farm_id', 'year')}) AS ID, * FROM ({PIVOT_SUM_SQL})")
ATTACH_CROP_SHARES_SQL = (
    f"SELECT {_P_COLS}, s.LN, " + ", ".join(f"{R.share('w.' + g, 's.LN')} AS {g}" for g in _GROUPS)
    + f" FROM ({PREPARED_INSPECTIONS_SQL}) p LEFT JOIN ({PREPARED_STRUCTURE_SQL}) s "
    "ON s.bbs_id = p.agis_nummer AND s.jahr = p.year "
    f"LEFT JOIN ({PIVOT_SUM_SQL}) w ON w.farm_id = p.agis_nummer AND w.year = p.year")
CROP_SHARES_BY_FARM_YEAR_SQL = (
    f"SELECT pseudonym({R.key_text('s.bbs_id', 's.jahr')}) AS ID, s.LN, "
    + ", ".join(f"{R.share('w.' + g, 's.LN')} AS {g}" for g in _GROUPS)
    + f" FROM ({PREPARED_STRUCTURE_SQL}) s LEFT JOIN ({PIVOT_SUM_SQL}) w ON w.farm_id = s.bbs_id AND w.year = s.jahr")

_ANIMALS = ", ".join(f"{R.zero_fill(R.number(src))} * 100 AS {dst}" for src, dst in config.ANIMAL_SHARES.items())
ANIMALS_SQL = (f"SELECT bbs_id, jahr, {_ANIMALS} FROM animals_yearround UNION ALL "
               f"SELECT bbs_id, jahr, {_ANIMALS} FROM animals_summering")
ANIMALS_STACKED_SQL = (f"SELECT pseudonym({R.key_text('bbs_id', 'jahr')}) AS ID, bbs_id AS farm_id, jahr AS year, "
                       + ", ".join(config.ANIMAL_SHARES.values()) + f" FROM ({ANIMALS_SQL})")
ATTACH_ANIMALS_SQL = (
    f"SELECT {_P_COLS}, " + ", ".join(f"a.{c}" for c in config.ANIMAL_SHARES.values())
    + f" FROM ({PREPARED_INSPECTIONS_SQL}) p LEFT JOIN ({ANIMALS_SQL}) a ON a.bbs_id = p.agis_nummer AND a.jahr = p.year")

_SN = (f"SELECT s.bbs_id, s.jahr, {_S_OUT}, "
       + ", ".join(f"{R.zero_fill('n.' + src)} AS {dst}" for src, dst in config.NUTRIENT_MEASURES.items())
       + f" FROM ({PREPARED_STRUCTURE_SQL}) s LEFT JOIN nutrient_flows n ON s.kt_key = {R.key_text('n.kt_id_b', 'n.jahr')}")
ASSEMBLE_PANEL_SQL = (
    f"SELECT {_P_COLS}, "
    + ", ".join(f"sn.{c}" for c in (*config.STRUCTURE_OUTPUT, *config.NUTRIENT_MEASURES.values()))
    + f", coalesce({R.number('m.milch_kg')}, 0.0) AS milk, "
    + ", ".join(f"a.{c}" for c in config.AREA_SHARES.values()) + ", "
    + ", ".join(f"{R.share('w.' + g, 'sn.LN')} AS {g}" for g in _GROUPS) + ", "
    + ", ".join(f"an.{c}" for c in config.ANIMAL_SHARES.values())
    + f" FROM ({PREPARED_INSPECTIONS_SQL}) p"
    + f" LEFT JOIN ({_SN}) sn ON sn.bbs_id = p.agis_nummer AND sn.jahr = p.year"
    + f" LEFT JOIN ({MILK_FIRST_SQL}) m ON m.bbs_id = p.agis_nummer AND m.jahr = p.year"
    + f" LEFT JOIN (SELECT bbs_id, jahr, {_AREA} FROM land_area) a ON a.bbs_id = p.agis_nummer AND a.jahr = p.year"
    + f" LEFT JOIN ({PIVOT_SUM_SQL}) w ON w.farm_id = p.agis_nummer AND w.year = p.year"
    + f" LEFT JOIN ({ANIMALS_SQL}) an ON an.bbs_id = p.agis_nummer AND an.jahr = p.year")
