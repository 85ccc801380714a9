"""Stages of the farm-inspection panel.

Each ``prepare_*`` / ``*_frame`` function cleans one extract into a frame keyed by the raw farm id and
year (columns ``_fid`` and ``_yr``); each ``attach_*`` stage left-joins one source onto inspection records.
Equal messages give equal pseudonyms, so joining on the raw (farm id, year) pair gives exactly the rows a
join on the hashed farm-year ID would give; pseudonyms are computed once, on the output rows only
(``with_pseudonyms``). Every ``ID`` join of the panel is on the same two columns, so Spark keeps one hash
partitioning of the inspection side through the whole chain and shuffles each source once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.clean import (
    clean_text,
    combine_flags,
    label_levels,
    parse_date,
    parse_integer,
    parse_numeric,
    recode_values,
    sentinel_to_null,
    share_of_total,
)
from panelkit.functions.keys import composite_key, pseudonym
from panelkit.operators.columns import require_columns
from panelkit.operators.combine import union_sources
from panelkit.operators.reshape import ORDINAL, dedup_first, pivot_sum
from panelkit.operators.rows import filter_min_year

FID, YR, KT = "_fid", "_yr", "_kt"
KEYS = [FID, YR]

INSPECTION_OUTPUT = ("ID", "farm", "date", "year", "type", "theme", "result", "previous")


def farm_year_id(fid: str, year: str, secret: str):
    """Pseudonym of the farm-year message ``<farm id>_<year>``."""
    return pseudonym(composite_key(fid, year), secret)


def farm_pseudonym(fid: str, secret: str):
    """Year-independent pseudonym of a farm id; a null id stays null."""
    return pseudonym(F.col(fid).cast("string"), secret)


# ---------------------------------------------------------------------------------------------------------
# Inspections
# ---------------------------------------------------------------------------------------------------------

def inspections_frame(inspections: DataFrame, min_year: int) -> DataFrame:
    """Dated, labelled inspection records from ``min_year`` on, keyed by raw farm id (``_fid``) and year."""
    require_columns(inspections, config.INSPECTION_COLUMNS, "inspections")
    date = parse_date(clean_text("kontrolldatum"))
    frame = inspections.select(
        F.col("agis_nummer").alias(FID),
        date.alias("date"),
        F.year(date).alias("year"),
        clean_text("type").alias("type"),
        clean_text("v_theme").alias("theme"),
        label_levels("current_percent_fail").alias("result"),
        label_levels("previous_percent_fail").alias("previous"),
    )
    return filter_min_year(frame, min_year).withColumn(YR, F.col("year"))


def sources_since(tables: Mapping[str, DataFrame], min_year: int) -> dict[str, DataFrame]:
    """The farm-year extracts from ``min_year`` on; inspections, which carry dates instead, stay as they are.

    Records before the cutoff can match no inspection, so they need not be parsed or shuffled.
    """
    return {
        name: df if name == "inspections" else df.where(F.col("jahr") >= F.lit(min_year)) for name, df in tables.items()
    }


def enrich_known_farms(frame: DataFrame, attach: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply the left joins of ``attach`` to records with a farm id and append the others beside them.

    Records without an id match nothing, but all of them would meet in one task of every join. They get
    what an unmatched record gets: null measures, and no milk.
    """
    known, others = attach(frame.where(F.col(FID).isNotNull())), frame.where(F.col(FID).isNull())
    if "milk" in known.columns:
        others = others.withColumn("milk", F.lit(0.0))
    return known.unionByName(others, allowMissingColumns=True)


def with_pseudonyms(frame: DataFrame, secret: str, farm: bool = True) -> DataFrame:
    """Replace the raw keys by ``ID`` (and ``farm``) pseudonyms, as the first columns."""
    out = [farm_year_id(FID, YR, secret).alias("ID")]
    if farm:
        out.append(farm_pseudonym(FID, secret).alias("farm"))
    rest = [F.col(f"`{c}`") for c in frame.columns if c not in (FID, YR, KT)]
    return frame.select(*out, *rest)


def prepare_inspections(inspections: DataFrame, secret: str, min_year: int = config.DEFAULT_MIN_YEAR) -> DataFrame:
    """Dated, pseudonymous Pass/Fail inspection records from ``min_year`` on (8 columns)."""
    return with_pseudonyms(inspections_frame(inspections, min_year), secret).select(*INSPECTION_OUTPUT)


# ---------------------------------------------------------------------------------------------------------
# Farm register and nutrient flows
# ---------------------------------------------------------------------------------------------------------

def structure_frame(structure: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Cleaned register rows: the 15 attributes, keyed by ``_fid``, ``_yr`` and the cantonal message ``_kt``.

    The columns ``further`` follow as they are.
    """
    require_columns(structure, config.REQUIRED_COLUMNS["farm_structure"], "farm_structure")
    cols = [
        F.col("bbs_id").alias(FID),
        F.col("jahr").alias(YR),
        composite_key(clean_text("kt_id_b"), F.col("jahr")).alias(KT),
    ]
    attrs = {}
    for src, dst in config.STRUCTURE_CATEGORIES.items():
        attrs[dst] = clean_text(src)
    for src, dst in config.STRUCTURE_MEASURES.items():
        attrs[dst] = parse_numeric(src)
    for src, dst in config.STRUCTURE_YEARS.items():
        attrs[dst] = sentinel_to_null(parse_integer(src))
    attrs["structures"] = combine_flags(*config.STRUCTURE_FLAGS)
    return structure.select(*cols, *[attrs[c].alias(c) for c in config.STRUCTURE_OUTPUT], *[F.col(f"`{c}`") for c in further])


def prepare_structure(structure: DataFrame, secret: str) -> DataFrame:
    """Keyed farm-year register attributes: ``ID``, ``KTID`` and the 15 attributes."""
    frame = structure_frame(structure)
    return frame.select(
        farm_year_id(FID, YR, secret).alias("ID"),
        pseudonym(F.col(KT), secret).alias("KTID"),
        *config.STRUCTURE_OUTPUT,
    )


def nutrients_frame(nutrients: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Nutrient measures renamed, keyed by the cantonal message ``_kt`` (``<kt_id_b>_<jahr>``), then the columns
    ``further`` as they are."""
    require_columns(nutrients, config.REQUIRED_COLUMNS["nutrient_flows"], "nutrient_flows")
    return nutrients.select(
        composite_key("kt_id_b", "jahr").alias(KT),
        *[F.col(src).cast("double").alias(dst) for src, dst in config.NUTRIENT_MEASURES.items()],
        *[F.col(f"`{c}`") for c in further],
    )


def structure_with_nutrients(
    structure: DataFrame, nutrients: DataFrame, further: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Register rows left-joined to their nutrient rows through the cantonal key, measures zero-filled.

    Register rows without a cantonal id have no nutrient rows. They are led around the join, where all of a
    year would meet in one task. Of the ``further`` nutrient columns, numbers are zero-filled too.
    """
    of_register, of_nutrients = ((further or {}).get(name, ()) for name in ("farm_structure", "nutrient_flows"))
    named = clean_text("kt_id_b").isNotNull()
    measures = nutrients_frame(nutrients, of_nutrients)
    joined = structure_frame(structure.where(named), of_register).join(measures, [KT], "left")
    alone = structure_frame(structure.where(~named), of_register)
    filled = [c for c in measures.columns if c != KT]
    return joined.unionByName(alone, allowMissingColumns=True).fillna(0.0, subset=filled).drop(KT)


def attach_nutrients(structure: DataFrame, nutrients: DataFrame, secret: str) -> DataFrame:
    """Register rows with manure and recycled-fertiliser deliveries and balances (missing ones 0)."""
    frame = structure_with_nutrients(structure, nutrients)
    return frame.select(
        farm_year_id(FID, YR, secret).alias("ID"), *config.STRUCTURE_OUTPUT, *config.NUTRIENT_MEASURES.values()
    )


# ---------------------------------------------------------------------------------------------------------
# Milk
# ---------------------------------------------------------------------------------------------------------

def milk_frame(milk: DataFrame) -> DataFrame:
    """First milk record per farm-year in file order, parsed; the input must carry ``_ordinal``."""
    require_columns(milk, ("bbs_id", "jahr", "milch_kg", ORDINAL), "milk_deliveries")
    first = dedup_first(milk.select("bbs_id", "jahr", "milch_kg", ORDINAL), ["bbs_id", "jahr"])
    return first.select(
        F.col("bbs_id").alias(FID), F.col("jahr").alias(YR), parse_numeric("milch_kg").alias("milk")
    )


def attach_milk(frame: DataFrame, milk: DataFrame) -> DataFrame:
    """Add each farm-year's first milk quantity; 0 when there is none or it is unusable."""
    joined = frame.join(milk_frame(milk), KEYS, "left")
    return joined.withColumn("milk", F.coalesce(F.col("milk"), F.lit(0.0)))


# ---------------------------------------------------------------------------------------------------------
# Land area
# ---------------------------------------------------------------------------------------------------------

def area_frame(area: DataFrame) -> DataFrame:
    """Land-use shares in per cent with absent categories 0; the dropped columns must exist."""
    require_columns(area, config.REQUIRED_COLUMNS["land_area"], "land_area")
    shares = list(config.AREA_SHARES.values())
    renamed = area.select(
        F.col("bbs_id").alias(FID),
        F.col("jahr").alias(YR),
        *[F.col(src).cast("double").alias(dst) for src, dst in config.AREA_SHARES.items()],
    ).fillna(0.0, subset=shares)
    return renamed.withColumns({c: F.col(c) * F.lit(100.0) for c in shares})


def attach_area(frame: DataFrame, area: DataFrame) -> DataFrame:
    """Add the seven land-use shares; null for records without a land-area row."""
    return frame.join(area_frame(area), KEYS, "left")


# ---------------------------------------------------------------------------------------------------------
# Crops
# ---------------------------------------------------------------------------------------------------------

def crop_hectares_frame(crops: DataFrame, groups: Mapping[str, str] | None = None) -> DataFrame:
    """Hectares per farm-year and crop group (22 columns), from long parcel rows.

    Names match the dictionary exactly; a null hectare value poisons its cell; absent groups are 0.
    """
    groups = dict(groups or config.CROP_GROUPS)
    require_columns(crops, config.REQUIRED_COLUMNS["crop_areas"], "crop_areas")
    long = crops.select(
        F.col("bbs_id").alias(FID),
        F.col("jahr").alias(YR),
        recode_values("kultur", groups).alias("group"),
        parse_numeric("ha").alias("ha"),
    )
    return pivot_sum(long, KEYS, "group", "ha", list(groups.values()))


def add_crop_shares(frame: DataFrame, hectares: DataFrame, total: str = "LN",
                    groups: Mapping[str, str] | None = None) -> DataFrame:
    """Join hectares per group and express them as per cent of ``total``."""
    names = list(dict(groups or config.CROP_GROUPS).values())
    joined = frame.join(hectares, KEYS, "left")
    return joined.withColumns({c: share_of_total(F.col(c), F.col(total)) for c in names})


def attach_crop_shares(frame: DataFrame, structure: DataFrame, crops: DataFrame) -> DataFrame:
    """Add farmland ``LN`` from the register and each crop group's share of it in per cent."""
    ln = structure_frame(structure).select(FID, YR, "LN")
    return add_crop_shares(frame.join(ln, KEYS, "left"), crop_hectares_frame(crops))


# ---------------------------------------------------------------------------------------------------------
# Animals
# ---------------------------------------------------------------------------------------------------------

def animals_frame(*extracts: DataFrame) -> DataFrame:
    """Both livestock extracts stacked, shares parsed, missing 0, in per cent."""
    shares = list(config.ANIMAL_SHARES.values())
    parts = []
    for df in extracts:
        require_columns(df, ("bbs_id", "jahr", *config.ANIMAL_SHARES), "animals")
        parts.append(df.select(
            F.col("bbs_id").alias(FID),
            F.col("jahr").alias(YR),
            *[parse_numeric(F.col(src).cast("string")).alias(dst) for src, dst in config.ANIMAL_SHARES.items()],
        ))
    stacked = union_sources(*parts).fillna(0.0, subset=shares)
    return stacked.withColumns({c: F.col(c) * F.lit(100.0) for c in shares})


def attach_animals(frame: DataFrame, yearround: DataFrame, summering: DataFrame) -> DataFrame:
    """Add livestock shares in per cent; a farm-year in both extracts gives two rows per record."""
    return frame.join(animals_frame(yearround, summering), KEYS, "left")


# ---------------------------------------------------------------------------------------------------------
# The whole panel
# ---------------------------------------------------------------------------------------------------------

PANEL_COLUMNS = (
    *INSPECTION_OUTPUT,
    *config.STRUCTURE_OUTPUT,
    *config.NUTRIENT_MEASURES.values(),
    "milk",
    *config.AREA_SHARES.values(),
    *config.CROP_GROUPS.values(),
    *config.ANIMAL_SHARES.values(),
)


def check_further(further: Mapping[str, Sequence[str]]) -> None:
    """Fail on ``further`` columns that would show raw ids beside the pseudonyms, or whose names are taken."""
    unknown = sorted(set(further) - {"farm_structure", "nutrient_flows"})
    if unknown:
        raise ValueError(f"further columns come from farm_structure and nutrient_flows, not from {unknown}")
    names = [c.lower() for columns in further.values() for c in columns]
    keys = sorted({"bbs_id", "kt_id_b", "jahr"} & set(names))
    if keys:
        raise ValueError(f"{keys} identify farms and stay out of the panel")
    taken = [*names, *(c.lower() for c in (*PANEL_COLUMNS, FID, YR, KT))]
    clashing = sorted({c for c in names if taken.count(c) > 1})
    if clashing:
        raise ValueError(f"the panel would have several columns named {clashing}")


def panel_frame(
    tables: Mapping[str, DataFrame], min_year: int = config.DEFAULT_MIN_YEAR, known_farms: bool = False,
    further: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """The panel with raw keys (``_fid``, ``_yr``) in place of pseudonyms, for results that show neither;
    with ``known_farms`` only its records that have a farm id.

    Sources are joined in the order register (with nutrients), milk, land area, crops, animals; repeated
    keys in the register, nutrients, land area or animals multiply records.
    """
    sources = sources_since(tables, min_year)

    def attach_all(frame: DataFrame) -> DataFrame:
        register = structure_with_nutrients(sources["farm_structure"], sources["nutrient_flows"], further)
        frame = frame.join(register, KEYS, "left")
        frame = attach_milk(frame, sources["milk_deliveries"])
        frame = attach_area(frame, sources["land_area"])
        frame = add_crop_shares(frame, crop_hectares_frame(sources["crop_areas"]))
        return attach_animals(frame, sources["animals_yearround"], sources["animals_summering"])

    frame = inspections_frame(tables["inspections"], min_year)
    return attach_all(frame.where(F.col(FID).isNotNull())) if known_farms else enrich_known_farms(frame, attach_all)


def assemble_panel(
    tables: Mapping[str, DataFrame], secret: str, min_year: int = config.DEFAULT_MIN_YEAR,
    further: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """The complete panel: inspection records with register, nutrient, milk, area, crop and animal data.

    ``tables`` maps the eight extract names to DataFrames (``milk_deliveries`` with ``_ordinal``); the
    result has 76 columns. ``further`` names more columns of ``farm_structure`` and ``nutrient_flows``, which
    follow under their own names.
    """
    further = further or {}
    check_further(further)
    frame = with_pseudonyms(panel_frame(tables, min_year, further=further), secret)
    return frame.select(*PANEL_COLUMNS, *[F.col(f"`{c}`") for columns in further.values() for c in columns])
