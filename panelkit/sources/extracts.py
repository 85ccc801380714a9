"""The original delimited extracts under the column names that the panel reads.

Headers such as ``Hofdünger Bilan kg P205`` or ``Kultur++`` are folded to lower-case ASCII names by rule, so a
source may carry further columns, which stay.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.operators.columns import require_columns
from panelkit.operators.reshape import ORDINAL
from panelkit.sources.delimited import scan_autodelim, scan_csv, scan_delimited

UMLAUTS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}

#: Folded headers that name a column the panel knows by another name.
ALIASES = {"bbs_id_as_number": "bbs_id"}

#: Columns that are numbers in every extract; number text with apostrophes stays text until a stage parses it.
TYPES = {
    "agis_nummer": "bigint", "bbs_id": "bigint", "jahr": "int",
    "current_percent_fail": "double", "previous_percent_fail": "double",
    "total": "double", "andere_elemente": "double",
    **dict.fromkeys([*config.NUTRIENT_MEASURES, *config.AREA_SHARES], "double"),
}


def fold_header(header: str) -> str:
    """``header`` in lower-case ASCII, its words joined by underscores: ``CurrentPercentFail`` gives
    ``current_percent_fail`` and ``ha LN`` gives ``ha_ln``."""
    text = re.sub(r"(?<=[a-zäöü])(?=[A-ZÄÖÜ])", "_", unicodedata.normalize("NFC", header.lstrip("﻿"))).lower()
    name = re.sub(r"[^a-z0-9]+", "_", "".join(UMLAUTS.get(c, c) for c in text)).strip("_")
    return ALIASES.get(name, name)


def read_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The extract ``name`` from delimited text at ``path``, with folded column names and typed keys.

    Land area is separated by semicolons, the livestock extracts by whatever their header shows, the others
    by commas. Two headers that fold to one name are an error. Milk deliveries carry their file order.
    """
    if name == "land_area":
        raw = scan_delimited(spark, path, ";", {}, null_tokens=("", "NA"))
    elif name.startswith("animals_"):
        raw = scan_autodelim(spark, path, {}, null_tokens=("", "NA"))
    else:
        raw = scan_csv(spark, path, {})
    names = [fold_header(c) for c in raw.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"{name} has several columns that read as {repeated}")
    columns = [F.col(f"`{old}`").try_cast(TYPES.get(new, "string")).alias(new) for old, new in zip(raw.columns, names)]
    if name == "milk_deliveries":
        # Text has no row index; within a block of a file, this id grows from row to row.
        place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
        columns.append(place.alias(ORDINAL))
    table = raw.select(*columns)
    require_columns(table, config.REQUIRED_COLUMNS[name], name)
    return table


def read_extracts(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """All eight extracts, ready for the panel; ``paths`` gives the file or folder of each by its table name."""
    missing = [name for name in config.TABLES if name not in paths]
    if missing:
        raise ValueError(f"no path for {missing}")
    return {name: read_extract(spark, paths[name], name) for name in config.TABLES}
