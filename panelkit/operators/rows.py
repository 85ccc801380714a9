"""Row filters and column-statistics based pruning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_min_year(df: DataFrame, min_year: int, column: str = "year") -> DataFrame:
    """Keep rows whose integer year is at least ``min_year``; null years are dropped."""
    return df.where(F.col(column) >= F.lit(int(min_year)))


def filter_theme(df: DataFrame, theme: str, column: str = "theme") -> DataFrame:
    """Keep rows whose theme equals ``theme`` exactly (case and Unicode form count); null never matches."""
    return df.where(F.col(column) == F.lit(theme))


def complete_cases(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column, or a NaN in a floating-point column."""
    cols = list(subset) if subset is not None else df.columns
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        col = F.col(f"`{c}`")
        ok = col.isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(col)
        cond = cond & ok
    return df.where(cond)


def informative_columns(df: DataFrame, columns: Iterable[str] | None = None) -> list[str]:
    """Names of the columns holding at least two distinct values, null counting as a value.

    One aggregation pass computes min, max and a null flag per column (all map-side combinable); a column
    is informative when min differs from max, or when it holds both a null and a value. Only one row of
    statistics reaches the driver.
    """
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return []
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, (T.MapType,)):
            raise TypeError(f"column {c} has no order")
        aggs += [
            F.min(col).alias(f"mn{i}"),
            F.max(col).alias(f"mx{i}"),
            F.max(col.isNull().cast("int")).alias(f"nl{i}"),
            F.count(col).alias(f"nn{i}"),
        ]
    stats = df.agg(*aggs).first()
    kept = []
    for i, c in enumerate(cols):
        has_null = bool(stats[f"nl{i}"])
        has_value = stats[f"nn{i}"] > 0
        differ = has_value and stats[f"mn{i}"] != stats[f"mx{i}"]
        if differ or (has_null and has_value):
            kept.append(c)
    return kept


def drop_constant_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop columns with fewer than two distinct values; columns in ``keep`` always stay."""
    keep = set(keep)
    informative = set(informative_columns(df, [c for c in df.columns if c not in keep]))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in keep or c in informative])
