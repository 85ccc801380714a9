"""Deduplication, distinct counts and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDINAL = "_ordinal"


def with_file_order(df: DataFrame, column: str = ORDINAL) -> DataFrame:
    """Capture each row's position in its source files: (file path, row index within the file).

    Sorting by this struct gives file order, several files in name order, independently of how Spark
    splits and schedules the scan. Call it directly on a Parquet scan.
    """
    return df.withColumn(column, F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")))


def dedup_first(df: DataFrame, keys: Sequence[str], order: str = ORDINAL) -> DataFrame:
    """Keep the whole first row per key, first by the ``order`` column (file order by default).

    ``min_by`` is a partial aggregate, so a key holding many rows is reduced map-side before the shuffle.
    The order column is dropped from the result.
    """
    values = [c for c in df.columns if c not in keys and c != order]
    if not values:
        return df.select(*keys).distinct()
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in values]), F.col(order)).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"__first.`{c}`").alias(c) for c in values])


def distinct_groups(df: DataFrame, key: str, count_name: str = "records") -> DataFrame:
    """Distinct values of ``key`` (null is one group) with the number of rows of each."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column, plus one where the column holds a null.

    Values compare exactly (text by code points). One aggregation computes every column's distinct count;
    the result has one row per column.
    """
    cols = list(columns) if columns is not None else df.columns
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        aggs += [F.count_distinct(col).alias(f"d{i}"), F.max(col.isNull().cast("long")).alias(f"n{i}")]
    stats = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(f"d{i}") + F.coalesce(F.col(f"n{i}"), F.lit(0))).cast("long").alias("distinct"))
        for i, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*rows)))


def pivot_sum(
    df: DataFrame,
    id_cols: Sequence[str],
    names_col: str,
    values_col: str,
    categories: Sequence[str],
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Long to wide: one column per category holding the sum of its values.

    A cell is 0 when the id has no row of that category and null when any of its values is null, so a
    missing value is never silently read as zero. Rows whose category is not listed (or null) add to no
    column but still create their id row. All categories are always emitted, in the given order.

    One ``groupBy`` with two conditional aggregates per category: both are partial aggregates, so a hot
    id is pre-reduced on the map side and the job shuffles once.
    """
    # The category's position, looked up once per row; each aggregate then compares one integer.
    position = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col(names_col))
    cells = df.select(*id_cols, position.alias("__at"), F.col(values_col).alias("__value"))
    sums = [
        F.expr(
            f"if(coalesce(max(__at = {at} AND __value IS NULL), false), NULL,"
            f" coalesce(cast(sum(if(__at = {at}, __value, NULL)) AS double), 0D))"
        ).alias((rename or {}).get(category, category))
        for at, category in enumerate(categories, 1)
    ]
    return cells.groupBy(*id_cols).agg(*sums)
