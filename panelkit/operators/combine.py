"""Joins and appends of the panel: left enrichment, bridge joins, defaults and membership masks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A right-hand table expected to be unique per key is not."""


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "right side") -> None:
    """Fail when a key occurs twice (one aggregation; only a count reaches the driver)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"{what} repeats keys {list(keys)}; the join would multiply rows")


def left_enrich(left: DataFrame, right: DataFrame, on: Sequence[str], check_unique: bool = False) -> DataFrame:
    """Keep every left row once per matching right row, or once with null right columns.

    ``on`` names key columns present on both sides; null keys never match. Keys are kept once, from the
    left. Shared non-key names are an error, so no column is silently shadowed.
    """
    shared = (set(left.columns) & set(right.columns)) - set(on)
    if shared:
        raise ValueError(f"columns on both sides of the join: {sorted(shared)}")
    if check_unique:
        assert_unique(right, on)
    return left.join(right, list(on), "left")


def left_join_default(
    left: DataFrame, right: DataFrame, on: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Left join, then replace nulls in the added columns for every left row (matched or not)."""
    joined = left_enrich(left, right, on)
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def bridge_join(
    bridge: DataFrame, right: DataFrame, on: Sequence[str], fill: Iterable[str], drop: Iterable[str] = ()
) -> DataFrame:
    """Reach ``right`` through ``bridge`` (the one table holding both keys), zero-fill and drop the bridge key.

    Every null in the filled columns becomes 0, matched or not; rows of ``right`` without a bridge row
    are dropped.
    """
    fill = list(fill)
    joined = left_enrich(bridge, right, on).fillna(0, subset=fill)
    return joined.drop(*drop)


def mark_membership(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str = "in_set") -> DataFrame:
    """Add a never-null boolean telling whether the row's key occurs in ``keys``.

    ``keys`` is reduced to distinct keys before the join, so rows are never multiplied however often a
    key repeats there.
    """
    present = F.lit(True)
    for k in on:
        present = present & F.col(k).isNotNull()
    distinct = keys.select(*on).where(present).distinct()
    marked = distinct.withColumn("__hit", F.lit(True))
    return (
        df.join(marked, list(on), "left")
        .withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False)))
        .drop("__hit")
    )


def partition_by_membership(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows by key membership: (rows whose key is in ``keys``, the rest), by semi and anti join."""
    k = keys.select(*on)
    return df.join(k, list(on), "left_semi"), df.join(k, list(on), "left_anti")


def union_sources(*frames: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
