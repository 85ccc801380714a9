"""Projections with name checks: rename, keep and drop columns by exact, case-sensitive name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A column the job needs is absent from its input."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail when any of ``columns`` is not a column of ``df`` (exact, case-sensitive match)."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {missing}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename from ``{old: new}``; an absent source or a target already taken by another column fails."""
    require_columns(df, mapping.keys(), "rename source")
    staying = [c for c in df.columns if c not in mapping]
    targets = list(mapping.values())
    clash = [t for t in targets if t in staying]
    if clash or len(set(targets)) != len(targets):
        raise ValueError(f"rename targets collide with existing or repeated names: {clash or targets}")
    return df.withColumnsRenamed(dict(mapping))


def keep_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Ordered projection; repeated names collapse to their first appearance; absent names fail."""
    cols = list(dict.fromkeys(columns))
    require_columns(df, cols, "projection")
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, columns: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop named columns; in strict mode an absent name fails, otherwise it is ignored."""
    cols = list(columns)
    if strict:
        require_columns(df, cols, "drop")
    drop = set(cols)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])
