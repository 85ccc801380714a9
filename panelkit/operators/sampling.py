"""Exact, seeded group sampling and group-preserving train/test splits.

Groups are ordered by a seeded 64-bit hash of the key (ties broken by the key), which depends only on the
seed and the key, never on partitioning or row order. Exactly ``floor(fraction * n)`` groups are drawn per
stratum without gathering the keys in one task: keys are counted per hash bucket (a table of at most
``strata * buckets`` rows), whole buckets below the cut are taken, and only the one boundary bucket of each
stratum is ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.rows import complete_cases, informative_columns

BUCKET_BITS = 16


def sample_groups(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int,
    by: Sequence[str] = (),
    flag: str = "chosen",
    bucket_bits: int = BUCKET_BITS,
    take: str | None = None,
) -> DataFrame:
    """One row per distinct ``(by..., key)`` with ``flag`` true for exactly floor(fraction * n) keys per stratum,
    or for as many as ``take`` says, a column of ``by``.

    Null keys take part like any other key value.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    by = list(by)
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    keys = (
        df.select(*by, key).distinct()
        .withColumn("__h", h)
        .withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - bucket_bits))
    )
    counts = keys.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__c"))
    w_all = Window.partitionBy(*by) if by else Window.partitionBy()
    w_cum = w_all.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        counts.withColumn("__before", F.coalesce(F.sum("__c").over(w_cum), F.lit(0)))
        .withColumn("__k", F.col(take) if take else F.floor(F.lit(float(fraction)) * F.sum("__c").over(w_all)))
        .withColumn("__need", F.col("__k") - F.col("__before"))
        .select(*by, "__b", "__c", "__need")
    )
    marked = keys.join(cut, [*by, "__b"], "inner")
    whole = marked.where((F.col("__need") <= 0) | (F.col("__need") >= F.col("__c"))).select(
        *by, key, (F.col("__need") >= F.col("__c")).alias(flag)
    )
    rank = Window.partitionBy(*by, "__b").orderBy("__h", key)
    boundary = (
        marked.where((F.col("__need") > 0) & (F.col("__need") < F.col("__c")))
        .withColumn("__r", F.row_number().over(rank))
        .select(*by, key, (F.col("__r") <= F.col("__need")).alias(flag))
    )
    return whole.unionByName(boundary)


@dataclass
class GroupSplit:
    """A group-preserving split: ``original`` carries ``is_train``; ``train`` and ``test`` share no group."""

    original: DataFrame
    train: DataFrame
    test: DataFrame
    kept_columns: list[str]


def split_groups(
    rows: DataFrame, group: str, fraction: float, seed: int, draw: Callable[..., DataFrame] = sample_groups
) -> GroupSplit:
    """Drop the columns of ``rows`` with fewer than two distinct values (never ``group``) and draw
    floor(fraction * groups) groups for training, with ``draw``."""
    informative = set(informative_columns(rows, [c for c in rows.columns if c != group]))
    kept = [c for c in rows.columns if c == group or c in informative]
    drawn = draw(rows, group, fraction=fraction, seed=seed, flag="is_train")
    original = rows.select(*[F.col(f"`{c}`") for c in kept]).join(drawn, [group], "inner")
    return GroupSplit(
        original=original,
        train=original.where(F.col("is_train")),
        test=original.where(~F.col("is_train")),
        kept_columns=kept,
    )


def group_split(
    df: DataFrame,
    theme: str,
    predictors: Sequence[str],
    fraction: float,
    seed: int,
    group: str = "farm",
    theme_column: str = "theme",
    groups: Sequence[str] = (),
) -> GroupSplit:
    """Split one theme's complete rows into train and test by group.

    Keeps the rows of ``theme`` that have a value in the group, all predictors and the further columns
    ``groups``, then goes on as :func:`split_groups`, which reads them several times.
    """
    cols = list(dict.fromkeys([group, *predictors, *groups]))
    rows = df.where(F.col(theme_column) == F.lit(theme)).select(*[F.col(f"`{c}`") for c in cols])
    return split_groups(complete_cases(rows), group, fraction, seed)
