"""Quality rules whose thresholds adapt to each language and source.

Fixed limits reject too much of a terse source and too little of a noisy one. Here every measure gets a
fence from the quantiles of its own (language, source) group. The quantiles come from Spark's mergeable
sketches, so each task sends one small sketch per group, however many rows a group has. The fences then
join the documents again, and a document outside any of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelkit.llm.measures import count_text
from panelkit.llm.settle import settle

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Fence:
    """A document may exceed its group's upper quartile (or fall short of the lower one, if ``low``)
    by ``reach`` times the quartile distance, taken as ``least`` at least. The least distance keeps a
    uniform group from rejecting documents that hardly differ from it."""

    name: str
    value: str
    least: float
    low: bool = False


FENCES = (
    Fence("symbols", "n_symbols / n_words", 0.05),
    Fence("word_length", "word_chars / n_words", 0.5, low=True),
    Fence("dup_lines", "n_dup_lines / n_words", 0.02),
    Fence("repetition", "n_repeat_words / n_words", 0.12),
)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([count_text(text) for text in texts], columns=COUNTS, dtype="int64")


def base_failed(min_words: int, max_repeat_percent: int) -> Column:
    """True for documents too short to judge or repeating themselves."""
    return (F.col("n_words") < min_words) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(max_repeat_percent) * F.col("n_words")
    )


def apply_quality_rules(
    docs: DataFrame, fences: tuple[Fence, ...] = FENCES, reach: float = 3.0, min_words: int = 50,
    max_repeat_percent: int = 50, accuracy: int = 10_000, small_groups: int = 50_000,
) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    ``docs`` needs the columns text, lang and source; columns that bear the name of a result column are
    replaced. Null and empty texts have no words and fail the base rules. A null language or source is a
    group of its own. Rows that fail the base rules do not shape the fences; a group without other rows
    has no fence and needs none. Repeated rows are judged alike.
    """
    made = [*COUNTS, "base_failed", "kept"]
    rows = docs.drop(*made)
    # Non-deterministic in name only: it keeps the optimizer from copying the Python call into filters.
    counted = rows.withColumn("_counts", text_counts.asNondeterministic()("text")).select(
        *rows.columns, *[F.col("_counts")[name].alias(name) for name in COUNTS]
    ).withColumn("base_failed", base_failed(min_words, max_repeat_percent))

    quartiles = [
        F.percentile_approx(F.expr(fence.value), [0.25, 0.75], accuracy).alias(f"_{fence.name}") for fence in fences
    ]
    groups = (
        counted.where(~F.col("base_failed")).groupBy("lang", "source").agg(*quartiles)
        .withColumnsRenamed({"lang": "_lang", "source": "_source"})
    )
    groups = settle(groups)
    if groups.count() <= small_groups:  # a row takes under 200 bytes, so the texts need not be shuffled
        groups = F.broadcast(groups)
    joined = counted.join(
        groups, counted["lang"].eqNullSafe(groups["_lang"]) & counted["source"].eqNullSafe(groups["_source"]), "left"
    )
    inside = F.lit(True)
    for fence in fences:
        value, low, high = F.expr(fence.value), F.col(f"_{fence.name}")[0], F.col(f"_{fence.name}")[1]
        room = F.lit(reach) * F.greatest(high - low, F.lit(fence.least))
        inside &= value <= high + room
        if fence.low:
            inside &= value >= low - room
    return joined.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(inside)).select(
        *rows.columns, *made
    )
