"""What each filter of a cleaning chain removes, in every order that the filters could have.

A document's failures form a mask of five bits, and everything that the audit says follows from how many
documents have each mask. These counts add up across tasks, so the texts are read once.

Finding copies is the one filter that looks beyond a document. A counting Bloom filter comes first: every task
counts the cells of its texts, and the merged sketch keeps the cells that were hit more than once. A text with a
cell that only it has hit is surely unique. Only the others are grouped by the digest of their full text, to find
the smallest id of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.settle import settle

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
#: The sketch has this many cells (a multiple of 1024), so what is collected and broadcast has 16 MB at most. With far more texts than
#: cells it clears fewer of them, which costs a narrow shuffle but changes no result.
CELLS = 1 << 27
SLICES = 128


def failures(raw: bytes, chars: int) -> int:
    """The mask of the filters that a text fails on its own: too short, repetitive, shouting or full of marks."""
    words = raw.split()
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * chars) << 2
        | (len(raw) > len(raw.translate(None, MARKS))) << 3
    )


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask, digest) of every document: its source, own failures and the digest of its text."""

    @F.pandas_udf("mask int, digest binary")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                raw = (text or "").encode("utf-8")
                rows.append((failures(raw, len(text or "")), sha256(raw).digest()))
            yield pd.DataFrame(rows, columns=["mask", "digest"])

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), judge.asNondeterministic()("text").alias("found"))
    return rows.select("doc_id", "part", "found.mask", "found.digest")


def cells_of(digests: pd.Series, count: int) -> np.ndarray:
    """The two cells of each text in a sketch of ``count`` cells."""
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<u4").reshape(-1, 2) % count


def repeated_cells(digests: DataFrame, size: int = CELLS) -> np.ndarray:
    """A bit for each cell of the sketch, set where more than one text hit it."""
    width = size // SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hit = [np.unique(cells_of(batch["digest"], size), axis=None, return_counts=True) for batch in batches if len(batch)]
        if not hit:
            return
        cells = np.sort(np.concatenate([np.repeat(cell, np.minimum(times, 2)) for cell, times in hit]))
        third = np.concatenate([[False, False], cells[2:] == cells[:-2]])[: len(cells)]  # two hits say it all
        cells = cells[~third]
        edges = np.searchsorted(cells, np.arange(SLICES + 1) * width)
        parts = [(i, cells[a:b].astype("<u4").tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        yield pd.DataFrame(parts, columns=["slice", "cells"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, times = None, np.zeros(width, np.uint8)

        def found() -> pd.DataFrame:
            bits = np.packbits(times > 1, bitorder="little").tobytes()
            return pd.DataFrame([(current, bits)], columns=["slice", "bits"])

        for batch in batches:
            for part, cells in zip(batch["slice"], batch["cells"]):
                if part != current and current is not None:
                    yield found()
                    times[:] = 0
                current = part
                cell, more = np.unique(np.frombuffer(cells, "<u4") - part * width, return_counts=True)
                times[cell] = np.minimum(times[cell] + more, 2)
        if current is not None:
            yield found()

    sketches = digests.mapInPandas(count, "slice int, cells binary")
    merged = sketches.repartition("slice").sortWithinPartitions("slice").mapInPandas(merge, "slice int, bits binary")
    bits = np.zeros((SLICES, width // 8), np.uint8)
    for row in merged.collect():
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def with_copies(rows: DataFrame, sketch_cells: int = CELLS) -> DataFrame:
    """``rows`` of :func:`judged` with the failure of texts that a smaller id has too added to ``mask``."""
    bits = rows.sparkSession.sparkContext.broadcast(repeated_cells(rows.select("digest"), sketch_cells))

    @F.pandas_udf("boolean")
    def may_repeat(digests: pd.Series) -> pd.Series:
        cells = cells_of(digests, sketch_cells)
        return pd.Series(((bits.value[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=1))

    marked = settle(rows.withColumn("repeats", may_repeat("digest")))
    repeats = marked.where("repeats")
    first = repeats.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    found = repeats.join(first, ["doc_id", "digest"], "left").withColumn("mask", F.col("mask") + F.when(copy, COPY).otherwise(0))
    return marked.where("NOT repeats").select("doc_id", "part", "mask").union(found.select("doc_id", "part", "mask"))


def audit_steps() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every (filter order, step), and for each count of a step the weight that it gives to every mask."""
    masks, steps = np.arange(1 << len(FILTERS)), []
    weights: dict[str, list[np.ndarray]] = {name: [] for name in ("kept", "removed", "redundant", "unique_fails", "shapley")}
    value = {}
    for own in range(len(FILTERS)):  # how many orders remove a mask by this filter: those where it comes first
        fails = np.array([bin(mask).count("1") for mask in masks])
        value[own] = np.where(masks >> own & 1, factorial(len(FILTERS)) // np.maximum(fails, 1), 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = FILTERS.index(name)
            bit = 1 << own
            steps.append(("".join(order), step))
            weights["kept"].append(masks & (before | bit) == 0)
            weights["removed"].append((masks & bit > 0) & (masks & before == 0))
            weights["redundant"].append((masks & bit > 0) & (masks & before > 0))
            weights["unique_fails"].append(masks == bit)
            weights["shapley"].append(value[own])
            before |= bit
    return steps, {name: np.array(rows, dtype=np.int64) for name, rows in weights.items()}


def audit_filters(docs: DataFrame, labels: DataFrame, sketch_cells: int = CELLS) -> DataFrame:
    """One row per part (source), filter_order and step, with what that step does there.

    The filters: A drops texts of under 50 words, B those with under 65 % distinct words, C those with over 5 %
    capitals A to Z, D those with one of ``#$%&*|``, and E those that a smaller doc_id has too, in any source.
    Columns: kept, removed, redundant (fails here, removed earlier), unique_fails (fails only here), good_lost
    and toxic_lost (removed here although, or because, ``labels`` says quality 1 or toxic 1) and shapley (what the
    filter removes, summed over all orders).

    ``docs`` needs doc_id, text and source. Null texts are empty, a null source is the part ''. A row without
    doc_id is no copy, and none is a copy of it; rows that repeat under one id are not copies of each other.
    An empty table gives an empty result.
    """
    known = labels.groupBy("doc_id").agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic")
    )
    counts = (
        with_copies(settle(judged(docs)), sketch_cells).join(known, "doc_id", "left").groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
        .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))  # 32 at most
    )
    steps, weights = audit_steps()
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, masks in zip(batch["part"], batch["masks"]):
                table = np.zeros((1 << len(FILTERS), 3), np.int64)
                for row in masks:
                    table[row["mask"]] = row["n"], row["good"], row["toxic"]
                out = pd.DataFrame(steps, columns=["filter_order", "step"])
                out.insert(0, "part", part)
                for name, weight in weights.items():
                    out[name] = weight @ table[:, 0]
                out["good_lost"], out["toxic_lost"] = weights["removed"] @ table[:, 1], weights["removed"] @ table[:, 2]
                yield out

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in columns)
    return counts.mapInPandas(expand, schema)


FILTER_AUDIT_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failed AS (
    SELECT docs.part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           [len(words) < 50,
            100 * len(list_distinct(words)) < 65 * len(words),
            100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * len(text),
            regexp_matches(text, '[#$%&*|]'),
            doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
    FROM docs LEFT JOIN labels USING (doc_id)
), masks AS (
    SELECT part, list_where(['A', 'B', 'C', 'D', 'E'], fails) AS fails,
           count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic
    FROM failed GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT [a.x, b.x, c.x, d.x, e.x] AS filters FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT array_to_string(filters, '') AS filter_order, step, filters[step] AS own, filters[:step - 1] AS earlier
    FROM orders, range(1, 6) r(step)
), counted AS (
    SELECT part, filter_order, step, own,
           sum(n) FILTER (NOT list_has_any(fails, list_append(earlier, own))) AS kept,
           sum(n) FILTER (list_contains(fails, own) AND NOT list_has_any(fails, earlier)) AS removed,
           sum(n) FILTER (list_contains(fails, own) AND list_has_any(fails, earlier)) AS redundant,
           sum(n) FILTER (fails = [own]) AS unique_fails,
           sum(good) FILTER (list_contains(fails, own) AND NOT list_has_any(fails, earlier)) AS good_lost,
           sum(toxic) FILTER (list_contains(fails, own) AND NOT list_has_any(fails, earlier)) AS toxic_lost
    FROM masks, steps GROUP BY ALL
)
SELECT part, filter_order, step::INTEGER AS step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::BIGINT AS shapley
FROM counted
"""
