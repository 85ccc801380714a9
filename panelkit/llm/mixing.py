"""Mixing the sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of fixed length. Every output shard draws how
many blocks it takes from each source: multinomial counts, conditioned on the totals that meet the
targets. Slot after slot, a source's blocks are taken in the order of a pseudorandom permutation of their
indexes, pass by pass, so no block comes a third time before all came twice. Slots and blocks then meet in
a join on the block's index.

The draws of all shards form a binary tree: each node splits the slots left to it between its halves, with
a random state seeded by the node's number. Any task can work out any shard alone, in logarithmic time,
and a repeated task repeats its draws. Only one row per source reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from panelkit.llm.measures import WORD
from panelkit.llm.settle import settle

SLOTS = "shard long, slot long, source_no int, pass long, block long, take long"


def share_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; a share stops at ``most`` times its size, and the excess goes to the
    others by weight until no share is above."""
    targets, left, free = [0.0] * len(sizes), float(total), set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left = max(0.0, left - sum(targets[i] for i in full))
        free -= full
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each ``index`` in a pseudorandom permutation of range(``size``), chosen by ``key``.

    Four rounds, each a multiplication and a shift that are permutations of the next power of two; values
    that land beyond ``size`` go round again until they fit.
    """
    bits = np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    half = (bits + np.uint64(1)) // np.uint64(2)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, m, k, h = out[todo], mask[todo], key[todo].astype(np.uint64), half[todo]
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93):
            x = ((x + k) * np.uint64(factor)) & m
            x ^= x >> h
            k = k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
        out[todo] = x
        todo = todo[x >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draw_part(own: np.ndarray, places: int, rng: np.random.Generator) -> np.ndarray:
    """How many of the slots ``own`` of each source fall into ``places`` drawn at random from all of them.

    The counts have the mean and covariance of such a draw at every size: normal draws whose sum is held fixed,
    rounded so that they add up.
    """
    total = int(own.sum())
    share = own / max(total, 1)
    spread = places * share * (total - places) / max(total - 1, 1)
    noise = rng.normal(size=len(own)) * np.sqrt(spread)
    wanted = places * share + noise - spread * (noise.sum() / max(spread.sum(), 1e-300))
    part = np.clip(np.floor(wanted), 0, own).astype(np.int64)
    while short := places - int(part.sum()):
        step = 1 if short > 0 else -1
        free = np.flatnonzero(part < own if short > 0 else part > 0)
        part[free[np.argsort(step * (part - wanted)[free], kind="stable")][: abs(short)]] += step
    return part


def draw_shard(shard: int, shards: int, shard_slots: int, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Per source, the slots taken by all shards before ``shard``, and by ``shard`` itself."""
    before, own, low, high, node = np.zeros_like(slots), slots.copy(), 0, shards, 1
    while high - low > 1:
        mid = (low + high) // 2
        left = draw_part(own, (mid - low) * shard_slots, np.random.default_rng([seed, node]))
        if shard < mid:
            own, high, node = left, mid, 2 * node
        else:
            before, own, low, node = before + left, own - left, mid, 2 * node + 1
    return before, own


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), share: float = 1.0, most: float = 3.0,
    block_words: int = 1024, shard_blocks: int = 4096, seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Returns (sizes, spans) of the mix.

    ``docs`` needs doc_id, text and source. Sources in code-point order, null last, take ``weights`` in
    turn and share ``share`` times all words; no source is taken more than ``most`` times.

    ``sizes``: one row per document with doc_id, source, size, source_size and target. ``spans``: one row
    for each piece of a document in each slot of the mix, with shard, slot, offset (its words' place in
    the slot), doc_id, pass, first_word and n_words. The words of a source's spans add up to its rounded
    target. Null and empty texts have size 0 and no spans; documents that repeat under one id count as
    separate rows in ``sizes`` and share their id in ``spans``. An empty table gives two empty results.
    """
    spark = docs.sparkSession
    sized = settle(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ))
    sources = sorted(
        (tuple(r) for r in sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()),
        key=lambda r: (r[0] is None, r[0] or ""),
    )
    sizes = [r[1] for r in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    plan = spark.createDataFrame(
        [(i, r[0], r[1], t) for i, (r, t) in enumerate(zip(sources, targets))],
        "source_no int, source string, source_size long, target double",
    )
    known = plan.withColumnRenamed("source", "_source")
    sized = sized.join(known, sized["source"].eqNullSafe(known["_source"])).drop("_source")

    wanted = np.array([round(t) for t in targets], dtype=np.int64)
    size = np.array(sizes, dtype=np.int64)
    blocks = -(-size // block_words)
    passes, rest = np.divmod(wanted, np.maximum(size, 1))
    slots = passes * blocks + -(-rest // block_words)
    shards = max(1, -(-int(slots.sum()) // shard_blocks))
    idle = shards * shard_blocks - int(slots.sum())  # the last places stay empty: a source without blocks
    drawn = np.append(slots, idle)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, own = draw_shard(int(shard), shards, shard_blocks, drawn, seed)
                before, own = before[:-1], own[:-1]
                no = np.repeat(np.arange(len(own)), own)
                if not len(no):
                    continue
                ordinal = before[no] + np.arange(len(no)) - np.repeat(np.cumsum(own) - own, own)
                turn, index = np.divmod(ordinal, blocks[no])
                full = size[no] // block_words
                inner = index < full  # the short last block of a source closes each pass
                index[inner] = permute(index[inner], full[inner], (turn * 1009 + no + seed)[inner])
                cut = (turn == passes[no]) & (ordinal == slots[no] - 1)
                take = np.where(cut, rest[no] - (rest[no] - 1) // block_words * block_words, block_words)
                place = permute(np.arange(len(no)), np.full(len(no), len(no)), np.full(len(no), shard + seed))
                yield pd.DataFrame(
                    {"shard": shard, "slot": place, "source_no": no, "pass": turn, "block": index, "take": take}
                )

    chosen = spark.range(shards).mapInPandas(fill, SLOTS)

    rows = sum(r[2] for r in sources)
    bucket = F.pmod(F.xxhash64("doc_id", "size"), F.lit(max(64, rows // 50_000)))
    placed = sized.where("size > 0").withColumn("bucket", bucket)
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select(
        "source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("bucket_start")
    )
    start = F.col("bucket_start") + F.coalesce(F.sum("size").over(in_bucket), F.lit(0))
    width = F.lit(block_words)
    pieces = (
        placed.join(starts, ["source_no", "bucket"]).withColumn("start", start)
        .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
        .withColumn("first_word", F.greatest(F.col("block") * width - F.col("start"), F.lit(0)))
        .withColumn("offset", F.col("start") + F.col("first_word") - F.col("block") * width)
        .withColumn("n_words", F.least(F.col("size") - F.col("first_word"), width - F.col("offset")))
        .select("source_no", "block", "doc_id", "first_word", "n_words", "offset")
    )
    spans = (
        chosen.join(pieces, ["source_no", "block"])
        .withColumn("n_words", F.least("n_words", F.col("take") - F.col("offset"))).where("n_words > 0")
        .select("shard", "slot", "offset", "doc_id", "pass", "first_word", "n_words")
    )
    return sized.drop("source_no"), spans


def mixed_documents(docs: DataFrame, spans: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as the mix takes them: one row for each pass and each unbroken run of words, with
    ``text`` cut to it. A document that a pass takes whole keeps its text as it is. Rows without doc_id have no
    place in the mix."""
    taken = spans.groupBy("doc_id").agg(F.collect_list(F.struct("pass", "first_word", "n_words")).alias("_taken"))

    @F.pandas_udf(ArrayType(StringType()))
    def cut(texts: pd.Series, taken: pd.Series) -> pd.Series:
        return pd.Series([cut_text(t, spans) for t, spans in zip(texts, taken)])

    return docs.join(taken, "doc_id").withColumn(text, F.explode(cut.asNondeterministic()(text, "_taken"))).select(*docs.columns)


def cut_text(text: str, spans: list) -> list[str]:
    """The runs of words that ``spans`` take from a text, in order of pass and place."""
    runs: list[list[int]] = []
    for turn, first, count in sorted((s["pass"], s["first_word"], s["n_words"]) for s in spans):
        if runs and runs[-1][0] == turn and runs[-1][2] == first:
            runs[-1][2] += count
        else:
            runs.append([turn, first, first + count])
    words = [m.span() for m in re.finditer(WORD, text)]
    return [text if last - first == len(words) else text[words[first][0] : words[last - 1][1]] for _, first, last in runs]
