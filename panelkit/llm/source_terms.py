"""How the sources of a corpus differ in the words they use.

Words are counted by sorting pointers, not by making a string of each word. A task gathers a shard of texts as
they lie in their Arrow buffers, points at every place where a word starts, and sorts the pointers with a
multikey quicksort: by eight bytes at a time, and further only within slices that are still equal. Each run of equal
words then gives the word's occurrences and its documents. Only these counts cross the network.

Sources are compared by smoothed shares of the words that a language uses in enough documents. Shares are whole
billionths, so that sums come out the same whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.settle import settle

SHARD_BYTES = 4 << 20
HELD_ROWS = 400_000  # a task adds up its shards until it has so many counts
COUNTED = "lang string, source string, term string, n long, docs long"
#: Each byte as it counts in a term: letters in lower case, bytes of other characters as they are, 0 for the rest.
FOLDED = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def sort_terms(folded: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms at ``start`` by group and then by their bytes, and where in it a new one begins.
    Equal terms of a group keep their order."""
    padded = np.concatenate([folded, np.zeros(8, np.uint8)])
    words = np.ndarray(len(folded) + 1, ">u8", padded, strides=(1,))  # the eight bytes from each place on

    def key(terms: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(length[terms] - depth, 0, 8)
        past = np.uint64(8) * (8 - left).astype(np.uint64)
        bytes_ = words[np.minimum(start[terms] + depth, len(folded))].astype(np.uint64)
        return np.where(left > 0, bytes_ >> past << past, np.uint64(0))

    order, slots, depth = np.arange(len(start)), np.arange(len(start)), 0
    first, part = np.zeros(len(start), bool), group
    while len(slots):
        terms = order[slots]
        value = key(terms, depth)
        sort = np.lexsort((value, part))
        terms, value, part = terms[sort], value[sort], part[sort]
        order[slots] = terms
        new = np.concatenate([[True], (value[1:] != value[:-1]) | (part[1:] != part[:-1])])
        first[slots] |= new
        depth += 8
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(new)))
        longest = np.maximum.reduceat(length[terms], begins)
        tied = np.repeat((sizes > 1) & (longest > depth), sizes)
        part = np.repeat(np.arange(len(begins)), sizes)[tied]
        slots = slots[tied]
    return order, first


def count_terms(data: np.ndarray, ends: np.ndarray, group: np.ndarray) -> pa.Table:
    """(group, term, n, docs) of the terms in ``data``, where document i lies from ``ends[i]`` to ``ends[i + 1]``
    and belongs to ``group[i]``."""
    folded = FOLDED[data]
    inside = folded != 0
    opens = inside & ~np.concatenate([[False], inside[:-1]])[: len(inside)]
    borders = ends[:-1][ends[:-1] < len(folded)]
    opens[borders] = inside[borders]  # terms end with their document
    start = np.flatnonzero(opens)
    closes = np.append(~inside, True)
    closes[borders] = True
    stops = np.flatnonzero(closes)
    stop = stops[np.searchsorted(stops, start, "right")]
    doc = np.searchsorted(ends, start, "right") - 1
    order, first = sort_terms(folded, start, stop - start, group[doc])

    runs = np.flatnonzero(first)
    docs = doc[order]
    fresh = np.concatenate([[0], np.cumsum(first | np.append(True, docs[1:] != docs[:-1])[: len(docs)])])
    # Terms and the gaps between them, in the order of the texts, make one Arrow column; every second value is a term.
    offsets = np.stack([start, stop], axis=1).ravel() if len(start) else np.zeros(2, np.int64)
    column = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(folded)])
    after = np.append(runs[1:], len(first))[: len(runs)]
    return pa.table({
        "group": group[docs[runs]], "term": column.take(pa.array(2 * order[runs])).cast(pa.string()),
        "n": after - runs, "docs": fresh[after] - fresh[runs],
    })


def shards(batch: pa.RecordBatch, group: np.ndarray) -> Iterator[pa.Table]:
    """The counts of a batch of documents, a bounded shard of text at a time."""
    column = batch.column("text").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(group):
        after = max(row + 1, int(np.searchsorted(ends, ends[row] + SHARD_BYTES, "right")) - 1)
        begin, end = int(ends[row]), int(ends[after])
        if end - begin <= SHARD_BYTES:
            yield count_terms(data[begin:end], ends[row : after + 1] - begin, group[row:after])
        else:  # one long document: cut between terms, and counted as one
            parts = []
            while begin < end:
                cut = min(begin + SHARD_BYTES, end)
                while cut < end and FOLDED[data[cut]]:
                    cut += 1
                parts.append(count_terms(data[begin:cut], np.array([0, cut - begin]), group[row:after]))
                begin = cut
            yield added(parts, docs="max")
        row = after


def added(tables: list[pa.Table], docs: str = "sum", keys: tuple[str, ...] = ("group", "term")) -> pa.Table:
    """The counts of several tables as one."""
    total = pa.concat_tables(tables).group_by(list(keys), use_threads=False).aggregate([("n", "sum"), ("docs", docs)])
    return total.rename_columns([*keys, "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each term occurs in a source and in how many of its documents.

    A term is a run of ASCII letters and characters beyond ASCII; only A to Z lose their case. ``docs`` needs
    text, lang and source; nulls count as empty text. Repeated rows count as documents of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, rows = ("lang", "source", "term"), [], 0
        for batch in batches:
            group, names = pd.MultiIndex.from_frame(batch.select(["lang", "source"]).to_pandas()).factorize()
            names = [pa.array(names.get_level_values(i).to_numpy(object), pa.string()) for i in (0, 1)] if len(group) else []
            for table in shards(batch, group):
                columns = [name.take(table["group"].combine_chunks()) for name in names]
                held.append(pa.table([*columns, table["term"], table["n"], table["docs"]], [*keys, "n", "docs"]))
                rows += len(table)
                if rows >= HELD_ROWS:
                    held = [added(held, keys=keys)]
                    rows = len(held[0])
                    if rows >= HELD_ROWS // 2:
                        yield from held[0].to_batches(max_chunksize=100_000)
                        held, rows = [], 0
        if held:
            yield from added(held, keys=keys).to_batches(max_chunksize=100_000)

    known = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # Dealt by term, so that the sums over the sources of a language need no further shuffle.
    dealt = known.mapInArrow(count, COUNTED).repartition("lang", "term")
    return dealt.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def billionths(n: str, total: str, terms: str, smoothing: int) -> Column:
    """The smoothed share of ``n`` in ``total``, in whole billionths and one more, so that it is never 0."""
    return F.expr(f"1 + (1000000000 * cast({n} + {smoothing} AS decimal(20, 0))) div cast({total} + {smoothing} * {terms} AS decimal(20, 0))")


def source_divergence(
    docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50, block_terms: int = 4096
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs``.

    Part ``pair``: the other sources of the language, ranked by how far their shares of all kept terms lie
    apart. Part ``term``: the ``top_terms`` terms that the source uses more than its language does, by how much.
    A language keeps the terms of at least ``min_docs`` of its documents. Ties go by item. A source without
    terms, or a language without kept terms, still has its pairs. Nulls in text, lang and source count as empty
    text. An empty table gives an empty result.
    """
    same = Window.partitionBy("lang", "term")  # a row for each source of the language
    used = settle(
        term_counts(docs).withColumns({"lang_n": F.sum("n").over(same), "lang_docs": F.sum("docs").over(same)})
        .where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs")
    )
    kept = used.select("lang", "term", "lang_n").distinct()
    by_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = settle(
        docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(by_lang, "lang", "left").fillna(0)
        .withColumn("least", F.when(F.col("terms") > 0, billionths("0", "total", "terms", smoothing)).otherwise(0))
        .withColumn("blocks", F.ceil((F.col("terms") + 1) / block_terms).cast("int"))
    )
    shares = used.join(groups, ["lang", "source"]).withColumn("share", billionths("n", "total", "terms", smoothing))

    more = F.col("share") - billionths("lang_n", "lang_total", "terms", smoothing)
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
        .where("value > 0").withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top_terms)
    )

    def apart(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source")
        row, names = shares["term"].factorize()
        table = np.tile(sources["least"].to_numpy(np.int64), (len(names), 1))
        table[row, np.searchsorted(sources["source"].to_numpy(object), shares["source"].to_numpy(object))] = shares["share"]
        names, count = sources["source"].to_numpy(object), len(sources)
        sums = np.concatenate([np.abs(table - table[:, [i]]).sum(axis=0) for i in range(count)]) if count else []
        out = pd.DataFrame({"lang": sources["lang"].iloc[0] if count else "", "source": np.repeat(names, count), "item": np.tile(names, count), "value": sums})
        return out[out["source"] != out["item"]]

    # Blocks of terms bound what a task holds; the distances of all blocks add up.
    cells = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "share")
    sides = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "least")
    pairs = (
        cells.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block"))
        .applyInPandas(apart, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(group))
    )
    return pairs.union(terms)


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sizes AS (
    SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), used AS (
    SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), totals AS (
    SELECT lang, source, coalesce(sum(n), 0) AS total FROM sources LEFT JOIN used USING (lang, source) GROUP BY ALL
), grid AS (
    SELECT lang, source, term, coalesce(u.n, 0) AS n,
           1 + 1000000000 * (coalesce(u.n, 0) + 5) // (t.total + 5 * v) AS p,
           1 + 1000000000 * (k.n + 5) // (s.total + 5 * v) AS q
    FROM totals t JOIN sizes s USING (lang) JOIN kept k USING (lang) LEFT JOIN used u USING (lang, source, term)
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM grid x JOIN grid y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM grid WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
