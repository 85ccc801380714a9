"""Token ids of a corpus in compact files, in the order of the document ids.

A dataset is a folder of Parquet files that Spark writes and commits, so a lost executor leaves no torn
file. Each row is one record of up to ``record_ids`` ids (more only if a single document has more), coded by
``word_codes``:

    shard, record     place of the record: shards in order, records in order within the shard
    doc_ids, lengths  the documents of the record and their numbers of ids, in ascending id order
    words, escapes    the coded ids, as little-endian 64-bit words
    offsets           the first word of every block of ids, to decode any part alone
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.tokens import word_tokenizer
from panelkit.llm.word_codes import decode, encode

RECORD = (
    "shard int, record long, doc_ids array<long>, lengths array<long>, n_ids long, "
    "words binary, escapes binary, offsets array<int>"
)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, partition_rows: int = 10_000,
    record_ids: int = 131_072,
) -> None:
    """Encode the whole ``text`` of every row, append ``end_id`` and write the ids below ``path``.

    Null and empty texts have the end id only. Rows with equal doc_id stay separate, in any order; rows
    without doc_id come first. Other columns are ignored. An empty table gives an empty dataset.
    """

    def record(shard: int, number: int, ids: list[int], packed: list[bytes]) -> pd.DataFrame:
        values = np.frombuffer(b"".join(packed), dtype="<u4")
        words, escapes, offsets = encode(values)
        return pd.DataFrame({
            "shard": [shard], "record": [number], "doc_ids": [ids], "lengths": [[len(p) // 4 for p in packed]],
            "n_ids": [len(values)], "words": [words.astype("<u8").tobytes()],
            "escapes": [escapes.astype("<u8").tobytes()], "offsets": [offsets],
        })

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = word_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        shard, number, size = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        packed: list[bytes] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                packed.append(tokenizer.encode(text) + end)
                size += len(packed[-1]) // 4
                if size >= record_ids:
                    yield record(shard, number, ids, packed)
                    number, size, ids, packed = number + 1, 0, [], []
        if ids:
            yield record(shard, number, ids, packed)

    parts = max(1, -(-docs.count() // partition_rows))
    (
        docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
        .mapInPandas(write, RECORD).write.mode("errorifexists").parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers) and, if wanted, ids."""
    records = spark.read.schema(RECORD).parquet(path)
    shards = records.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("shard_start"))
    in_shard = Window.partitionBy("shard").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    starts = records.select(
        "shard", "record", F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0)).alias("record_start")
    ).join(shards, "shard").select("shard", "record", (F.col("shard_start") + F.col("record_start")).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, escapes = np.frombuffer(row.words, "<u8"), np.frombuffer(row.escapes, "<u8")
                ids = decode(words, escapes, np.asarray(row.offsets, np.int64), int(row.n_ids)).astype("<u4")
                lengths = np.asarray(row.lengths, np.int64)
                within = np.cumsum(lengths) - lengths
                parts = [ids[a : a + n] for a, n in zip(within, lengths)]
                out = pd.DataFrame({
                    "shard": row.shard, "record": row.record, "doc_id": pd.array(row.doc_ids, "Int64"),
                    "within": within, "n_tokens": lengths, "ids_crc32": [zlib.crc32(p) for p in parts],
                })
                yield out.assign(ids=[p.astype(np.int64) for p in parts]) if with_ids else out

    schema = "shard int, record long, doc_id long, within long, n_tokens long, ids_crc32 long"
    documents = records.mapInPandas(read, schema + ", ids array<long>" * with_ids)
    return documents.join(starts, ["shard", "record"]).select(
        "doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
