"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; all but the last keep the columns of ``docs``,
whatever their names. An empty table passes through as one. ``run`` writes the result as Parquet in the cluster's
shared folder and hands the reread table to the next stage, so a failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.mixing import mix_sources, mixed_documents
from panelkit.llm.near_duplicates import near_duplicates
from panelkit.llm.packing import pack_documents
from panelkit.llm.quality_rules import COUNTS, apply_quality_rules
from panelkit.llm.repeats import remove_repeated_passages
from panelkit.llm.tokens import tokenizer_file
from panelkit.plans.workspace import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    own = {c: f"_own_{c}" for c in (*COUNTS, "base_failed", "kept") if c in docs.columns}
    judged = apply_quality_rules(docs.withColumnsRenamed(own))
    return judged.where("kept").select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def with_ids(stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply ``stage`` to all of ``docs``: a row without doc_id goes by a hash of what it holds meanwhile."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    named = docs.withColumns({"_nameless": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", -1 - F.abs(content % 2**62))})
    return stage(named).withColumn("doc_id", F.when(~F.col("_nameless"), F.col("doc_id"))).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates. Rows that repeat under one id are one document."""

    def keep(docs: DataFrame) -> DataFrame:
        first = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
        return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)

    return with_ids(keep, docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out passages of fifty words or more, and of 250 bytes or more, that the corpus repeats."""
    return with_ids(lambda docs: remove_repeated_passages(docs, width=250, min_words=50), docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    mixed = with_ids(lambda docs: mixed_documents(docs, mix_sources(docs)[1]), docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of the documents below ``base_dir``."""
    docs, folder = spark.read.parquet(f"{base_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
