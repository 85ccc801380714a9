"""The corpus operators applied to the tables below a folder, each with its production parameters."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.filter_audit import audit_filters
from panelkit.llm.language_id import language_of, train_language_model
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_duplicates import near_duplicates
from panelkit.llm.neighbours import nearest_neighbours
from panelkit.llm.packing import Limits, pack_documents
from panelkit.llm.page_text import extract_pages
from panelkit.llm.perspectives import rotate_perspectives
from panelkit.llm.quality_model import quality_score, train_quality_model
from panelkit.llm.quality_rules import COUNTS, apply_quality_rules
from panelkit.llm.repeats import repeated_passages, without_ranges
from panelkit.llm.source_terms import source_divergence
from panelkit.llm.token_files import read_tokens, write_tokens
from panelkit.llm.tokens import tokenizer_file
from panelkit.plans.workspace import shared_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of its sources takes. Rows that repeat under one id share its words
    by their sizes."""
    sizes, spans = mix_sources(table(spark, base_dir, "documents"))
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("n"))
    same = Window.partitionBy("doc_id").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    shared = sizes.where("size > 0").join(taken, "doc_id").withColumns({
        "upto": F.sum("size").over(same), "all": F.sum("size").over(Window.partitionBy("doc_id"))})
    counted = shared.withColumn("taken", F.expr("n * upto div all - n * (upto - size) div all"))
    rest = sizes.where("size = 0").unionByName(sizes.where("size > 0").join(taken, "doc_id", "left_anti")).withColumn("taken", F.lit(0).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    return counted.select(*columns).union(rest.select(*columns))


def token_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and list each document as the files hold it."""
    path = f"{shared_dir(spark)}/token-files-{uuid4().hex}"
    write_tokens(table(spark, base_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus packed into sequences of at most 4096 tokens, one row per piece."""
    limits = Limits(segments=4096)  # very short documents then leave no padding either
    return pack_documents(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), limits=limits, with_ids=False)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    judged = apply_quality_rules(table(spark, base_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links to different texts."""
    return near_duplicates(table(spark, base_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that the corpus repeats are removed. A character
    that a cut divides counts by its bytes, but is missing in the text that is left."""

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in batch.itertuples(index=False):
                kept, size, removed, spans = without_ranges(text, ranges)
                rest = kept.decode("utf-8", "ignore") if removed else text or ""
                rows.append((doc_id, size, removed, spans, sha256(kept).hexdigest(), rest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.join(repeated_passages(docs), "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    )


def quality_scores(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, from a model that never saw a fifth of the labels."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = train_quality_model(docs, known)
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def dialogue_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as chat data, once for each of its speakers."""
    return rotate_perspectives(table(spark, base_dir, "conversations"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw a fifth of them."""
    docs = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and which words set each apart."""
    return source_divergence(table(spark, base_dir, "documents"))


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five cleaning filters remove from each source, in every order."""
    return audit_filters(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
