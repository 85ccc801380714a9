"""Telling the language of a text from its letters.

A multinomial naive Bayes model over short runs of letters. Each run of one to four characters is hashed to
a column of a matrix that holds its log-probability in every language, so the model has a fixed width, whatever
the texts hold. Training counts runs per language, which adds up across tasks. The matrix is broadcast, and a
batch of texts is scored at once from the few columns that its texts have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 4  # characters in a run
BITS = 15
BUCKETS = 1 << BITS
SLICE = 1 << 20
NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, counts) of the runs of up to LONGEST characters in a text. Case is ignored, and whatever is no
    letter counts as one space."""
    plain = NO_LETTERS.sub(" ", f" {text.lower()} ")
    counts = np.zeros(BUCKETS, np.int64)
    for begin in range(0, len(plain), SLICE):  # long texts go slice by slice
        part = plain[begin : begin + SLICE + LONGEST - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, "<u4").astype(np.uint64)
        runs = np.zeros(len(codes), np.uint64)
        for size in range(1, LONGEST + 1):
            if len(codes) < size:
                break
            runs = runs[: len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1 :] + np.uint64(1)
            hashed = (runs[:SLICE] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
            counts += np.bincount(hashed.astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``odds`` has a row per bucket and a column per language; ``prior`` has each language's log share."""

    languages: list[str]
    prior: np.ndarray
    odds: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        known = [i for i, text in enumerate(texts) if self.languages and has_letter(text)]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not known:
            return names, scores
        buckets, counts = zip(*(letter_runs(texts[i]) for i in known))
        starts = np.cumsum([0, *map(len, buckets[:-1])])
        weighed = self.odds[np.concatenate(buckets)] * np.concatenate(counts)[:, None]
        total = np.add.reduceat(weighed, starts, axis=0) + self.prior
        best = total.argmax(axis=1)
        scores[known] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        for i, language in zip(known, best.tolist()):
            names[i] = self.languages[language]
        return names, scores


def train_language_model(docs: DataFrame, most_docs: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang).

    A language with more than ``most_docs`` documents is learned from about so many, chosen by a hash of their
    ids; its share of all documents counts in full. Rows without a language teach nothing, nor do texts without
    letters. Other columns are ignored. Without any rows the model knows no language.
    """
    spark = docs.sparkSession
    labelled = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    sizes = sorted(tuple(r) for r in labelled.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    shares = spark.createDataFrame([(lang, min(1.0, most_docs / n)) for lang, n in sizes], "lang string, taken double")
    chance = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(1_000_000)) / 1e6
    chosen = labelled.join(shares, "lang").where(chance < F.col("taken")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if has_letter(text):
                    buckets, counts = letter_runs(text)
                    seen.setdefault(lang, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for lang, counts in seen.items():
            buckets = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": buckets, "n": counts[buckets]})

    rows = chosen.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = [lang for lang, _ in sizes]
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[rows["bucket"].to_numpy(np.int64), pd.Index(languages).get_indexer(rows["lang"])] += rows["n"].to_numpy(float)
    documents = np.array([n for _, n in sizes], float)
    return LanguageModel(languages, np.log(documents / documents.sum()), np.log(table / table.sum(axis=0)))


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct (lang_pred, score) for each whole text of ``docs``: the likeliest language and its probability.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if the model knows no
    language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages times BUCKETS numbers

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(texts.iloc[i : i + 256].tolist()) for i in range(0, len(texts), 256)]
            yield pd.DataFrame({
                "lang_pred": [name for names, _ in parts for name in names],
                "score": np.concatenate([np.zeros(0), *(scores for _, scores in parts)]),
            })

    return predict.asNondeterministic()(text)  # in name only: keeps the optimizer from repeating the call
