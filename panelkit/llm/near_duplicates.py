"""N-gram Jaccard join: all pairs of texts whose sets of word n-grams are similar.

Texts with equal sets join once, through their first document. MinHash signatures are cut into bands, with
as many rows and bands as the target recall asks for, and texts meet where a band's hash is equal. Inside
such a bucket, one-bit sketches rule out most pairs; what remains links the texts into families. The full
n-gram sets then go to their family once, and all its pairs are verified there.

A large family has very many pairs. They are counted where they are found and never leave the task: it
returns, for each text, its number of links and one link into its group. Buckets and families beyond a
bounded size are split into blocks, and each pair of blocks is a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.groups import in_blocks, sorted_groups, whole_groups
from panelkit.llm.settle import settle

SKETCH_BITS = 192
SIGNED = "doc_id long, set_key binary, n_grams int, sketch array<long>, bands array<long>"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_grams(text: str | None, n: int) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct ``n``-word sequences of a text.

    Words are separated by ASCII white space. A text with fewer words has its whole sequence as its only
    gram; one without words has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    letters = raw[inside[1:-1]].astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    place = (np.arange(len(letters)) - np.repeat(first, lengths)).astype(np.uint64)
    words = mix(np.add.reduceat(mix(letters + (place << np.uint64(8)) + np.uint64(1)), first))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = mix(grams + words[i : len(words) - n + 1 + i])
    return np.unique(grams)


def band_shape(similarity: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair of ``similarity`` with ``recall``."""
    best = (1, 1)
    for rows in range(1, most_hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most_hashes:
            return best
        best = (bands, rows)
    return best


def min_hashes(grams: np.ndarray, count: int) -> np.ndarray:
    """The minimum of each of ``count`` 32-bit hash functions over the grams."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**31, count, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, count, dtype=np.uint32)[:, None]
    folded = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    for i in range(0, len(folded), 1024):
        np.minimum(least, (folded[None, i : i + 1024] * factors + shifts).min(axis=1), out=least)
    return least


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest item that the links (a, b) reach from it."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root.copy())
        root = root[root]
        if (root == before).all():
            break
    return root


def alike(group: pd.DataFrame, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of the pairs whose sizes and sketches allow ``similarity``.

    A pair at the similarity agrees in (1 + similarity) / 2 of the bits; 4.5 deviations are allowed.
    """
    agree = (1 + similarity) / 2
    most_apart = SKETCH_BITS * (1 - agree) + 4.5 * math.sqrt(SKETCH_BITS * agree * (1 - agree))
    sketch = np.stack(group["sketch"].to_numpy()).view(np.uint64)
    sizes, own = group["n_grams"].to_numpy(), group["own"].to_numpy()
    across = group["i"].iloc[0] != group["j"].iloc[0]  # each block is compared with itself elsewhere
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]  # a block pair may hold a single row
    for a in range(len(group) - 1):
        apart = np.bitwise_count(sketch[a] ^ sketch[a + 1 :]).sum(axis=1)
        low, high = np.minimum(sizes[a], sizes[a + 1 :]), np.maximum(sizes[a], sizes[a + 1 :])
        near = (apart <= most_apart) & (low >= similarity * high)
        if across:
            near &= own[a] != own[a + 1 :]
        found = np.flatnonzero(near) + a + 1
        left.append(np.full(len(found), a))
        right.append(found)
    return np.concatenate(left), np.concatenate(right)


def verified(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs (a, b), sorted by a, have sets of at least ``similarity``."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
    marked, last, holds = np.zeros(1 + max(int(c.max()) for c in codes), bool), -1, np.zeros(len(a), bool)
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        if x != last:
            marked[codes[last]] = False
            marked[codes[x]] = True
            last = x
        shared = np.count_nonzero(marked[codes[y]])
        holds[k] = shared >= similarity * (len(codes[x]) + len(codes[y]) - shared)
    return holds


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.999, bucket_rows: int = 4096,
    family_grams: int = 4_000_000,
) -> DataFrame:
    """One row per document with doc_id, copy_of (the smallest doc_id with the same set of n-grams), class_id
    (the smallest doc_id that links reach from it) and n_links (different sets of n-grams whose similarity
    to its own is at least ``similarity``).

    Texts without words, null ones included, are alike to nothing and form classes of their own. Rows
    without doc_id are left out: nothing could refer to them. Repeated rows under one id give one row.
    Other columns are ignored. An empty table gives an empty result.
    """
    bands, rows = band_shape(similarity, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scatter = mix(np.arange(rows, dtype=np.uint64) + np.uint64(1))
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = word_grams(text, words)
                if not len(grams):
                    out.append((doc_id, None, 0, None, None))
                    continue
                least = min_hashes(grams, max(bands * rows, SKETCH_BITS))
                bits = (least[:SKETCH_BITS] * np.uint32(0x9E3779B1)) >> np.uint32(31)
                sketch = np.packbits(bits.astype(np.uint8)).view(np.int64)
                keys = mix(mix(least[: bands * rows].reshape(bands, rows).astype(np.uint64) + scatter).sum(axis=1))
                digest = blake2b(grams.tobytes(), digest_size=16).digest()
                out.append((doc_id, digest, len(grams), sketch, keys.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "set_key", "n_grams", "sketch", "bands"])

    def relate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "band", "key", "i", "j"):
            ids, (a, b) = group["doc_id"].to_numpy(), alike(group, similarity)
            root = roots(len(ids), a, b)
            moved = np.flatnonzero(root != np.arange(len(ids)))
            if len(moved):
                yield pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "family", "i", "j"):
            ids, (a, b) = group["doc_id"].to_numpy(), alike(group, similarity)
            if not len(a):
                continue
            sets = [word_grams(text, words) for text in group["text"]]
            holds = verified(sets, a, b, similarity)
            a, b = a[holds], b[holds]
            count = np.bincount(np.concatenate([a, b]), minlength=len(ids))
            linked = np.flatnonzero(count)
            if len(linked):
                yield pd.DataFrame({"a": ids[linked], "b": ids[roots(len(ids), a, b)[linked]], "n_links": count[linked]})

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = settle(texts.mapInPandas(sign, SIGNED))
    copies = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("copy_of"))
    owners = signed.join(copies, "set_key").where("doc_id = copy_of").dropDuplicates(["doc_id"])

    banded = owners.select("doc_id", "n_grams", "sketch", F.posexplode("bands").alias("band", "key"))
    buckets = in_blocks(banded.withColumn("one", F.lit(1)), ["band", "key"], "one", bucket_rows)
    related = sorted_groups(buckets, "band", "key", "i", "j").mapInPandas(relate, "a long, b long")
    families = connected_components(related).toDF("doc_id", "family")

    members = in_blocks(owners.select("doc_id", "n_grams", "sketch").join(families, "doc_id"), ["family"], "n_grams", family_grams)
    with_text = members.join(texts.dropDuplicates(["doc_id"]), "doc_id")
    stars = settle(
        sorted_groups(with_text, "family", "i", "j").mapInPandas(verify, "a long, b long, n_links long")
    )

    counts = stars.groupBy("a").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(stars.select("a", "b")).toDF("a", "class_id").join(counts, "a").withColumnRenamed("a", "copy_of")
    return (
        signed.select("doc_id", "set_key").join(copies, "set_key", "left")
        .select("doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of")).join(classes, "copy_of", "left")
        .select(
            "doc_id", "copy_of", F.coalesce("class_id", "copy_of").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
        .dropDuplicates(["doc_id"])
    )
