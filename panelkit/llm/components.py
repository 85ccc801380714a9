"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.settle import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round points the larger neighbours of every node, then its smaller ones, at the smallest node it
    knows. The graph becomes a set of stars within about a logarithmic number of rounds. Only minima are
    aggregated, so a node with very many neighbours is never gathered into one row.
    """
    stars = settle(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        stars = settle(inner.where("a <> b").distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = stars.select(F.col("b").alias("node")).distinct()
            return stars.toDF("node", "component").union(roots.select("node", "node"))
        before = now
