"""Finding farms that go on under a new number.

A farm that leaves the register and one that enters it later may be the same. Candidates share a canton and at least
one of birth and founding year, at about the same farmland. How much each agreement counts is learned from the
candidates themselves: two classes of pairs, same farm and not, are fitted to the counts of agreement patterns by
expectation-maximisation. A pair is linked if it is likelier the same farm than not, and each side's best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.plans import panel
from panelkit.plans.panel import FID, YR
from panelkit.plans.workspace import shared_dir

SAME = ("farmerBirthYear", "foundingYear", "zone", "farmType", "legalForm", "organic")
MEASURES = tuple(config.STRUCTURE_MEASURES.values())
BLOCKS = (("farmerBirthYear", "foundingYear"), ("foundingYear", "farmType"), ("farmerBirthYear", "farmType"))
LAND_STEP = 0.25  # width of a block in the logarithm of farmland


def profiles(register: DataFrame) -> DataFrame:
    """One row per farm: its first and last year, what it said of itself first and last, and its typical measures."""
    aggs = [F.min(YR).alias("first"), F.max(YR).alias("last")]
    for name in ("canton", *SAME):
        known = F.when(F.col(name).isNotNull(), F.struct(YR, name))
        aggs += [F.min_by(name, known).alias(f"first_{name}"), F.max_by(name, known).alias(f"last_{name}")]
    aggs += [F.avg(F.when(F.col(name) > 0, F.log(name))).alias(name) for name in MEASURES]
    return register.groupBy(FID).agg(*aggs)


def candidates(farms: DataFrame) -> DataFrame:
    """Pairs of a farm that left and one that came later, with how well they agree in each respect: 0 unknown,
    1 no, 2 and more the better."""
    span = farms.agg(F.min("first"), F.max("last")).first()
    land = F.floor(F.col("LN") / LAND_STEP)

    def side(prefix: str, name: str) -> DataFrame:
        held = [F.col(f"{prefix}_{c}").alias(c) for c in ("canton", *SAME)]
        return farms.select(F.col(FID).alias(name), F.col("last" if name == "old_id" else "first").alias("edge"), *held, *MEASURES, land.alias("land"))

    old = side("last", "old_id").where(F.col("edge") < span[1])
    new = side("first", "new_id").where(F.col("edge") > span[0])
    new = new.withColumn("land", F.explode(F.array(*[F.col("land") + i for i in (-1, 0, 1)])))
    a, b = old.alias("a"), new.alias("b")
    pairs = None
    for block in BLOCKS:
        keys = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("canton", "land", *block)]
        found = a.join(b, keys).where("a.edge < b.edge")
        for earlier in BLOCKS[: BLOCKS.index(block)]:  # a pair belongs to the first block that finds it
            apart = [~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) | F.col(f"a.{c}").isNull() for c in earlier]
            found = found.where(apart[0] | apart[1])
        agreed = [F.when(F.col(f"a.{c}").isNull() | F.col(f"b.{c}").isNull(), 0).when(F.col(f"a.{c}") == F.col(f"b.{c}"), 2).otherwise(1) for c in SAME]
        gaps = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in MEASURES]
        near = [F.when(gap.isNull(), 0).when(gap < 0.05, 4).when(gap < 0.15, 3).when(gap < 0.4, 2).otherwise(1) for gap in gaps]
        wait = F.least(F.col("b.edge") - F.col("a.edge"), F.lit(3)).cast("int")
        found = found.select("old_id", "new_id", F.array(*agreed, *near, wait).alias("pattern"), F.aggregate(
            F.array(*gaps), F.lit(0.0), lambda total, gap: total + F.coalesce(gap, F.lit(1.0))).alias("distance"))
        pairs = found if pairs is None else pairs.union(found)
    return pairs


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of each pattern to come from the class of pairs that agree, by expectation-maximisation.

    Starts from the pairs that agree in nearly all they know. Respects count as independent within a class.
    """
    known = patterns > 0
    agree = ((patterns[:, :-1] >= 2) * known[:, :-1]).sum(axis=1) / np.maximum(known[:, :-1].sum(axis=1), 1)
    match = np.where(agree > 0.85, 0.9, 0.02)
    for _ in range(rounds):
        share = float((match * counts).sum() / counts.sum())
        odds = np.full(len(patterns), np.log((share + 1e-9) / (1 - share + 1e-9)))
        for column in patterns.T:
            yes, no = (np.bincount(column, weight * counts, 5)[1:] + 0.1 for weight in (match, 1 - match))
            weight = np.append(0.0, np.log(yes / yes.sum()) - np.log(no / no.sum()))  # the unknown says nothing
            odds += weight[column]
        match = 1 / (1 + np.exp(-odds))
    return match


def link_renumbered_farms(structure: DataFrame, least: float = 0.5) -> DataFrame:
    """(old_id, new_id, probability) for farms of the register ``structure`` judged to go on under a new number.

    No id is linked twice on either side, and the numbers themselves play no part. A farm whose best partner is not
    unique stays unlinked. A register without candidates gives no rows. Patterns and their counts reach the driver.
    """
    spark = structure.sparkSession
    shared_dir(spark)
    register = panel.structure_frame(structure).withColumn("organic", F.lower("organic").isin("t", "true", "1"))
    pairs = candidates(profiles(register).checkpoint()).checkpoint()
    counted = pairs.groupBy("pattern").count().collect()
    patterns = sorted((tuple(r["pattern"]), r["count"]) for r in counted)
    found = match_probabilities(np.array([p for p, _ in patterns]), np.array([n for _, n in patterns], float)) if patterns else []
    weights = spark.createDataFrame([(list(p), float(w)) for (p, _), w in zip(patterns, found)], "pattern array<int>, probability double")
    likely = pairs.join(weights, "pattern").where(F.col("probability") >= least)
    order = F.struct(F.col("probability"), -F.col("distance"))

    def best(side: str) -> Column:
        """Whether the pair is the only one that is best for the farm on its ``side``."""
        others = Window.partitionBy(side)
        return (order == F.max(order).over(others)) & (F.count(F.lit(1)).over(others.orderBy(order.desc()).rangeBetween(0, 0)) == 1)

    ranked = likely.select("old_id", "new_id", "probability", best("old_id").alias("for_old"), best("new_id").alias("for_new"))
    return ranked.where("for_old AND for_new").select("old_id", "new_id", "probability")
