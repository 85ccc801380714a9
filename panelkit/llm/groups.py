"""Walking through the groups of a partition that is sorted by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, keys: list[str], weight: str, most: int, names: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``members`` with the blocks i and j of their group. A group whose ``weight`` exceeds ``most`` has
    several blocks, and each row then goes to every pair of blocks that holds its own. The columns ``names``
    tell the rows of a group apart."""
    sizes = members.groupBy(*keys).agg(
        F.ceil(F.sum(weight) / F.lit(most)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("rows")
    ).where("rows > 1").drop("rows")
    return (
        members.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64(*names), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "other")
    )


def sorted_groups(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` and sorted by them, so that each group lies together in one partition.

    The number of partitions is fixed: adaptive execution would merge them by their bytes, but the work on a
    group grows with its pairs.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pd.DataFrame], *keys: str) -> Iterator[pd.DataFrame]:
    """One frame for each group of a sorted partition, also where a group spans several batches.

    Cheaper than one call per group: most groups hold a few rows. Keys must not be null.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[list(keys)].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))
        if held and (held[-1][list(keys)].iloc[-1].to_numpy() != values[0]).any():
            yield pd.concat(held)
            held = []
        for start, end in zip(starts, [*starts[1:], None]):
            part = batch.iloc[start:end]
            if end is None:
                held.append(part)
            elif held:
                yield pd.concat([*held, part])
                held = []
            else:
                yield part
    if held:
        yield pd.concat(held)
