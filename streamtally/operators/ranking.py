"""Top-k per group that never sorts a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPLITS = 64


def top_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    split_on: str,
    rank_name: str = "rank",
    splits: int = DEFAULT_SPLITS,
) -> DataFrame:
    """The first ``k`` rows per group by ``order`` (a total order), with their rank.

    Rows of a group are first split by a hash of ``split_on`` and ranked within each
    split; only the best ``k`` of every split survive, and the final ranking sees at
    most ``splits * k`` rows per group.  The result is exact: a row among the group's
    top k is among its split's top k.
    """
    split = F.pmod(F.xxhash64(F.col(split_on)), F.lit(splits))
    local = Window.partitionBy(*group, "__split").orderBy(*order)
    candidates = df.withColumn("__split", split).withColumn("__r", F.row_number().over(local))
    candidates = candidates.where(F.col("__r") <= k).drop("__r", "__split")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
