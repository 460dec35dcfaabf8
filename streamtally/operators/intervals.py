"""Keyed time-bounded joins between two event streams (logins and logouts).

The nearest-match operators (``next_within``, ``previous_within``) never pair rows:
they order each key's events inside small time blocks and carry the nearest event
across blocks, so a busy user is spread over many tasks and never multiplies into
all pairs.  ``pairs_within`` returns every pair (that is its result) with an
equi-join on (key, bound-sized bucket): the left side is copied to its bucket and
the next, so each pair is found once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BLOCK_MS = 60_000


def _bucket(ts: str, bound_ms: int):
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(bound_ms))


def next_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    bound_ms: int,
    left_time: str = "timestamp",
    right_time: str = "timestamp",
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """For each left row, the earliest right row of the same key with time in [t, t + bound].

    Right rows compete by (time, partition, offset).  Adds ``next_time``,
    ``next_partition``, ``next_offset`` (null when there is none).  Both inputs must
    carry ``partition`` and ``offset``; left columns are kept as they are.

    Both sides are cut into (key, ``block_ms`` time block) groups.  Inside a group a
    running window finds the earliest right row at or after each left row; across
    groups a scan over one row per block carries the earliest right row of any
    later block.  The answer is exact for any block size, and a busy key is spread
    over its blocks instead of pairing or sorting all its rows in one task.
    """
    lcols = left.columns
    rtype = "struct<t:timestamp,p:int,o:bigint>"
    L = left.select(
        *[F.col(c) for c in lcols],
        F.col(key).alias("__k"),
        F.col(left_time).alias("__t"),
        _bucket(left_time, block_ms).alias("__b"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(rtype).alias("__r"),
    )
    R = right.select(
        F.col(key).alias("__k"),
        F.col(right_time).alias("__t"),
        _bucket(right_time, block_ms).alias("__b"),
        F.lit(0).alias("__kind"),
        F.struct(F.col(right_time).alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o")).alias("__r"),
    )
    both = L.unionByName(R, allowMissingColumns=True)
    # descending time; at equal times right rows first; equal right times by (partition, offset)
    # descending, so the running "last" is the earliest right row at or after each left row
    inside = (
        Window.partitionBy("__k", "__b")
        .orderBy(F.col("__t").desc(), F.col("__kind").asc(), F.col("__r.p").desc(), F.col("__r.o").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    blocks = both.groupBy("__k", "__b").agg(F.min("__r").alias("__bmin"))
    later = Window.partitionBy("__k").orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("__k", "__b", F.min("__bmin").over(later).alias("__carry"))
    scanned = (
        both.withColumn("__inner", F.last("__r", ignorenulls=True).over(inside))
        .where(F.col("__kind") == 1)
        .join(carry, ["__k", "__b"], "left")
    )
    nxt = F.least(F.col("__inner"), F.col("__carry"))
    within = F.unix_millis(nxt.getField("t")) <= F.unix_millis(F.col("__t")) + F.lit(bound_ms)
    found = F.when(within, nxt)
    return scanned.select(
        *[F.col(c) for c in lcols],
        found.getField("t").alias("next_time"),
        found.getField("p").alias("next_partition"),
        found.getField("o").alias("next_offset"),
    )


def previous_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    bound_ms: int,
    left_time: str = "timestamp",
    right_time: str = "timestamp",
    block_ms: int = DEFAULT_BLOCK_MS,
) -> DataFrame:
    """For each left row, the latest right-row time of the same key in [t - bound, t].

    Adds ``prev_time`` (null when there is none).  Blocked like ``next_within``.
    """
    lcols = left.columns
    L = left.select(
        *[F.col(c) for c in lcols],
        F.col(key).alias("__k"),
        F.col(left_time).alias("__t"),
        _bucket(left_time, block_ms).alias("__b"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast("timestamp").alias("__r"),
    )
    R = right.select(
        F.col(key).alias("__k"),
        F.col(right_time).alias("__t"),
        _bucket(right_time, block_ms).alias("__b"),
        F.lit(0).alias("__kind"),
        F.col(right_time).alias("__r"),
    )
    both = L.unionByName(R, allowMissingColumns=True)
    inside = (
        Window.partitionBy("__k", "__b")
        .orderBy(F.col("__t").asc(), F.col("__kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    blocks = both.groupBy("__k", "__b").agg(F.max("__r").alias("__bmax"))
    earlier = Window.partitionBy("__k").orderBy(F.col("__b").asc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("__k", "__b", F.max("__bmax").over(earlier).alias("__carry"))
    scanned = (
        both.withColumn("__inner", F.last("__r", ignorenulls=True).over(inside))
        .where(F.col("__kind") == 1)
        .join(carry, ["__k", "__b"], "left")
    )
    prev = F.greatest(F.col("__inner"), F.col("__carry"))
    within = F.unix_millis(prev) >= F.unix_millis(F.col("__t")) - F.lit(bound_ms)
    return scanned.select(*[F.col(c) for c in lcols], F.when(within, prev).alias("prev_time"))


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    bound_ms: int,
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Every (left, right) pair of equal keys with right time in [t, t + bound].

    An equi-join on (key, bucket): the left side is copied to its bucket and the
    next, the right side sits in its own bucket, so each pair is found exactly once.
    Column names of the two sides must differ.
    """
    lb = _bucket(left_time, bound_ms)
    L = left.withColumn("__b", F.explode(F.array(lb, lb + 1)))
    R = right.withColumn("__rb", _bucket(right_time, bound_ms))
    lt, rt = F.unix_millis(L[left_time]), F.unix_millis(R[right_time])
    cond = (L[left_key] == R[right_key]) & (L["__b"] == R["__rb"]) & (rt >= lt) & (rt <= lt + F.lit(bound_ms))
    return L.join(R, cond, "inner").drop("__b", "__rb")
