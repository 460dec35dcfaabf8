"""Streaming joins: login/logout sessions (stream-stream) and login enrichment
with an account table (stream-static).

The stream-stream join keeps both sides in Spark's state store; the watermarks
on both record times and the one-hour time bound let Spark drop state once no
future row can match, so state stays proportional to one hour of events plus the
allowed lateness.  Results are appended: an inner pair is emitted when both sides
have arrived; an unmatched login (left outer) once the watermark passes its
login time plus the bound.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.json_codec import STATUS_OK
from streamtally.operators.records import decode_logins, decode_logouts


def _logins(source: DataFrame, lateness: str) -> DataFrame:
    d = decode_logins(source, keep=["partition", "offset", "timestamp"])
    return (
        d.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull())
        .select(
            F.col("userName"),
            F.col("partition").alias("login_partition"),
            F.col("offset").alias("login_offset"),
            F.col("timestamp").alias("login_time"),
        )
        .withWatermark("login_time", lateness)
        .dropDuplicates(["login_partition", "login_offset", "login_time"])
    )


def _logouts(source: DataFrame, lateness: str) -> DataFrame:
    d = decode_logouts(source, keep=["partition", "offset", "timestamp"])
    return (
        d.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull())
        .select(
            F.col("userName").alias("logout_user"),
            F.col("partition").alias("logout_partition"),
            F.col("offset").alias("logout_offset"),
            F.col("timestamp").alias("logout_time"),
        )
        .withWatermark("logout_time", lateness)
        .dropDuplicates(["logout_partition", "logout_offset", "logout_time"])
    )


def session_join(
    login_source: DataFrame,
    logout_source: DataFrame,
    bound: str = "1 hour",
    lateness: str = "1 hour",
    how: str = "inner",
) -> DataFrame:
    """Logins joined with logouts of the same user in [login time, login time + bound].

    ``how`` is ``inner`` (every pair) or ``left_outer`` (pairs plus, later, logins
    left open).  Both sources are envelope streams (or batch frames).  The inner join is
    keyed by user and time slot of the bound's length, each login standing in its own
    slot and the next, so a busy user's events are spread over the state partitions.
    An outer join would report such a login twice and is keyed by user alone.
    """
    lg = _logins(login_source, lateness)
    lo = _logouts(logout_source, lateness)
    cond = (
        (F.col("userName") == F.col("logout_user"))
        & (F.col("logout_time") >= F.col("login_time"))
        & (F.col("logout_time") <= F.col("login_time") + F.expr(f"INTERVAL {bound}"))
    )
    if how == "inner":
        length = int(pd.Timedelta(bound).total_seconds() * 1000)
        slot = F.floor(F.unix_millis("login_time") / F.lit(length))
        lg = lg.withColumn("login_slot", F.explode(F.array(slot, slot + 1)))
        lo = lo.withColumn("logout_slot", F.floor(F.unix_millis("logout_time") / F.lit(length)))
        cond = cond & (F.col("login_slot") == F.col("logout_slot"))
    joined = lg.join(lo, cond, how)
    return joined.select(
        "userName",
        "login_partition",
        "login_offset",
        "logout_partition",
        "logout_offset",
        "login_time",
        "logout_time",
        (F.unix_millis("logout_time") - F.unix_millis("login_time")).alias("duration_ms"),
    )


def enrich_with_table(login_source: DataFrame, accounts: DataFrame) -> DataFrame:
    """Logins (a stream) joined with the current account table (a batch frame).

    A stream-static join: each micro-batch of logins is joined with the account
    table as it is when the batch runs, the stream-to-table join of a changelog
    topic read as a table.  ``accounts`` holds ``key, plan, status, country``.
    """
    d = decode_logins(login_source, keep=["partition", "offset", "timestamp"])
    lg = d.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull()).select(
        "partition", "offset", "userName", F.col("timestamp").alias("login_time")
    )
    acc = accounts.select(F.col("key").alias("acct_key"), "plan", F.col("status").alias("account_status"), "country")
    return lg.join(acc, lg["userName"] == acc["acct_key"], "left_outer").select(
        "partition", "offset", "userName", "login_time", "plan", F.col("account_status").alias("status"), "country"
    )
