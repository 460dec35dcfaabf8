"""Seeded synthetic login records of any size, for load and skew runs.

Field rules of the login generator: ``userName`` is ``user_`` followed by an
optional digit 1-5 (six keys), ``userPassword`` is ``password_`` with a number
1-99, ``ip`` is four octets 0-255, ``date`` counts from 1 in steps of 10 and
``dateAsString`` is ``date`` formatted.  Records are keyed by ``userName``.  Every
value is a hash of the row id and the seed, so a run is reproducible and each task
generates its own rows (``spark.range``): nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.json_codec import encode_json
from streamtally.functions.time import format_event_time
from streamtally.schemas import LOGIN_TOPIC

# Generator key suffixes: none, then the digits 1 to 5.
USER_SUFFIXES = ["", "1", "2", "3", "4", "5"]
DATE_START = 1
DATE_STEP = 10


def _pick(seed: int, field: str, modulo: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(modulo))


def synthetic_logins(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    partitions: int | None = None,
    start_ms: int = 1_748_822_400_000,
    interval_ms: int = 1_000,
    hot_user: str | None = None,
    hot_share: float = 0.0,
    topic_partitions: int = 6,
) -> DataFrame:
    """Envelope rows of ``rows`` generated logins.

    Record times advance by ``interval_ms`` per row from ``start_ms``.  With
    ``hot_user``, a ``hot_share`` fraction of rows belongs to that one user (the
    hot-key case).  Keyed rows are partitioned by a hash of the key.
    """
    df = spark.range(0, rows, 1, partitions or spark.sparkContext.defaultParallelism)
    suffix = F.element_at(F.array(*[F.lit(s) for s in USER_SUFFIXES]), (_pick(seed, "user", len(USER_SUFFIXES)) + 1).cast("int"))
    user = F.concat(F.lit("user_"), suffix)
    if hot_user is not None and hot_share > 0:
        is_hot = _pick(seed, "hot", 1_000_000) < F.lit(int(hot_share * 1_000_000))
        user = F.when(is_hot, F.lit(hot_user)).otherwise(user)
    password = F.concat(F.lit("password_"), (_pick(seed, "password", 99) + 1).cast("string"))
    ip = F.concat_ws(".", *[_pick(seed, f"ip{i}", 256).cast("string") for i in range(4)])
    date = F.lit(DATE_START) + F.col("id") * F.lit(DATE_STEP)
    logins = df.select(
        "id",
        user.alias("userName"),
        password.alias("userPassword"),
        ip.alias("ip"),
        date.alias("date"),
    ).withColumn("dateAsString", format_event_time(F.col("date")))
    value = encode_json({n: F.col(n) for n in ["userName", "userPassword", "ip", "date", "dateAsString"]})
    return logins.select(
        F.col("userName").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(LOGIN_TOPIC).alias("topic"),
        F.pmod(F.xxhash64("userName"), F.lit(topic_partitions)).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_millis(F.lit(start_ms) + F.col("id") * F.lit(interval_ms)).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
