"""Hourly login volumes forecast from past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.time import HOUR_MS, bucket_start, epoch_ms
from streamtally.operators.records import valid_logins
from streamtally.plans.counting import logins

# The hours that are learned from and those that are forecast, in UTC, the ends excluded.
LEARN_FROM = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
FORECAST_FROM = dt.datetime(2025, 6, 7, tzinfo=dt.timezone.utc)
FORECAST_UNTIL = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)


def volume_forecast(counts: DataFrame, learn_from: dt.datetime, forecast_from: dt.datetime, until: dt.datetime) -> DataFrame:
    """``hourStart, expected, logins`` of each hour from ``forecast_from`` until ``until``.

    ``counts`` has ``hour_ms, logins`` for hours with logins. What is expected is the average of the same
    hour of the day since ``learn_from``, over whole days; hours without logins count as 0.
    """
    learn, start, end = (int(t.timestamp() * 1000) for t in (learn_from, forecast_from, until))
    days = (start - learn) // (24 * HOUR_MS)
    if days < 1:
        raise ValueError("a forecast needs a whole day to learn from")
    of_day = F.pmod(F.col("hour_ms"), F.lit(24 * HOUR_MS)).alias("of_day")
    past = counts.where((F.col("hour_ms") >= start - days * 24 * HOUR_MS) & (F.col("hour_ms") < start))
    usual = past.groupBy(of_day).agg((F.sum("logins") / days).alias("expected"))
    hours = counts.sparkSession.range(start, end, HOUR_MS).select(F.col("id").alias("hour_ms"))
    found = hours.join(counts, "hour_ms", "left").select("*", of_day).join(usual, "of_day", "left")
    return found.select(F.timestamp_millis("hour_ms").alias("hourStart"), F.coalesce("expected", F.lit(0.0)).alias("expected"), F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"))


def login_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and real logins of each hour of the last two days, learned from the five days before."""
    valid = valid_logins(logins(spark, data_dir))
    counts = valid.groupBy(bucket_start(epoch_ms(F.col("timestamp")), HOUR_MS).alias("hour_ms")).agg(F.count("*").alias("logins"))
    return volume_forecast(counts, LEARN_FROM, FORECAST_FROM, FORECAST_UNTIL)
