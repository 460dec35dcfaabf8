"""Small stored summaries of each hour's logins, which answer questions about any span of days.

An hour is a row of bounded size: the number of logins, a theta sketch of its users and a KLL
sketch of how far the payload clock lags. New logins are merged into the rows of their hours
without reading earlier logins again, and a span is answered by merging rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.time import HOUR_MS, bucket_timestamp, epoch_ms, utc_day
from streamtally.operators.records import valid_logins
from streamtally.plans.activity import SEQUENCE_FEED_PREFIX
from streamtally.schemas import LOGIN_TABLE
from streamtally.session import fresh_dir
from streamtally.sources.topics import read_table_stream
from streamtally.streaming.jobs import COMMIT_INTERVAL, landed_once
from streamtally.streaming.tables import KeyedTable

#: Sizes of the sketches: 2^13 users give a standard error of 1.1%, 400 skews a rank error below 1%.
USERS_LOG, SKEWS = 13, 400


def hourly_summaries(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["hour"], "hour timestamp, logins bigint, users binary, skews binary")


def summarised(valid: DataFrame) -> DataFrame:
    """``hour, logins, users, skews`` of valid logins (``userName, timestamp, date``)."""
    # users are sketched by a hash, because sketches leave out empty text
    users = F.theta_sketch_agg(F.xxhash64("userName"), F.lit(USERS_LOG))
    skew = F.when(~F.col("userName").startswith(SEQUENCE_FEED_PREFIX), epoch_ms(F.col("timestamp")) - F.col("date"))
    return valid.groupBy(bucket_timestamp(F.col("timestamp"), HOUR_MS).alias("hour")).agg(
        F.count("*").alias("logins"), users.alias("users"), F.kll_sketch_agg_bigint(skew, F.lit(SKEWS)).alias("skews")
    )


def _merged() -> list:
    return [F.sum("logins").alias("logins"), F.theta_union_agg("users", F.lit(USERS_LOG)).alias("users"), F.kll_merge_agg_bigint("skews", F.lit(SKEWS)).alias("skews")]


def start_hourly_summaries(source: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merges arriving logins into the summaries of their hours."""

    def add(batch: DataFrame, batch_id: int) -> None:
        table = hourly_summaries(batch.sparkSession, folder)
        new = summarised(valid_logins(batch, ["partition", "offset", "timestamp", "userName", "date"])).persist()
        table.commit(batch_id, new.unionByName(table.read(table.version(before=batch_id), of=new)).groupBy("hour").agg(*_merged()))
        new.unpersist()

    return landed_once(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(**(trigger or COMMIT_INTERVAL)).start()


def span_activity(summaries: DataFrame) -> DataFrame:
    """Logins, users and clock skew of every span of days, and the users seen on both its first and its last day.

    The days are merged once; a span then takes one merge more than the span that ends a day earlier.
    """
    days = summaries.groupBy(utc_day(F.col("hour")).alias("to_day")).agg(*_merged())
    until = Window.orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    spans = days.select("*", F.collect_list("to_day").over(until).alias("starts")).select("*", F.explode("starts").alias("from_day")).drop("starts")
    so_far = Window.partitionBy("from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select(
        "from_day", "to_day", F.sum("logins").over(so_far).alias("logins"),
        F.theta_union_agg("users", F.lit(USERS_LOG)).over(so_far).alias("all_users"),
        F.theta_intersection(F.first("users").over(so_far), "users").alias("both"),
        F.kll_merge_agg_bigint("skews", F.lit(SKEWS)).over(so_far).alias("skews"),
    )
    some = F.kll_sketch_get_n_bigint("skews") > 0
    return merged.select(
        "from_day", "to_day", "logins", F.theta_sketch_estimate("all_users").alias("users_approx"), F.theta_sketch_estimate("both").alias("common_approx"),
        *[F.when(some, F.kll_sketch_get_quantile_bigint("skews", F.lit(q).cast("double"))).alias(name) for name, q in (("skew_p50", 0.5), ("skew_p95", 0.95))],
    )


def active_users_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, returning users and clock skew of every span of days in the login topic, from its hourly summaries."""
    run = fresh_dir(spark, "hourly_summaries")
    source = read_table_stream(spark, data_dir, LOGIN_TABLE)
    start_hourly_summaries(source, f"{run}/table", f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return span_activity(hourly_summaries(spark, f"{run}/table").read())
