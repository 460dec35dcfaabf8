"""A login topic for load tests, larger than the real one and of the same shape, with invented users only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.time import format_event_time
from streamtally.operators.records import valid_logins
from streamtally.operators.scans import sums_before
from streamtally.plans.counting import logins
from streamtally.plans.feeds import login_value
from streamtally.session import fresh_dir
from streamtally.streaming.sinks import topic_records, write_topic_batch

LOAD_TOPIC = "users-login-load"


def invented_logins(valid: DataFrame, copies: int, salt: str = "load") -> DataFrame:
    """``copies`` invented logins for each of ``valid`` (``partition, offset, timestamp, userName, ip``), a written table.

    Users and addresses are replaced by salted hashes, the same ones wherever they occur in a copy, so
    each copy has the skew and the bursts of the original. A private ``salt`` keeps names from being guessed.
    """
    order, block = ["timestamp", "partition", "offset"], F.floor(F.unix_millis("timestamp") / F.lit(60_000))
    numbered = sums_before(valid.withColumns({"all": F.lit(0), "one": F.lit(1)}), ["all"], order, {"before": "one"}, block)
    each = numbered.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
    address = F.xxhash64(F.lit(salt), "copy", F.coalesce("ip", F.lit("")), F.col("ip").isNull())
    octets = [F.shiftrightunsigned(address, 8 * k).bitwiseAND(F.lit(255)).cast("string") for k in range(4)]
    user = F.concat(F.lit("load_"), F.col("copy").cast("string"), F.lit("_"), F.sha2(F.concat(F.lit(f"{salt}:"), "userName"), 256))
    password = F.concat(F.lit("password_"), (F.pmod(F.xxhash64(F.lit(salt), "copy", "partition", "offset"), F.lit(99)) + 1).cast("string"))
    rows = each.select("copy", "partition", "offset", "timestamp", user.alias("userName"), password.alias("userPassword"), F.concat_ws(".", *octets).alias("ip"), (10 * F.col("before") + 1).cast("bigint").alias("date"))
    return rows.withColumn("dateAsString", format_event_time(F.col("date")))


def load_test_logins(spark: SparkSession, data_dir: str, copies: int = 3) -> DataFrame:
    """Writes ``copies`` invented logins for each real one to a new topic, as JSON records keyed by user; returns them."""
    run = fresh_dir(spark, "load_test_logins")
    valid_logins(logins(spark, data_dir), ["partition", "offset", "timestamp", "userName", "ip"]).write.parquet(f"{run}/valid")
    rows = invented_logins(spark.read.parquet(f"{run}/valid"), copies)
    write_topic_batch(topic_records(rows, F.col("userName"), login_value(), LOAD_TOPIC, 0, time=F.col("timestamp")), f"{run}/topic", 0)
    return rows
