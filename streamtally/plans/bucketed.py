"""Decoded topics stored in buckets by user, so that joins on the user need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.records import valid_logins, valid_logouts
from streamtally.plans.accounts import account_latest
from streamtally.plans.counting import logins
from streamtally.schemas import LOGOUT_TABLE
from streamtally.sources.topics import read_topic_table

#: Buckets of each table: about the size of a table over 200 MB. Only tables with equally many join in place.
BUCKETS = 64


def store_bucketed(df: DataFrame, table: str, key: str = "userName", buckets: int = BUCKETS) -> DataFrame:
    """``df`` as the catalog table ``table``, in files by bucket of ``key`` and in order within them."""
    by_bucket = df.repartition(buckets, key)  # the rows of a bucket are written by one task, as one file
    by_bucket.write.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)


def store_user_tables(spark: SparkSession, data_dir: str, prefix: str, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Valid logins, logouts and the current accounts in tables named ``prefix``_logins, _logouts and _accounts.

    They are decoded and shuffled once, here; any later join of them on ``userName`` reads buckets
    side by side.
    """
    columns = ["partition", "offset", "timestamp", "userName"]
    frames = {
        "logins": valid_logins(logins(spark, data_dir), columns),
        "logouts": valid_logouts(read_topic_table(spark, data_dir, LOGOUT_TABLE), columns),
        "accounts": account_latest(spark, data_dir).select(F.col("key").alias("userName"), "plan", "status", "country"),
    }
    return {name: store_bucketed(df, f"{prefix}_{name}", buckets=buckets) for name, df in frames.items()}


def user_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """Logins and logouts of each account, from the bucketed tables."""
    counts = [tables[name].groupBy("userName").agg(F.count("*").alias(name)) for name in ("logins", "logouts")]
    joined = tables["accounts"].join(counts[0], "userName", "left").join(counts[1], "userName", "left")
    return joined.select("userName", "plan", "country", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("logins", "logouts")])
