"""Batch exports that land results as tables and read them back.

Day-partitioned tables are written with dynamic partition overwrite, so a rerun
replaces exactly the days it writes and never appends duplicates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.time import utc_day
from streamtally.operators.records import valid_logins
from streamtally.plans.counting import login_counts_with_day, login_window_counts, logins
from streamtally.session import job_dir

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("userName", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("windowStart", T.LongType()),
        T.StructField("windowEnd", T.LongType()),
    ]
)


def write_day_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``day``, replacing only the days present in ``df``."""
    (
        df.hint("rebalance", "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def login_counts_backfill_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Backfill the 1-second login counts into the day-partitioned table at ``path``."""
    write_day_partitions(login_counts_with_day(spark, data_dir), path)
    return spark.read.parquet(path).select("userName", "count", "windowStart", "windowEnd", "day")


def _output_for(spark: SparkSession, name: str, data_dir: str) -> str:
    """A stable output folder per job and input folder: reruns over the same input
    replace their own output, and outputs of different inputs never mix."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return job_dir(spark, "tables", name, digest)


def login_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_counts_backfill_to(spark, data_dir, _output_for(spark, "login_counts", data_dir))


def login_table_export_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Land valid logins without passwords as a day-partitioned table at ``path``."""
    v = valid_logins(logins(spark, data_dir), ["partition", "offset", "timestamp", "userName", "ip", "date"])
    rows = v.select(
        "partition", "offset", "userName", "ip", "date", F.col("timestamp").alias("event_time"),
        utc_day(F.col("timestamp")).alias("day"),
    )
    write_day_partitions(rows, path)
    return spark.read.parquet(path).select("partition", "offset", "userName", "ip", "date", "event_time", "day")


def login_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_table_export_to(spark, data_dir, _output_for(spark, "logins", data_dir))


def write_configured(df: DataFrame, path: str, fmt: str, options: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``path`` in the configured format, replacing earlier output."""
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)


def read_configured(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType, options: dict[str, str] | None = None
) -> DataFrame:
    """Read back output written by ``write_configured`` with the same format and options."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)


def counts_configurable_sink_to(
    spark: SparkSession, data_dir: str, path: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Write the login counts to ``path`` as ``fmt`` and read them back typed."""
    opts = dict(options or {})
    if fmt == "csv":
        # keep user names exactly as they are: padded, quoted, empty, or with line breaks; counts
        # hold no nulls, so the text that would stand for one is one that no name is
        opts = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "multiLine": "true", "escape": '"', "nullValue": "\0\0", **opts}
    write_configured(login_window_counts(spark, data_dir), path, fmt, opts)
    return read_configured(spark, path, fmt, COUNTS_SCHEMA, opts)


def counts_configurable_sink(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return counts_configurable_sink_to(spark, data_dir, _output_for(spark, f"counts_{fmt}", data_dir), fmt)
