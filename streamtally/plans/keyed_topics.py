"""Topics copied so that equal keys share a partition, which joining them as streams requires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.json_codec import STATUS_OK
from streamtally.operators.records import decode_logins, key_text
from streamtally.plans.counting import logins
from streamtally.schemas import ACCOUNT_TABLE
from streamtally.session import fresh_dir
from streamtally.sources.topics import distinct_records, read_topic_table
from streamtally.streaming.sinks import write_table_batch

PARTITIONS = 6
#: Bits of a new offset that hold the source partition.
SOURCE_BITS = 16


def keyed_records(records: DataFrame, key: Column, partitions: int = PARTITIONS) -> DataFrame:
    """Envelope records under a new key, in the partition that the key's hash names.

    The new offset is the old one followed by the old partition (below 65,536). It is thus unique,
    keeps the order of each source partition and comes out the same when a write is repeated.
    """
    offset = F.shiftleft("offset", SOURCE_BITS).bitwiseOR(F.col("partition").cast("bigint"))
    return records.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        key.alias("key"), "value", "timestamp", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"), offset.alias("offset"),
    )


def copartitioned_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies valid logins and all account updates into two new topics, both keyed by user; reads both back."""
    raw = logins(spark, data_dir).withColumn("payload", F.col("value"))
    decoded = decode_logins(raw, keep=["topic", "partition", "offset", "timestamp", "payload"], fields=["userName"], with_key=False)
    valid = decoded.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull()).withColumnRenamed("payload", "value")
    accounts = read_topic_table(spark, data_dir, ACCOUNT_TABLE)
    out = fresh_dir(spark, "copartitioned_topics")
    copies = []
    for name, records in (("logins", keyed_records(valid, F.col("userName"))), ("accounts", keyed_records(accounts, key_text()))):
        write_table_batch(distinct_records(records, ["source_partition", "source_offset"]), f"{out}/{name}", 0)
        copies.append(spark.read.schema(records.schema).parquet(f"{out}/{name}").select(*records.columns))  # without the batch in the path
    return copies[0].unionAll(copies[1])
