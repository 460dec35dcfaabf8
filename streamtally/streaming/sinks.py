"""Idempotent micro-batch sinks, used from ``foreachBatch``.

Every writer puts one micro-batch into its own folder named after the batch id, once:
a batch retried after its folder is complete writes nothing, so readers that follow the
folder as a stream see no second set of files.  An incomplete folder is overwritten.
Readers treat the batch folders as one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.schemas import COUNT_MODEL, ENVELOPE, model_struct

# Positions of a file-backed topic: the task that wrote a record is its topic partition;
# the offset has the batch id in the high bits and the row of the task, which Spark
# numbers in 33 bits, in the low ones.
BATCH_SHIFT = 33


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id:012d}"


def topic_records(
    df: DataFrame,
    key: Column,
    value: Column,
    topic: str,
    batch_id: int,
    headers: list[str] | None = None,
    time: Column | None = None,
    first_partition: int = 0,
) -> DataFrame:
    """Rows as topic records in the envelope layout, each with a position of its own.

    ``headers`` names columns to keep beside the envelope; readers of the topic pass over them.

    Positions are unique for any number of tasks and batches. The record time is ``time``
    (producer time, ``timestampType`` 0), by default that of writing (append time, 1).
    Writers that share a topic each begin at a ``first_partition`` of their own.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << BATCH_SHIFT) - 1))
    offset = F.lit(batch_id << BATCH_SHIFT) + row
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.spark_partition_id() + F.lit(first_partition)).alias("partition"),
        offset.alias("offset"),
        (F.current_timestamp() if time is None else time).alias("timestamp"),
        F.lit(1 if time is None else 0).alias("timestampType"),
        *(headers or []),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _write_once(df: DataFrame, path: str, fmt: str, options: dict | None = None, partition_by: str | None = None) -> None:
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).options(**(options or {})).partitionBy(partition_by).save(path)
    else:
        df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)


def write_topic_batch(records: DataFrame, folder: str, batch_id: int) -> None:
    """Append one micro-batch of envelope records to a file-backed topic, idempotently."""
    _write_once(records.select(*[f.name for f in ENVELOPE.fields]), batch_path(folder, batch_id), "parquet")


def write_text_batch(lines: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch of text lines (column ``line``), idempotently."""
    _write_once(lines.select("line"), batch_path(folder, batch_id), "text")


def write_table_batch(
    df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet", options: dict | None = None, partition_by: str | None = None
) -> None:
    """Write one micro-batch in a configured format, idempotently, in a folder for each value of ``partition_by``."""
    _write_once(df, batch_path(folder, batch_id), fmt, options, partition_by)


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Newline-delimited bulk index requests: an action line then the document source.

    Input: ``_index, _type, _id, _source``; the id makes a redelivered document
    overwrite its earlier copy in the index.
    """
    action = F.to_json(F.struct(F.struct("_index", "_type", "_id").alias("index")))
    source = F.to_json(F.col("_source"), {"ignoreNullFields": "false"})
    return docs.select(F.concat_ws("\n", action, source).alias("line"))


def read_bulk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of written bulk requests of counts: ``_index, _type, _id, _source``.

    Each request begins with the same characters, which JSON text never holds within a value.
    """
    begin = '{"index":'
    request = spark.read.option("lineSep", begin).option("recursiveFileLookup", "true").text(folder).where("value != ''")
    action = F.from_json(F.concat(F.lit(begin), F.split_part("value", F.lit("\n"), F.lit(1))), "index struct<_index: string, _type: string, _id: string>")
    source = F.from_json(F.split_part("value", F.lit("\n"), F.lit(2)), model_struct(COUNT_MODEL))
    return request.select(action.alias("a"), source.alias("_source")).select("a.index.*", "_source")


def write_bulk_batch(docs: DataFrame, folder: str, batch_id: int) -> None:
    """One micro-batch of search documents as bulk request files; a retry adds nothing."""
    write_text_batch(bulk_lines(docs.dropDuplicates(["_id"])), folder, batch_id)


def write_kafka_batch(records: DataFrame, servers: str, topic: str) -> None:
    """Send one micro-batch of ``key, value`` records, with their ``timestamp`` if they have one, to a Kafka topic.

    Needs Spark's Kafka connector on the classpath.  Kafka assigns the positions;
    delivery is at least once, so consumers key their results by position (the
    search export's ``topic+partition+offset`` ids) to stay idempotent.
    """
    (
        records.select(F.col("key").cast("binary"), F.col("value").cast("binary"), *[c for c in records.columns if c == "timestamp"])
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
