"""Landed topics as DataFrames, in batch or as a stream.

A landed topic is a Parquet table with the record envelope (``schemas.ENVELOPE``).
It is always read with that explicit schema, never inferred.  The same record
(topic, partition, offset) may be landed more than once; the copies are identical,
so ``distinct_records`` keeps one row per position.  It should be applied *after*
the columns a job needs are projected, so the de-duplication shuffle carries only
those columns; its partial aggregation drops local copies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from streamtally.schemas import ENVELOPE

RECORD_ID = ["topic", "partition", "offset"]


def table_path(data_dir: str, table: str) -> str:
    """Path of the table ``table`` inside the data folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic table, with the explicit envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, table))


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of envelope files arriving in ``folder``, from the earliest file.

    This is the file-backed twin of ``readStream.format("kafka")`` with
    ``startingOffsets=earliest``: the envelope columns are the same, so every
    operator downstream is shared.  ``glob`` restricts the files (for instance one
    table's file name), ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed topic table as a stream, whether it is one file or a folder of files."""
    # a file stream takes a single file only by a pattern
    return read_topic_stream(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]")


def read_kafka_stream(spark: SparkSession, servers: str, topics: Iterable[str]) -> DataFrame:
    """Live topics from a Kafka cluster (needs Spark's Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .select(*[f.name for f in ENVELOPE.fields])
    )


def distinct_records(df: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """One row per record position (``id_columns``, by default topic/partition/offset).

    Landed copies are identical in every column, so rows derived from them are
    identical too, and a plain ``distinct`` over the projected columns keeps exactly
    one row per position.  It runs as a hash aggregate with a map-side partial step
    (copies in one task collapse before the shuffle), where ``dropDuplicates`` on
    the id alone would aggregate ``first()`` of every string column by sorting.
    """
    cols = id_columns or [c for c in RECORD_ID if c in df.columns]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"position columns {missing} are not in the frame")
    return df.distinct()


def union_topics(frames: Iterable[DataFrame]) -> DataFrame:
    """Several topics read as one input (the multi-topic subscription)."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
