"""Long-running Structured Streaming jobs over file-backed (or Kafka) topics.

* ``start_login_counts``  the counting job: decode, drop null records and copies,
  count per user in 1-second event-time windows, publish every revised count as a
  JSON record keyed by user; undecodable records go to a quarantine stream.
* ``start_dedup``         land a topic exactly once, dropping redelivered copies.
* ``start_console_feed``  the downstream reader of the counts topic: one MESSAGE line
  per record, with its own checkpoint, and a report of undecodable records.
* ``start_search_export`` bulk index requests for every count record.
* ``start_counts_table``  fold the counts topic into the current-counts table.
* ``start_session_join``  login/logout pairs within an hour (stream-stream join).

Progress and window state live in the checkpoint folder; restarting with the same
checkpoint resumes where the job stopped, a new checkpoint (and output) replays
the topic from the earliest record.  The default trigger commits every 10 seconds;
``{"availableNow": True}`` processes what is there and stops (backfills, tests).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.json_codec import STATUS_ERROR, STATUS_OK, encode_json, printable_text
from streamtally.operators.records import decode_counts, decode_logins, strict_status
from streamtally.plans.feeds import login_records, parse_feed
from streamtally.plans.published import console_lines, fold_count_revisions, search_documents
from streamtally.schemas import COUNT_TABLE, COUNT_TOPIC, ENVELOPE, LOGIN_CSV_TABLE, LOGIN_TABLE, LOGIN_TOPIC
from streamtally.session import fresh_dir
from streamtally.sources.topics import read_table_stream, read_topic_stream
from streamtally.streaming.joins import session_join
from streamtally.streaming.sinks import (
    batch_path,
    path_exists,
    read_bulk_requests,
    topic_records,
    write_bulk_batch,
    write_kafka_batch,
    write_table_batch,
    write_text_batch,
    write_topic_batch,
)
from streamtally.streaming.tables import KeyedTable

COMMIT_INTERVAL = {"processingTime": "10 seconds"}

# The login topic with each landed record once: every distinct landed row.
DEDUP_LOGIN_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM login_topic
"""
DEDUP_BLOCK = 1 << 20


def login_count_stream(
    source: DataFrame, watermark: str | None = "1 day", size: str = "1 second", strict: bool = False
) -> DataFrame:
    """Streaming counts per user and window from envelope records.

    Landed copies of a record (same partition, offset and time) count once.  With a
    watermark, window and copy state is dropped once the watermark passes it; with
    ``None`` every window is kept (exact counts for any lateness, unbounded state).
    With ``strict``, the first undecodable record fails the job.
    """
    decoded = decode_logins(source, keep=["partition", "offset", "timestamp"])
    if strict:
        decoded = decoded.withColumn("status", strict_status())
    keep = (F.col("status") == STATUS_OK) & F.col("userName").isNotNull()
    valid = decoded.where(keep).select("partition", "offset", "timestamp", "userName")
    if watermark:
        valid = valid.withWatermark("timestamp", watermark)
    once = valid.dropDuplicates(["partition", "offset", "timestamp"])
    return (
        once.groupBy(F.col("userName"), F.window("timestamp", size))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "userName",
            "count",
            F.unix_millis(F.col("window.start")).alias("windowStart"),
            F.unix_millis(F.col("window.end")).alias("windowEnd"),
        )
    )


def count_record_columns() -> tuple[Column, Column]:
    """(key, value) columns of published count records: key = user, value = JSON."""
    value = encode_json({n: F.col(n) for n in ["userName", "count", "windowStart", "windowEnd"]})
    return F.col("userName"), value


Sink = Callable[[DataFrame, int], None]


def kafka_sink(servers: str, topic: str) -> Sink:
    """Publishes each micro-batch's records to a Kafka topic."""
    return lambda records, batch_id: write_kafka_batch(records, servers, topic)


def landed_once(source: DataFrame) -> DataFrame:
    """A stream of envelope records without those that an earlier micro-batch held already.

    The positions seen stay in the state store, so a copy is found however late it lands.
    """
    return source.dropDuplicates(["topic", "partition", "offset"])


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or COMMIT_INTERVAL))


def start_login_counts(
    spark: SparkSession,
    source_folder: str,
    counts_folder: str,
    checkpoint: str,
    *,
    glob: str | None = None,
    quarantine_folder: str | None = None,
    trigger: dict | None = None,
    watermark: str | None = "1 day",
    max_files_per_trigger: int | None = None,
    strict: bool = False,
    topic: str = COUNT_TOPIC,
    output_mode: str = "update",
    source: DataFrame | None = None,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Start the counting job (and its quarantine stream); returns the running queries.

    ``strict`` fails the job on the first undecodable record instead of quarantining.
    ``output_mode`` ``update`` publishes every revised count; ``append`` publishes
    each window once, with its final count, when the watermark closes it (for sinks
    that cannot replace a record; needs a watermark).  ``source`` replaces the file
    stream of ``source_folder`` with any streaming envelope DataFrame, for instance
    ``sources.topics.read_kafka_stream``; ``sink`` takes the place of ``counts_folder`` and
    gets the ``key, value`` records of each micro-batch, for instance ``kafka_sink(servers, topic)``.
    """
    if source is None:
        source = read_topic_stream(spark, source_folder, glob, max_files_per_trigger)
    counts = login_count_stream(source, watermark, strict=strict)

    def publish(batch: DataFrame, batch_id: int) -> None:
        key, value = count_record_columns()
        if sink:
            sink(batch.select(key.alias("key"), value.alias("value")), batch_id)
            return
        write_topic_batch(topic_records(batch, key, value, topic, batch_id), counts_folder, batch_id)

    queries = []
    queries.append(
        _trigger(
            counts.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{checkpoint}/counts")
            .foreachBatch(publish),
            trigger,
        ).start()
    )
    if quarantine_folder and not strict:
        raw = landed_once(source).withColumn("raw_text", printable_text(F.col("value")))
        errors = (
            decode_logins(raw, keep=["partition", "offset", "timestamp", "raw_text"])
            .where(F.col("status") == STATUS_ERROR)
            .select("partition", "offset", "timestamp", "reason", F.col("raw_text").alias("value"))
        )
        queries.append(
            _trigger(
                errors.writeStream.format("parquet")
                .option("checkpointLocation", f"{checkpoint}/quarantine")
                .option("path", quarantine_folder),
                trigger,
            ).start()
        )
    return queries


def rows_dropped_as_late(query: StreamingQuery) -> int:
    """Records a counting query dropped as too late (behind the watermark) in the batches it still reports.

    A query keeps its last ``spark.sql.streaming.numRecentProgressUpdates`` reports. Read from the query's progress reports: each state operator (copy removal and
    window counts) reports the rows it received behind the watermark.  Late landed
    copies are included, so this is at least the number of logins left uncounted.
    """
    return sum(
        op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p.get("stateOperators", [])
    )


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A file-backed topic written by the sinks here (all batch folders), batch mode."""
    return spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(folder)


def stream_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A file-backed topic written by the sinks here, as a stream from its first batch."""
    return spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(folder)


def current_counts(published: DataFrame) -> DataFrame:
    """Latest published total per user and window from a counts topic."""
    d = decode_counts(published, keep=["partition", "offset"]).where(
        (F.col("status") == STATUS_OK) & F.col("userName").isNotNull() & F.col("windowStart").isNotNull()
    )
    return fold_count_revisions(d.distinct()).select("userName", "count", "windowStart", "windowEnd")


def login_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per user and second: the counting job run over the landed login topic, and the totals it published.

    Undecodable records go to a quarantine table beside the counts topic.
    """
    run = fresh_dir(spark, "login_window_counts")
    source = read_table_stream(spark, data_dir, LOGIN_TABLE)
    for query in start_login_counts(
        spark, data_dir, f"{run}/counts", f"{run}/checkpoint", quarantine_folder=f"{run}/quarantine", trigger={"availableNow": True}, watermark=None, source=source
    ):
        query.awaitTermination()
    return current_counts(read_topic_folder(spark, f"{run}/counts"))


def start_console_feed(
    spark: SparkSession,
    counts_folder: str,
    lines_folder: str,
    checkpoint: str,
    errors_folder: str,
    trigger: dict | None = None,
    source: DataFrame | None = None,
    positions_folder: str | None = None,
) -> StreamingQuery:
    """The consumer: a MESSAGE line per count record, undecodable records reported.

    ``positions_folder`` also keeps the lines as a table with the position of their record.

    Its checkpoint is its own saved position, independent of other readers. ``source`` replaces
    the folder with any streaming envelope DataFrame, here and in the readers below.
    """
    source = stream_topic_folder(spark, counts_folder) if source is None else source
    decoded = decode_counts(landed_once(source), keep=["topic", "partition", "offset"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        lines = console_lines(batch)
        lines.persist()
        write_text_batch(lines.where(F.col("line").isNotNull()), lines_folder, batch_id)
        if positions_folder:
            write_table_batch(lines.where(F.col("line").isNotNull()).select("partition", "offset", "line"), positions_folder, batch_id)
        report = lines.groupBy().agg(F.count_if(F.col("status") == STATUS_ERROR).alias("undecodable"))
        report.write.mode("overwrite").json(batch_path(errors_folder, batch_id))
        lines.unpersist()

    return _trigger(
        decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit), trigger
    ).start()


def counts_console_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed counts topic read by the consumer, which writes its lines as text and reports what it can't decode."""
    run = fresh_dir(spark, "console_feed")
    source = read_table_stream(spark, data_dir, COUNT_TABLE)
    start_console_feed(
        spark, data_dir, f"{run}/lines", f"{run}/checkpoint", f"{run}/errors", {"availableNow": True}, source, f"{run}/positions"
    ).awaitTermination()
    return spark.read.parquet(f"{run}/positions").select("partition", "offset", "line")


def start_search_export(
    spark: SparkSession,
    counts_folder: str,
    bulk_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Every decodable count record as a bulk index request (id topic+partition+offset)."""
    source = stream_topic_folder(spark, counts_folder) if source is None else source
    decoded = decode_counts(landed_once(source), keep=["topic", "partition", "offset"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_bulk_batch(search_documents(batch), bulk_folder, batch_id)

    return _trigger(decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit), trigger).start()


def counts_table(spark: SparkSession, table: str) -> KeyedTable:
    """The current counts kept in the folder ``table``: for each user and window the revision with the greatest offset."""
    columns = "wday bigint, userName string, windowStart bigint, count bigint, windowEnd bigint, offset bigint, revisions bigint"
    return KeyedTable(spark, table, ["wday", "userName", "windowStart"], columns, slices="wday")


def merge_count_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge a micro-batch of decoded count records, each new to the table, into the current counts.

    Only the keys of the batch are read and written. A batch that is run again changes nothing.
    """
    current = counts_table(batch.sparkSession, table)
    rows = batch.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull() & F.col("windowStart").isNotNull())
    day = F.floor(F.col("windowStart") / F.lit(86_400_000))
    rows = rows.select(day.alias("wday"), "userName", "windowStart", "count", "windowEnd", "offset", F.lit(1).cast("bigint").alias("revisions")).persist()
    both = rows.unionByName(current.read(current.version(before=batch_id), of=rows))
    last = F.max_by(F.struct("count", "windowEnd", "offset"), "offset").alias("last")
    merged = both.groupBy("wday", "userName", "windowStart").agg(last, F.sum("revisions").alias("revisions"))
    current.commit(batch_id, merged.select("wday", "userName", "windowStart", "last.*", "revisions"))
    rows.unpersist()


def read_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return counts_table(spark, table).read().select("userName", "windowStart", "count", "windowEnd", "revisions")


def start_counts_table(
    spark: SparkSession,
    counts_folder: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Fold the counts topic into the keyed current-counts table, batch by batch."""
    source = stream_topic_folder(spark, counts_folder) if source is None else source
    decoded = decode_counts(landed_once(source), keep=["partition", "offset"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        merge_count_batch(batch, batch_id, table)

    return _trigger(decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit), trigger).start()


def counts_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed counts topic folded into a new keyed table by the streaming job; read back."""
    run = fresh_dir(spark, "counts_table")
    source = read_table_stream(spark, data_dir, COUNT_TABLE)
    start_counts_table(spark, data_dir, f"{run}/table", f"{run}/checkpoint", {"availableNow": True}, source).awaitTermination()
    return read_counts_table(spark, f"{run}/table")


def counts_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed counts topic written as bulk index requests by the streaming job; read back as documents."""
    run = fresh_dir(spark, "search_export")
    source = read_table_stream(spark, data_dir, COUNT_TABLE)
    start_search_export(spark, data_dir, f"{run}/bulk", f"{run}/checkpoint", {"availableNow": True}, source).awaitTermination()
    return read_bulk_requests(spark, f"{run}/bulk")


def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, block: int = DEDUP_BLOCK) -> None:
    """Write the records of one micro-batch not written by an earlier batch.

    Output is laid out as batch / partition / offset block; a batch reads back only
    the blocks its own records fall in (partition pruning), so the memory of seen
    records is the output on storage, not state held in executors.
    """
    cols = [f.name for f in ENVELOPE.fields]
    b = batch.select(*cols, F.floor(F.col("offset") / F.lit(block)).alias("block")).dropDuplicates(
        ["topic", "partition", "offset"]
    )
    new = b
    if path_exists(spark, folder):
        touched = b.select("partition", "block").distinct()
        seen = spark.read.parquet(folder).where(F.col("batch") < batch_id).join(touched, ["partition", "block"], "left_semi")
        new = b.join(seen.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    new.hint("rebalance", "partition", "block").write.mode("overwrite").partitionBy("partition", "block").parquet(batch_path(folder, batch_id))


def start_dedup(
    spark: SparkSession,
    source_folder: str,
    out_folder: str,
    checkpoint: str,
    *,
    glob: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Land a topic exactly once: every (topic, partition, offset) written one time.

    ``source`` replaces the file stream of ``source_folder`` with any streaming
    envelope DataFrame (for instance a Kafka subscription).
    """
    if source is None:
        source = read_topic_stream(spark, source_folder, glob, max_files_per_trigger)

    def emit(batch: DataFrame, batch_id: int) -> None:
        dedup_batch(spark, batch, batch_id, out_folder)

    return _trigger(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit), trigger).start()


def read_dedup_output(spark: SparkSession, folder: str) -> DataFrame:
    cols = [f.name for f in ENVELOPE.fields]
    t = spark.read.parquet(folder)
    return t.select(*[F.col(c).cast(f.dataType).alias(c) for c, f in zip(cols, ENVELOPE.fields)])


def dedup_login_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed login topic through the exactly-once landing job; read it back.

    Each run lands into a fresh output folder with a fresh checkpoint inside the
    shared folder, so the result is the topic with every position exactly once.
    """
    run = fresh_dir(spark, "dedup_login_records")
    start_dedup(
        spark, data_dir, f"{run}/out", f"{run}/checkpoint", trigger={"availableNow": True}, source=read_table_stream(spark, data_dir, LOGIN_TABLE)
    ).awaitTermination()
    return read_dedup_output(spark, f"{run}/out")


def start_feed_publish(
    spark: SparkSession,
    feed_folder: str,
    topic_folder: str,
    quarantine_folder: str,
    checkpoint: str,
    *,
    glob: str | None = None,
    trigger: dict | None = None,
    topic: str = LOGIN_TOPIC,
    source: DataFrame | None = None,
    sink: Sink | None = None,
    first_partition: int = 0,
) -> StreamingQuery:
    """Publish the delimited login feed as JSON login records with a null key and their line's time.

    ``source`` and ``sink`` take the place of the folders, as in ``start_login_counts``.
    ``first_partition`` keeps the records apart from those of other writers of the topic. Each micro-batch writes its accepted lines to the login topic and its rejected
    lines, with the reason, to the quarantine; both writes are idempotent per batch.
    """
    source = landed_once(read_topic_stream(spark, feed_folder, glob) if source is None else source)

    def emit(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch)
        parsed.persist()
        recs = login_records(parsed)
        if sink:
            sink(recs.select("key", "value", "timestamp"), batch_id)
        else:
            landed = topic_records(recs, F.col("key"), F.col("value"), topic, batch_id, time=F.col("timestamp"), first_partition=first_partition)
            write_topic_batch(landed, topic_folder, batch_id)
        rejects = parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
            "partition", "offset", "reason", "line"
        )
        write_table_batch(rejects, quarantine_folder, batch_id)
        parsed.unpersist()

    return _trigger(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit), trigger).start()


def start_session_join(
    spark: SparkSession,
    login_folder: str,
    logout_folder: str,
    out_folder: str,
    checkpoint: str,
    *,
    bound: str = "1 hour",
    lateness: str = "1 hour",
    trigger: dict | None = None,
    login_source: DataFrame | None = None,
    logout_source: DataFrame | None = None,
) -> StreamingQuery:
    """Run the login/logout stream-stream join into a Parquet table (append mode).

    Each (login, logout) pair of a user within ``bound`` is written once, when both
    sides have arrived; the file sink commits per micro-batch, so a retried batch
    adds nothing.  Join state is dropped once the watermarks (``lateness``) pass it.
    """
    logins = login_source if login_source is not None else read_topic_stream(spark, login_folder)
    logouts = logout_source if logout_source is not None else read_topic_stream(spark, logout_folder)
    pairs = session_join(logins, logouts, bound=bound, lateness=lateness)
    writer = pairs.writeStream.format("parquet").option("path", out_folder).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def login_services_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the delimited feed to the login topic, counts all logins and reads the published totals.

    Three services, each with a saved position of its own, hand records on through topics alone.
    """
    run, once = fresh_dir(spark, "login_services"), {"availableNow": True}
    own = spark.read.schema(ENVELOPE).parquet(f"{data_dir}/{LOGIN_TABLE}.parquet").agg(F.max("partition")).first()[0]
    feed = read_table_stream(spark, data_dir, LOGIN_CSV_TABLE)
    start_feed_publish(
        spark, data_dir, f"{run}/logins", f"{run}/quarantine", f"{run}/publisher", trigger=once, source=feed, first_partition=(own or 0) + 1
    ).awaitTermination()
    logins = read_table_stream(spark, data_dir, LOGIN_TABLE).unionAll(stream_topic_folder(spark, f"{run}/logins"))
    for query in start_login_counts(spark, data_dir, f"{run}/counts", f"{run}/counter", trigger=once, watermark=None, source=logins):
        query.awaitTermination()
    start_counts_table(spark, f"{run}/counts", f"{run}/table", f"{run}/reader", once).awaitTermination()
    return read_counts_table(spark, f"{run}/table").select("userName", "count", "windowStart", "windowEnd")
