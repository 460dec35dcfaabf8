"""Login decoding and the per-user windowed login counts.

The counting job reads login records, drops null records and null user names,
counts valid logins per user in epoch-aligned tumbling windows of the *record*
timestamp, and publishes each count as JSON keyed by user.  The functions below are
its batch form over a landed topic; ``streamtally.streaming.count_job`` runs the
same operators as a checkpointed stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.json_codec import STATUS_ERROR, STATUS_OK, printable_text
from streamtally.functions.time import DAY_MS, MINUTE_MS, utc_day_of_ms
from streamtally.operators.records import decode_logins, strict_status, valid_logins
from streamtally.operators.scans import running_max_before
from streamtally.operators.windows import count_changelog, mark_late, window_counts, window_position_counts
from streamtally.schemas import LOGIN_MODEL, LOGIN_TABLE
from streamtally.session import fresh_dir
from streamtally.sources.topics import distinct_records, read_topic_table

BURST_THRESHOLD = 5
COMMIT_INTERVAL_MS = 10_000


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_table(spark, data_dir, LOGIN_TABLE)


def decoded_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct login record with its position, status and decoded fields."""
    df = decode_logins(logins(spark, data_dir), keep=["partition", "offset", "timestamp"])
    return distinct_records(df, ["partition", "offset"]).select(
        "partition", "offset", "timestamp", "key", "status", *LOGIN_MODEL
    )


def quarantined_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not decode, with the first failing rule and their raw text."""
    raw = logins(spark, data_dir)
    df = decode_logins(raw.withColumn("raw_text", printable_text(F.col("value"))), keep=["partition", "offset", "timestamp", "raw_text"])
    errors = df.where(F.col("status") == STATUS_ERROR).select(
        "partition", "offset", "timestamp", "reason", F.col("raw_text").alias("value")
    )
    return distinct_records(errors, ["partition", "offset"])


def checked_logins(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Decodable login records (ok and null), the clean side of the quarantine.

    With ``strict``, the job fails at the first undecodable record instead of
    setting it aside.
    """
    df = decode_logins(logins(spark, data_dir), keep=["partition", "offset", "timestamp"])
    if strict:
        df = df.withColumn("status", strict_status())
    clean = df.where(F.col("status") != STATUS_ERROR)
    return distinct_records(clean.select("partition", "offset", "timestamp", "key", "status", *LOGIN_MODEL), ["partition", "offset"])


def login_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the decodable logins and the quarantined ones as two new tables; returns the quarantine."""
    out = fresh_dir(spark, "login_quarantine")
    checked_logins(spark, data_dir).write.parquet(f"{out}/clean")
    quarantined = quarantined_logins(spark, data_dir)
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.schema(quarantined.schema).parquet(f"{out}/quarantine")


def replay_quarantined(quarantine: DataFrame, counts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Judges quarantined logins with unknown fields again, passing over those fields.

    Writes to ``folder``, a new one, and returns two tables: the counts with the repaired logins
    added (``count_before``, ``replayed`` and their sum ``count``), and the quarantine with what is still
    rejected, by its new reason. A second replay finds nothing left to repair.
    """
    spark, position = quarantine.sparkSession, ["partition", "offset", "timestamp"]
    open_again = quarantine.where("reason = 'unknown_field'").withColumn("text", F.col("value"))
    judged = decode_logins(open_again, keep=[*position, "text"], fields=["userName"], with_key=False, ignore_unknown=True)
    rejected = judged.where(F.col("status") == STATUS_ERROR).select(*position, "reason", F.col("text").alias("value"))
    quarantine.where("reason != 'unknown_field'").select(*rejected.columns).unionAll(rejected).write.parquet(f"{folder}/quarantine")

    repaired = judged.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull())
    added = window_counts(repaired, 1000).withColumnRenamed("count", "replayed")
    before, replayed = F.coalesce("count", F.lit(0)), F.coalesce("replayed", F.lit(0))
    merged = counts.join(added, ["userName", "windowStart", "windowEnd"], "full_outer").select(
        "userName", "windowStart", "windowEnd", before.alias("count_before"), replayed.alias("replayed"), (before + replayed).alias("count")
    )
    merged.write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts"), spark.read.parquet(f"{folder}/quarantine")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts that change when logins with unknown fields are let out of quarantine."""
    counts, _ = replay_quarantined(login_quarantine(spark, data_dir), login_window_counts(spark, data_dir), fresh_dir(spark, "quarantine_replay"))
    return counts.where("replayed > 0")


def login_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logins per user and 1-second window of record time.

    Landed copies are removed inside the count (distinct positions per user and
    window) rather than by a separate de-duplication of the decoded rows.
    """
    return window_position_counts(valid_logins(logins(spark, data_dir), distinct=False), 1000)


def login_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logins per user and UTC day window; no lateness bound."""
    return window_position_counts(valid_logins(logins(spark, data_dir), distinct=False), DAY_MS)


def login_counts_payload_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logins per user and 1-minute window of the payload's ``date`` clock."""
    valid = valid_logins(logins(spark, data_dir), ["partition", "offset", "userName", "date"])
    return window_counts(valid.where(F.col("date").isNotNull()), MINUTE_MS, time_ms=F.col("date"))


def login_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One revised running total per valid login (the un-merged changelog)."""
    return count_changelog(valid_logins(logins(spark, data_dir)), 1000)


def login_bursts(spark: SparkSession, data_dir: str, threshold: int = BURST_THRESHOLD, valid: DataFrame | None = None) -> DataFrame:
    """Users with at least ``threshold`` logins in one 1-second window, with distinct IPs.

    ``valid`` are the valid logins where they are decoded already.
    """
    if valid is None:
        valid = valid_logins(logins(spark, data_dir), ["partition", "offset", "timestamp", "userName", "ip"])
    start = F.unix_millis("timestamp") - F.pmod(F.unix_millis("timestamp"), F.lit(1000))
    return (
        valid.groupBy("userName", start.alias("windowStart"))
        .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("ip").alias("distinct_ips"))
        .where(F.col("count") >= threshold)
        .select("userName", "windowStart", "count", "distinct_ips")
    )


def window_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many user-windows had each 1-second count."""
    counts = login_window_counts(spark, data_dir)
    return counts.groupBy("count").agg(F.count(F.lit(1)).alias("windows")).select(
        "count", "windows", (F.col("count") * F.col("windows")).alias("logins")
    )


def arrivals(raw: DataFrame) -> DataFrame:
    """Every distinct record of a login topic, with its user and whether it is a valid login."""
    df = decode_logins(raw, keep=["partition", "offset", "timestamp"], fields=["userName"], with_key=False)
    counted = (F.col("status") == STATUS_OK) & F.col("userName").isNotNull()
    return distinct_records(df.select("partition", "offset", "timestamp", "userName", counted.alias("counted")), ["partition", "offset"])


def _late_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = logins(spark, data_dir)
    return mark_late(arrivals(raw), 1000, DAY_MS, source=raw)


def late_data_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-second counts when windows are retained one day past their end."""
    kept = _late_marked(spark, data_dir).where(F.col("counted") & ~F.col("late"))
    return window_counts(kept, 1000)


def dropped_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logins that the one-day window retention drops, with their lateness."""
    return late_records(_late_marked(spark, data_dir))


def late_records(marked: DataFrame) -> DataFrame:
    """The late ones of records marked by ``mark_late``."""
    return marked.where(F.col("late")).select(
        "partition",
        "offset",
        "userName",
        F.col("timestamp").alias("event_time"),
        "stream_time",
        (F.unix_millis("stream_time") - F.unix_millis("timestamp")).alias("lateness_ms"),
    )


def login_counts_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = login_window_counts(spark, data_dir)
    return counts.withColumn("day", utc_day_of_ms(F.col("windowStart")))


def coalesced_updates(spark: SparkSession, data_dir: str, commit_ms: int = COMMIT_INTERVAL_MS) -> DataFrame:
    """Count revisions as a job committing every ``commit_ms`` emits them: merged per commit.

    A landed record arrives at its partition's stream time (the greatest record
    time up to and including it, in offset order), so its commit is the
    ``commit_ms`` bucket of that arrival time.  One row per commit and
    (userName, window) changed in it, with the running total after the commit; the
    last row of each window equals its final count.
    """
    raw = logins(spark, data_dir)
    arrived = running_max_before(arrivals(raw), ["partition"], "offset", "timestamp", "before", source=raw)
    arrival = F.greatest(F.col("timestamp"), F.coalesce(F.col("before"), F.col("timestamp")))
    commit = F.floor(F.unix_millis(arrival) / F.lit(commit_ms)) * F.lit(commit_ms)
    valid = arrived.where("counted").withColumn("commitStart", commit)
    window_start = F.unix_millis("timestamp") - F.pmod(F.unix_millis("timestamp"), F.lit(1000))
    per_commit = valid.groupBy("userName", window_start.alias("windowStart"), "commitStart").agg(
        F.count(F.lit(1)).alias("n")
    )
    running = Window.partitionBy("userName", "windowStart").orderBy("commitStart").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_commit.select(
        "commitStart",
        "userName",
        F.sum("n").over(running).alias("count"),
        "windowStart",
        (F.col("windowStart") + F.lit(1000)).alias("windowEnd"),
    )
