"""Streaming jobs over staged topic files: counts, resume, replay, quarantine, sinks."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from streamtally.plans import counting
from streamtally.streaming import jobs
from streamtally.streaming.sinks import BATCH_SHIFT, topic_records, write_topic_batch

NOW = {"availableNow": True}


def _stage(spark, odd_dir, folder, lo=None, hi=None, files=3):
    """Land part of the login topic in ``folder`` as a few files (offset ranges)."""
    df = spark.read.parquet(f"{odd_dir}/login_topic.parquet")
    if lo is not None:
        df = df.where(F.col("offset") >= lo)
    if hi is not None:
        df = df.where(F.col("offset") < hi)
    df.repartitionByRange(files, "offset").write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_offset(spark, odd_dir):
    offs = spark.read.parquet(f"{odd_dir}/login_topic.parquet").agg(F.percentile_approx("offset", 0.5)).first()[0]
    return int(offs)


def test_stream_counts_resume_and_replay(spark, odd_dir, scratch_dir, split_offset):
    base = f"{scratch_dir}/stream_counts"
    stage, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    _stage(spark, odd_dir, stage, hi=split_offset)
    for q in jobs.start_login_counts(spark, stage, out, ckpt, trigger=NOW, watermark=None, max_files_per_trigger=1):
        q.awaitTermination()
    first = jobs.current_counts(jobs.read_topic_folder(spark, out))
    assert first.count() > 0
    # more records arrive; the job restarts from its checkpoint
    _stage(spark, odd_dir, stage, lo=split_offset)
    for q in jobs.start_login_counts(spark, stage, out, ckpt, trigger=NOW, watermark=None, max_files_per_trigger=1):
        q.awaitTermination()
    expected = counting.login_window_counts(spark, odd_dir)
    resumed = jobs.current_counts(jobs.read_topic_folder(spark, out))
    assert _same(resumed, expected)
    # a reset replays the whole topic into a fresh output without doubling
    replay_out, replay_ckpt = f"{base}/replay_out", f"{base}/replay_ckpt"
    for q in jobs.start_login_counts(spark, stage, replay_out, replay_ckpt, trigger=NOW, watermark=None):
        q.awaitTermination()
    assert _same(jobs.current_counts(jobs.read_topic_folder(spark, replay_out)), expected)
    # published values carry every field, nulls included, keyed by user
    rec = jobs.read_topic_folder(spark, out).select(F.col("key").cast("string"), F.col("value").cast("string")).first()
    payload = json.loads(rec[1])
    assert set(payload) == {"userName", "count", "windowStart", "windowEnd"} and payload["userName"] == rec[0]


def test_stream_quarantine_and_watermark(spark, odd_dir, scratch_dir):
    base = f"{scratch_dir}/stream_quarantine"
    stage = f"{base}/in"
    _stage(spark, odd_dir, stage, files=4)
    qs = jobs.start_login_counts(
        spark, stage, f"{base}/out", f"{base}/ckpt", quarantine_folder=f"{base}/quarantine", trigger=NOW, max_files_per_trigger=1
    )
    for q in qs:
        q.awaitTermination()
    quarantined = spark.read.parquet(f"{base}/quarantine").select("partition", "offset", "reason")
    expected = counting.quarantined_logins(spark, odd_dir).select("partition", "offset", "reason")
    assert _same(quarantined, expected)
    # with a one-day watermark counts never exceed the unbounded counts
    got = jobs.current_counts(jobs.read_topic_folder(spark, f"{base}/out")).alias("g")
    full = counting.login_window_counts(spark, odd_dir).alias("f")
    joined = got.join(full, ["userName", "windowStart"], "left")
    assert joined.where(F.col("f.count").isNull() | (F.col("g.count") > F.col("f.count"))).count() == 0
    # the watermark's drops are the logins the published counts miss, plus late landed copies
    missing = full.agg(F.sum("count")).first()[0] - got.agg(F.sum("count")).first()[0]
    raw = spark.read.parquet(f"{odd_dir}/login_topic.parquet")
    copies = raw.count() - raw.select("partition", "offset").distinct().count()
    assert missing <= jobs.rows_dropped_as_late(qs[0]) <= missing + copies


def test_strict_mode_fails_on_bad_record(spark, odd_dir, scratch_dir):
    base = f"{scratch_dir}/stream_strict"
    _stage(spark, odd_dir, f"{base}/in", files=1)
    qs = jobs.start_login_counts(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt", trigger=NOW, strict=True)
    with pytest.raises(Exception):
        qs[0].awaitTermination()
    for q in qs:
        q.stop()


def test_dedup_stream_writes_each_record_once(spark, odd_dir, scratch_dir, split_offset):
    base = f"{scratch_dir}/stream_dedup"
    stage, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    _stage(spark, odd_dir, stage, hi=split_offset)
    jobs.start_dedup(spark, stage, out, ckpt, trigger=NOW, max_files_per_trigger=1).awaitTermination()
    # the whole topic lands again, overlapping what was already written
    _stage(spark, odd_dir, stage)
    jobs.start_dedup(spark, stage, out, ckpt, trigger=NOW, max_files_per_trigger=1).awaitTermination()
    got = jobs.read_dedup_output(spark, out)
    src = spark.read.parquet(f"{odd_dir}/login_topic.parquet")
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    assert _same(got, src.distinct())


BASE_MS = 1545346143000


@pytest.fixture(scope="module")
def script_folder(spark, scratch_dir):
    """Five micro-batches of logins, one file each, landed in modification-time order."""
    import time as _time

    from streamtally.schemas import ENVELOPE

    base_ms = BASE_MS
    batches = [[("a", 0), ("a", 999), ("b", 1000)], [("a", 500)], [("c", 172_800_000)], [("a", 1)], [("a", 2)]]
    folder = f"{scratch_dir}/update_script"
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for user, ms in batch:
            value = json.dumps({"userName": user, "userPassword": "pw", "ip": "10.0.0.1", "date": base_ms + ms})
            rows.append((user.encode(), value.encode(), "users-login", 0, offset, 0, base_ms + ms))
            offset += 1
        schema = "key binary, value binary, topic string, partition int, offset bigint, timestampType int, ms bigint"
        df = spark.createDataFrame(rows, schema).withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")
        df.select(*[f.name for f in ENVELOPE.fields]).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        _time.sleep(1.1)  # files are picked up in modification-time order, one per micro-batch
    return folder


def _run_script(spark, folder, mode):
    qs = jobs.start_login_counts(
        spark, f"{folder}/in", f"{folder}/out_{mode}", f"{folder}/ckpt_{mode}", trigger=NOW, max_files_per_trigger=1,
        output_mode=mode,
    )
    for q in qs:
        q.awaitTermination()
    out = jobs.read_topic_folder(spark, f"{folder}/out_{mode}").select(F.col("value").cast("string").alias("value"), "offset")
    per_batch: dict[int, set] = {}
    for r in out.collect():
        d = json.loads(r.value)
        # the publishing batch id sits in the high bits of the record offset
        per_batch.setdefault(r.offset >> BATCH_SHIFT, set()).add((d["userName"], d["count"], d["windowStart"] - BASE_MS))
    return [per_batch[b] for b in sorted(per_batch)], jobs.rows_dropped_as_late(qs[0])


def test_update_mode_script(spark, script_folder):
    """1 s windows, one-day watermark: revisions, a late record still accepted, then one
    dropped once the watermark has passed its window."""
    got, dropped = _run_script(spark, script_folder, "update")
    assert got == [{("a", 2, 0), ("b", 1, 1000)}, {("a", 3, 0)}, {("c", 1, 172_800_000)}, {("a", 4, 0)}]
    assert dropped == 1


def test_append_mode_script(spark, script_folder):
    """Each window is published once, with its final count, when the watermark closes it."""
    got, dropped = _run_script(spark, script_folder, "append")
    assert got == [{("a", 4, 0), ("b", 1, 1000)}]
    assert dropped == 1


def test_positions_stay_apart_over_many_tasks_and_a_retry_adds_nothing(spark, scratch_dir):
    folder = f"{scratch_dir}/many_tasks"
    for batch_id in (0, 1, 1):  # the second batch is tried twice
        rows = spark.range(0, 1200, 1, 600).select(F.col("id").cast("string").alias("k"))
        write_topic_batch(topic_records(rows, F.col("k"), F.col("k"), "t", batch_id), folder, batch_id)
    got = jobs.read_topic_folder(spark, folder)
    assert got.count() == 2400 == got.select("partition", "offset").distinct().count()


def test_a_feed_that_lands_again_is_published_once(spark, odd_dir, scratch_dir):
    base = f"{scratch_dir}/feed_again"
    feed = spark.read.parquet(f"{odd_dir}/login_csv_topic.parquet")
    counts = []
    for _ in range(2):
        feed.write.mode("append").parquet(f"{base}/in")
        jobs.start_feed_publish(spark, f"{base}/in", f"{base}/out", f"{base}/bad", f"{base}/ckpt", trigger=NOW).awaitTermination()
        counts.append((jobs.read_topic_folder(spark, f"{base}/out").count(), spark.read.parquet(f"{base}/bad").count()))
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_counts_go_to_the_given_sink(spark, script_folder):
    sent = []
    queries = jobs.start_login_counts(
        spark, f"{script_folder}/in", "", f"{script_folder}/ckpt_sink", trigger=NOW, sink=lambda records, _: sent.extend(records.collect())
    )
    for q in queries:
        q.awaitTermination()
    assert sent and {r.key for r in sent} == {"a", "b", "c"}
