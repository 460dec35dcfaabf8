"""Hourly sketches within their stated error, list imports, schema drift and the state audit."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from streamtally.functions.json_kinds import daily_path_kinds
from streamtally.functions.time import utc_day
from streamtally.operators.records import valid_logins
from streamtally.plans import imports, quality
from streamtally.plans.counting import logins
from streamtally.streaming import audit, jobs, summaries


def test_spans_from_summaries_are_close_to_exact(spark, mid_dir):
    rows = valid_logins(logins(spark, mid_dir), ["partition", "offset", "timestamp", "userName", "date"]).withColumn("day", utc_day(F.col("timestamp"))).collect()
    users, skews, counts = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in rows:
        users[r.day].add(r.userName)
        counts[r.day] += 1
        if r.date is not None and not r.userName.startswith("gen_user"):
            skews[r.day].append(int(r.timestamp.timestamp() * 1000 + 0.5) - r.date)
    got = summaries.active_users_any_span(spark, mid_dir).collect()
    days = sorted(users)
    assert {(r.from_day, r.to_day) for r in got} == {(a, b) for a in days for b in days if a <= b}
    for r in got:
        span = [d for d in days if r.from_day <= d <= r.to_day]
        exact, either = set().union(*(users[d] for d in span)), users[r.from_day] | users[r.to_day]
        assert r.logins == sum(counts[d] for d in span)
        assert abs(r.users_approx - len(exact)) <= 0.05 * len(exact)
        assert abs(r.common_approx - len(users[r.from_day] & users[r.to_day])) <= 0.05 * len(either)
        inside = sorted(x for d in span for x in skews[d])
        for value, q in ((r.skew_p50, 0.5), (r.skew_p95, 0.95)):
            near = 1 + 0.03 * len(inside)
            assert value in inside and inside[max(0, int(q * len(inside) - near))] <= value <= inside[min(len(inside) - 1, int(q * len(inside) + near))]


def test_no_logins_give_no_spans(spark):
    empty = spark.createDataFrame([], "hour timestamp, logins bigint, users binary, skews binary")
    assert summaries.span_activity(empty).collect() == []


def test_schema_drift_at_any_depth(spark):
    values = [
        (1, '{"a": 1, "b": {"c": [1, "x"]}, "a": "last"}'), (1, "not json"), (1, None), (2, "[1]"),
        (4, '{"a": null, "b": {"c": []}, "x/~y": true}'), (4, '{"a": "s"}'), (5, "{}"), (5, "{}"),
    ]
    records = spark.createDataFrame([("t", day, v and v.encode()) for day, v in values], "topic string, day int, value binary")
    found = quality.schema_drift(records.select("topic", "day", quality.path_kinds(F.col("value")).alias("kinds")))
    assert {(r.day, r.path): (r.change, r.kinds_before, r.kinds_now) for r in found.collect()} == {
        (4, "/a"): ("changed", ["string"], ["null", "string"]), (4, "/b/c/~2"): ("vanished", ["number", "string"], []), (4, "/x~1~0y"): ("appeared", [], ["boolean"]),
        (5, "/a"): ("vanished", ["null", "string"], []), (5, "/b"): ("vanished", ["object"], []), (5, "/b/c"): ("vanished", ["array"], []), (5, "/x~1~0y"): ("vanished", ["boolean"], []),
    }


def test_audit_finds_lost_counts(spark, odd_dir, scratch_dir):
    base = f"{scratch_dir}/audit"
    spark.read.parquet(f"{odd_dir}/login_topic.parquet").write.parquet(f"{base}/in")
    for query in jobs.start_login_counts(spark, f"{base}/in", f"{base}/counts", f"{base}/checkpoint", trigger={"availableNow": True}, watermark=None):
        query.awaitTermination()
    saved, published = audit.counts_in_state(spark, f"{base}/checkpoint"), jobs.current_counts(jobs.read_topic_folder(spark, f"{base}/counts"))
    assert saved.count() > 0 and audit.state_differences(saved, published).isEmpty()
    lost = audit.state_differences(saved, published.where("userName != 'svc_probe'"))
    assert {(r.userName, r.published) for r in lost.collect()} == {("svc_probe", None)}


def test_path_kinds_of_a_day_come_together(spark):
    values = spark.range(0, 1000, 1, 1).selectExpr("'t' topic", "date'2025-06-01' day", "cast(if(id = 7, '{\"a\": [1]}', '{\"a\": \"x\"}') as binary) value")
    (row,) = daily_path_kinds(values).collect()
    assert sorted(map(tuple, row.kinds)) == [("/a", "array"), ("/a", "string"), ("/a/~2", "number")]
