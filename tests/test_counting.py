"""Windowed login counts, changelog and late-data retention against brute force."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from streamtally.plans import counting


@pytest.fixture(scope="module")
def logins(odd_dir):
    return brute.valid_logins(f"{odd_dir}/login_topic.parquet")


def _as_dict(df, key_cols, val_col):
    return {tuple(r[c] for c in key_cols): r[val_col] for r in df.collect()}


def test_window_counts_match_brute_force(spark, odd_dir, logins):
    got = _as_dict(counting.login_window_counts(spark, odd_dir), ["userName", "windowStart"], "count")
    assert got == brute.window_counts(logins, 1000)
    assert sum(got.values()) == len(logins)


def test_daily_and_payload_time_counts(spark, odd_dir, logins):
    daily = _as_dict(counting.login_counts_daily(spark, odd_dir), ["userName", "windowStart"], "count")
    assert daily == brute.window_counts(logins, 86_400_000)
    with_date = [{**r, "ms": r["date"]} for r in logins if r["date"] is not None]
    minute = _as_dict(counting.login_counts_payload_time(spark, odd_dir), ["userName", "windowStart"], "count")
    assert minute == brute.window_counts(with_date, 60_000)


def test_changelog_laws(spark, odd_dir):
    log = counting.login_count_changelog(spark, odd_dir)
    per_window = log.groupBy("userName", "windowStart").agg(
        F.max("count").alias("mx"), F.count(F.lit(1)).alias("n"), F.count_distinct("count").alias("d")
    )
    assert per_window.where((F.col("mx") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    final = per_window.select("userName", "windowStart", F.col("mx").alias("count"))
    counts = counting.login_window_counts(spark, odd_dir).select("userName", "windowStart", "count")
    assert final.exceptAll(counts).count() == 0 and counts.exceptAll(final).count() == 0


def _brute_late(odd_dir):
    rows = brute.distinct_positions(brute.read_rows(f"{odd_dir}/login_topic.parquet"))
    by_part = defaultdict(list)
    for r in rows:
        by_part[r["partition"]].append(r)
    kept, dropped = defaultdict(int), {}
    for part, recs in by_part.items():
        stream_time = None
        for r in sorted(recs, key=lambda r: r["offset"]):
            ms = brute.epoch_ms(r["timestamp"])
            status, _, f = brute.decode(r["value"], brute.LOGIN_FIELDS)
            if status == "ok" and f["userName"] is not None:
                start = ms - ms % 1000
                if stream_time is not None and start + 1000 + 86_400_000 <= stream_time:
                    dropped[(part, r["offset"])] = stream_time - ms
                else:
                    kept[(f["userName"], start)] += 1
            stream_time = ms if stream_time is None else max(stream_time, ms)
    return dict(kept), dropped


def test_late_data_matches_brute_force(spark, odd_dir, logins):
    kept, dropped = _brute_late(odd_dir)
    got = _as_dict(counting.late_data_counts(spark, odd_dir), ["userName", "windowStart"], "count")
    assert got == kept
    got_dropped = _as_dict(counting.dropped_late_records(spark, odd_dir), ["partition", "offset"], "lateness_ms")
    assert got_dropped == dropped
    assert sum(kept.values()) + len(dropped) == len(logins)


def test_bursts_and_histogram(spark, odd_dir, logins):
    counts = brute.window_counts(logins, 1000)
    ips = defaultdict(set)
    for r in logins:
        if r["ip"] is not None:
            ips[(r["userName"], r["ms"] - r["ms"] % 1000)].add(r["ip"])
    expected = {k: (c, len(ips[k])) for k, c in counts.items() if c >= 5}
    got = {(r.userName, r.windowStart): (r["count"], r.distinct_ips) for r in counting.login_bursts(spark, odd_dir).collect()}
    assert got == expected
    hist = defaultdict(int)
    for c in counts.values():
        hist[c] += 1
    got_hist = {r["count"]: (r.windows, r.logins) for r in counting.window_count_histogram(spark, odd_dir).collect()}
    assert got_hist == {c: (n, c * n) for c, n in hist.items()}


def test_mid_table_window_counts(spark, mid_dir):
    logins = brute.valid_logins(f"{mid_dir}/login_topic.parquet")
    got = _as_dict(counting.login_window_counts(spark, mid_dir), ["userName", "windowStart"], "count")
    assert got == brute.window_counts(logins, 1000)
    daily = _as_dict(counting.login_counts_daily(spark, mid_dir), ["userName", "windowStart"], "count")
    assert daily == brute.window_counts(logins, 86_400_000)


def test_coalesced_updates_match_brute_force(spark, odd_dir, logins):
    times = {}
    for r in sorted(brute.distinct_positions(brute.read_rows(f"{odd_dir}/login_topic.parquet")), key=lambda r: (r["partition"], r["offset"])):
        before = times.get((r["partition"], "now"), 0)
        times[r["partition"], "now"] = times[r["partition"], r["offset"]] = max(before, brute.epoch_ms(r["timestamp"]))
    changes = defaultdict(lambda: defaultdict(int))
    for r in logins:
        commit = times[r["partition"], r["offset"]] // 10_000 * 10_000
        changes[r["userName"], r["ms"] // 1000 * 1000][commit] += 1
    expected = set()
    for (user, start), commits in changes.items():
        total = 0
        for commit in sorted(commits):
            total += commits[commit]
            expected.add((commit, user, total, start, start + 1000))
    assert {tuple(r) for r in counting.coalesced_updates(spark, odd_dir).collect()} == expected
