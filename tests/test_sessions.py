"""Login/logout interval joins against brute force."""

import datetime as dt
from collections import defaultdict

import pytest

import brute

HOUR = 3_600_000


@pytest.fixture(scope="module")
def data(odd_dir):
    logins = brute.valid_logins(f"{odd_dir}/login_topic.parquet")
    logouts = brute.valid_logouts(f"{odd_dir}/logout_topic.parquet")
    lo_by_user = defaultdict(list)
    for r in logouts:
        lo_by_user[r["f_userName"]].append(r)
    li_by_user = defaultdict(list)
    for r in logins:
        li_by_user[r["userName"]].append(r)
    return logins, logouts, lo_by_user, li_by_user


def test_interval_edges(spark):
    from pyspark.sql import functions as F

    from streamtally.operators.intervals import next_within, pairs_within, previous_within

    def frame(rows):
        return spark.createDataFrame(rows, "partition int, offset bigint, userName string, ms bigint").withColumn(
            "timestamp", F.timestamp_millis("ms")
        ).drop("ms")

    logins = frame([(0, 1, "a", 3_599_999), (0, 2, "a", 0), (0, 3, "b", 7_200_000)])
    # logouts exactly on the bounds, and one just past the hour
    logouts = frame([(1, 10, "a", 3_599_999 + HOUR), (1, 11, "a", 0), (1, 12, "b", 7_200_000 + HOUR + 1)])
    nxt = {r.offset: r.next_offset for r in next_within(logins, logouts, "userName", HOUR).collect()}
    assert nxt == {1: 10, 2: 11, 3: None}
    prev = {r.offset: r.prev_time is not None for r in previous_within(logouts, logins, "userName", HOUR).collect()}
    assert prev == {10: True, 11: True, 12: False}
    l2 = logins.select(F.col("userName").alias("u"), F.col("timestamp").alias("lt"), F.col("offset").alias("lo"))
    r2 = logouts.select(F.col("userName").alias("v"), F.col("timestamp").alias("rt"), F.col("offset").alias("ro"))
    pairs = {(r.lo, r.ro) for r in pairs_within(l2, r2, "u", "v", HOUR, "lt", "rt").collect()}
    assert pairs == {(1, 10), (2, 11)}
