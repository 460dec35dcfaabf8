"""Stream-stream and stream-static joins, the feed publisher and synthetic logins."""

import pytest

from streamtally.operators.records import decode_logins
from streamtally.sources.synthetic import synthetic_logins

NOW = {"availableNow": True}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(spark, src, folder):
    spark.read.parquet(src).write.mode("overwrite").parquet(folder)


def test_synthetic_logins(spark):
    a = synthetic_logins(spark, 5000, seed=7, hot_user="user_hot", hot_share=0.34)
    b = synthetic_logins(spark, 5000, seed=7, hot_user="user_hot", hot_share=0.34)
    assert _same(a, b)
    d = decode_logins(a, keep=["offset"])
    assert d.where("status != 'ok'").count() == 0
    hot = d.where("userName = 'user_hot'").count()
    assert 0.30 * 5000 < hot < 0.38 * 5000
    names = {r.userName for r in d.select("userName").distinct().collect()}
    assert names <= {"user_", "user_1", "user_2", "user_3", "user_4", "user_5", "user_hot"}
    first = d.orderBy("offset").first()
    assert first.date == 1 and first.dateAsString == "1970-01-01 00:00:00.000001"
