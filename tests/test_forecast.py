"""Forecasts of hourly logins: known volumes, stated error, and no look at what comes later."""

import datetime as dt

from streamtally.plans import forecast


def _day(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def test_same_hour_of_earlier_days(spark):
    rows = [(_day(1, 8), 10), (_day(2, 8), 20), (_day(2, 9), 3), (_day(3, 8), 99), (_day(3, 23), 5)]
    counts = spark.createDataFrame([(int(t.timestamp() * 1000), n) for t, n in rows], "hour_ms long, logins long")
    got = {r.hourStart.hour: (r.expected, r.logins) for r in forecast.volume_forecast(counts, _day(1), _day(3), _day(4)).collect()}
    assert len(got) == 24 and got[8] == (15.0, 99) and got[9] == (1.5, 0) and got[23] == (0.0, 5) and got[0] == (0.0, 0)


def test_error_and_no_look_ahead(spark, mid_dir, tmp_path):
    rows = forecast.login_volume_forecast(spark, mid_dir).collect()
    assert len(rows) == 48
    assert sum(abs(r.expected - r.logins) for r in rows) <= sum(0.1 * r.logins + r.logins**0.5 for r in rows)
    topic = spark.read.parquet(f"{mid_dir}/login_topic.parquet")
    topic.where("timestamp < timestamp'2025-06-07 00:00:00Z'").write.parquet(f"{tmp_path}/login_topic.parquet")
    assert {r.hourStart: r.expected for r in forecast.login_volume_forecast(spark, str(tmp_path)).collect()} == {r.hourStart: r.expected for r in rows}
