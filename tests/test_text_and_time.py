"""Delimited lines and event times at the edges: long fields, many fields, far years, odd names."""

from pyspark.sql import functions as F
from streamtally.functions.time import format_event_time
from streamtally.plans.exports import COUNTS_SCHEMA, counts_configurable_sink_to


def test_event_time_in_any_year(spark):
    ms = [1545346143123, 253402300800000, -62135596800001, -1, 0]
    df = spark.createDataFrame([(x,) for x in [*ms, None, 2**63 - 1, -(2**63)]], "ms bigint")
    got = [r[0] for r in df.select(format_event_time(F.col("ms"))).collect()]
    assert got[:6] == [
        "2018-12-20 22:49:03.000123", "10000-01-01 00:00:00.000000", "0001-12-31 23:59:59.000999", "1969-12-31 23:59:59.000999", "1970-01-01 00:00:00.000000", None,
    ]
    assert all(got[6:])


def test_names_survive_a_csv_table(spark, scratch_dir, monkeypatch):
    names = ["a\nb", "\\N", '"q", r', "", " pad ", "back\\"]  # made-up user names
    rows = spark.createDataFrame([(n, 1, 0, 1000) for n in names], COUNTS_SCHEMA)
    monkeypatch.setattr("streamtally.plans.exports.login_window_counts", lambda *_: rows)
    back = counts_configurable_sink_to(spark, "", f"{scratch_dir}/csv_names", "csv")
    assert sorted(r[0] for r in back.collect()) == sorted(names)
