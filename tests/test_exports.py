"""Table exports: day-partitioned tables that reruns replace, configurable sinks, strict checks."""

import pytest
from pyspark.sql import functions as F

from streamtally.plans import counting, exports


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_rerun_replaces(spark, odd_dir, scratch_dir):
    path = f"{scratch_dir}/exports/backfill"
    first = exports.login_counts_backfill_to(spark, odd_dir, path)
    n = first.count()
    again = exports.login_counts_backfill_to(spark, odd_dir, path)
    assert again.count() == n
    expected = counting.login_window_counts(spark, odd_dir).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("windowStart") / 86_400_000).cast("int"))
    )
    assert _same(again, expected)


def test_login_table_export_has_no_passwords(spark, odd_dir, scratch_dir):
    path = f"{scratch_dir}/exports/logins"
    first = exports.login_table_export_to(spark, odd_dir, path).count()
    out = exports.login_table_export_to(spark, odd_dir, path)
    assert out.count() == first
    assert out.count() == out.select("partition", "offset").distinct().count()
    assert "userPassword" not in spark.read.parquet(path).columns
    assert out.where(F.col("day") != F.to_date(F.col("event_time"))).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv", "orc"])
def test_configurable_sink_round_trip(spark, odd_dir, scratch_dir, fmt):
    path = f"{scratch_dir}/exports/sink_{fmt}"
    exports.counts_configurable_sink_to(spark, odd_dir, path, fmt)
    back = exports.counts_configurable_sink_to(spark, odd_dir, path, fmt)
    assert _same(back, counting.login_window_counts(spark, odd_dir))


def test_strict_check_fails_and_clean_side(spark, odd_dir):
    clean = counting.checked_logins(spark, odd_dir)
    assert clean.where("status = 'error'").count() == 0
    assert clean.count() + counting.quarantined_logins(spark, odd_dir).count() == counting.decoded_logins(spark, odd_dir).count()
    with pytest.raises(Exception):
        counting.checked_logins(spark, odd_dir, strict=True).count()
