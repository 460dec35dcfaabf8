"""Tables read as streams give the same rows whether they are one file or a folder of files."""

import pytest

from streamtally.streaming import jobs


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, scratch_dir):
    """The small tables, each written anew as a folder of three files."""
    for table in ("login_topic", "login_csv_topic", "count_topic", "account_topic"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/in-folders/{table}.parquet")
    return f"{scratch_dir}/in-folders"


def _same(spark, query, one_file, folder):
    rows = [sorted(map(repr, query(spark, data_dir).collect())) for data_dir in (one_file, folder)]
    assert rows[0] and rows[0] == rows[1]


def test_counts_console_feed(spark, small_dir, folder_dir):
    _same(spark, jobs.counts_console_feed, small_dir, folder_dir)


def test_counts_table(spark, small_dir, folder_dir):
    _same(spark, jobs.counts_table_upsert, small_dir, folder_dir)


def test_counts_search_export(spark, small_dir, folder_dir):
    _same(spark, jobs.counts_search_export, small_dir, folder_dir)


def test_dedup_login_records(spark, small_dir, folder_dir):
    _same(spark, jobs.dedup_login_records, small_dir, folder_dir)


def test_login_services_chain(spark, small_dir, folder_dir):
    _same(spark, jobs.login_services_chain, small_dir, folder_dir)


def test_login_window_counts(spark, small_dir, folder_dir):
    _same(spark, jobs.login_window_counts, small_dir, folder_dir)
