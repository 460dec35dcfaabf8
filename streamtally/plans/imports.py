"""Full account lists of an outside system, imported as the changes since the last list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.json_codec import encode_json
from streamtally.plans.accounts import account_daily_snapshot
from streamtally.schemas import ACCOUNT_TOPIC
from streamtally.session import fresh_dir
from streamtally.streaming.sinks import topic_records, write_table_batch, write_topic_batch
from streamtally.streaming.tables import KeyedTable

FIELDS = ["plan", "status", "country"]


def last_list(spark: SparkSession, folder: str) -> KeyedTable:
    """The list imported last into ``folder``."""
    return KeyedTable(spark, f"{folder}/last", ["key"], "key string, plan string, status string, country string")


def list_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """``key, change, plan, status, country``: what turns the list ``before`` into ``now``; unchanged keys give no row."""
    old, new = before.withColumn("listed", F.lit(True)).alias("old"), now.withColumn("listed", F.lit(True)).alias("new")
    both = old.join(new, F.col("old.key") == F.col("new.key"), "full_outer")
    equal = F.lit(True)
    for field in FIELDS:
        equal = equal & F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))
    change = F.when(F.col("old.listed").isNull(), "insert").when(F.col("new.listed").isNull(), "delete").when(~equal, "update")
    return both.select(F.coalesce("new.key", "old.key").alias("key"), change.alias("change"), *[F.col(f"new.{f}") for f in FIELDS]).where("change is not null")


def import_list(accounts: DataFrame, folder: str, topic: str = ACCOUNT_TOPIC) -> int:
    """Publishes how ``accounts`` (``key, plan, status, country``) differs from the list imported before.

    Each change is a JSON record under the account's key in ``folder``/topic, a deleted account
    a null value. Returns the version of the import; a list that brings no change publishes
    nothing and has the version of the one before. An import that failed can be repeated.
    """
    last = last_list(accounts.sparkSession, folder)
    version = last.version()
    changes = list_changes(last.read(), accounts).persist()
    if not changes.isEmpty():
        version += 1
        value = F.when(F.col("change") != "delete", encode_json({"userName": F.col("key"), **{f: F.col(f) for f in FIELDS}}))
        write_topic_batch(topic_records(changes, F.col("key"), value, topic, version), f"{folder}/topic", version)
        write_table_batch(changes, f"{folder}/changes", version)
        last.commit(version, changes.where("change != 'delete'"), changes.where("change = 'delete'"))
    changes.unpersist()
    return version


def account_snapshot_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports the account list of each day, one after the other; returns what was published for each."""
    run = fresh_dir(spark, "account_snapshot_import")
    account_daily_snapshot(spark, data_dir).write.partitionBy("day").parquet(f"{run}/lists")
    lists = spark.read.schema("key string, plan string, status string, country string, day date").parquet(f"{run}/lists")
    days: dict[int, object] = {}
    for row in lists.select("day").distinct().orderBy("day").collect():
        days.setdefault(import_list(lists.where(F.col("day") == row.day).drop("day"), run), row.day)
    if not days:
        return spark.createDataFrame([], "day date, key string, change string, plan string, status string, country string")
    imported = spark.createDataFrame([(version, day) for version, day in days.items()], "batch int, day date")
    return spark.read.parquet(f"{run}/changes").join(imported, "batch").select("day", "key", "change", *FIELDS)
