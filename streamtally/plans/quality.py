"""Data-quality and codec jobs over the landed topics.

Health of the topic partitions, landed copies, decode error rates, records whose
key disagrees with the payload, the schemaless field census, and the codec jobs
(decode and re-encode records, audit lines, the ``dateAsString`` check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.json_codec import STATUS_ERROR, STATUS_NULL, STATUS_OK, encode_json
from streamtally.functions.json_kinds import daily_path_kinds, field_kinds, path_kinds
from streamtally.functions.text import render_login
from streamtally.functions.time import HOUR_MS, bucket_timestamp, format_event_time, utc_day
from streamtally.operators.records import decode_accounts, decode_counts
from streamtally.operators.scans import previous_value
from streamtally.plans.counting import decoded_logins, logins
from streamtally.schemas import ACCOUNT_MODEL, ACCOUNT_TABLE, COUNT_MODEL, COUNT_TABLE, ENVELOPE_COLUMNS, LOGIN_TABLE, LOGOUT_TABLE, TOPIC_TABLES
from streamtally.session import fresh_dir
from streamtally.sources.topics import distinct_records, read_topic_table, union_topics

# Duplicated landed records: one row per position found more than once.
EXACT_DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT {'k': key, 'v': value, 't': "timestamp", 'tt': timestampType}) = 1 AS identical
FROM (SELECT * FROM login_topic UNION ALL SELECT * FROM logout_topic
      UNION ALL SELECT * FROM account_topic UNION ALL SELECT * FROM count_topic
      UNION ALL SELECT * FROM login_csv_topic)
GROUP BY ALL HAVING count(*) > 1
"""

# Health per topic partition over distinct records; out_of_order compares each
# record with the record at the next lower offset.
TOPIC_PARTITION_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         key IS NULL AS nk, value IS NULL AS nv
  FROM (SELECT * FROM login_topic UNION ALL SELECT * FROM logout_topic
        UNION ALL SELECT * FROM account_topic UNION ALL SELECT * FROM count_topic
        UNION ALL SELECT * FROM login_csv_topic)),
s AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM r)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_time, max("timestamp") AS max_time,
       count(*) FILTER (WHERE nk) AS null_keys, count(*) FILTER (WHERE nv) AS null_values,
       count(*) FILTER (WHERE "timestamp" < prev) AS out_of_order
FROM s GROUP BY ALL
"""


def all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_topics(read_topic_table(spark, data_dir, t) for t in TOPIC_TABLES)


def exact_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions landed more than once, with the number of copies and whether they agree.

    Two hash aggregates: rows are first counted per distinct full row (binary
    compared byte by byte, nulls equal), then per position the counts are summed
    and the distinct rows counted.  Copies collapse in the map-side partial step,
    so even a record landed millions of times never gathers its copies in one place.
    """
    df = all_topics(spark, data_dir)
    per_row = df.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("topic", "partition", "offset")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
        .select("topic", "partition", "offset", "copies", (F.col("variants") == 1).alias("identical"))
    )


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, offset and time ranges, null keys/values and out-of-order records per partition."""
    placed = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    df = distinct_records(
        all_topics(spark, data_dir).where(placed).select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.col("key").isNull().alias("null_key"),
            F.col("value").isNull().alias("null_value"),
        )
    )
    scanned = previous_value(df, ["topic", "partition"], "offset", "timestamp", "prev_time")
    return scanned.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("null_value").alias("null_values"),
        F.count_if(F.col("timestamp") < F.col("prev_time")).alias("out_of_order"),
    )


def decode_error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of record time: ok, null and error records, ok records with no user."""
    d = decoded_logins(spark, data_dir)
    hour = bucket_timestamp(F.col("timestamp"), HOUR_MS)
    return (
        d.groupBy(hour.alias("hourStart"))
        .agg(
            F.count_if(F.col("status") == STATUS_OK).alias("ok"),
            F.count_if(F.col("status") == STATUS_NULL).alias("nulls"),
            F.count_if(F.col("status") == STATUS_ERROR).alias("errors"),
            F.count_if((F.col("status") == STATUS_OK) & F.col("userName").isNull()).alias("no_user"),
            F.count(F.lit(1)).alias("total"),
        )
        .select(
            "hourStart", "ok", "nulls", "errors", "no_user", (F.col("errors") / F.col("total")).cast("double").alias("error_share")
        )
    )


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded logins whose record key is missing or differs from the payload user name."""
    d = decoded_logins(spark, data_dir).where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull())
    mismatched = d.where(F.col("key").isNull() | (F.col("key") != F.col("userName")))
    return mismatched.select(
        "partition",
        "offset",
        "key",
        "userName",
        F.when(F.col("key").isNull(), F.lit("missing_key")).otherwise(F.lit("different_key")).alias("kind"),
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level names and JSON kinds across login values read without a schema."""
    values = logins(spark, data_dir)
    raw = values.select("partition", "offset", field_kinds(F.col("value")).alias("kinds"))
    per_record = distinct_records(raw.where(F.col("kinds").isNotNull()), ["partition", "offset"])
    return (
        per_record.select(F.explode("kinds").alias("fk"))
        .groupBy(F.col("fk.field").alias("field"), F.col("fk.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def schema_drift(kinds: DataFrame) -> DataFrame:
    """Fields that appear, vanish or change their type from one day to the topic's next.

    Input: ``topic, day, kinds``, the last as ``path_kinds`` makes it. Each day is compared with the
    latest earlier one that has objects.
    """
    each = kinds.where(F.col("kinds").isNotNull()).select("topic", "day", F.explode_outer("kinds").alias("kind")).select("topic", "day", "kind.*").distinct()
    found = each.groupBy("topic", "day", F.col("field").alias("path")).agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
    in_time = Window.partitionBy("topic").orderBy("day")  # one row a day
    days = found.select("topic", "day").distinct().select("topic", "day", F.lag("day").over(in_time).alias("earlier")).where("earlier is not null")
    fields = found.where("path is not null")
    now = fields.join(days, ["topic", "day"]).select("topic", "day", "path", F.col("kinds").alias("kinds_now"))
    before = fields.withColumnRenamed("day", "earlier").join(days, ["topic", "earlier"]).select("topic", "day", "path", F.col("kinds").alias("kinds_before"))
    both = now.join(before, ["topic", "day", "path"], "full_outer")
    change = F.when(F.col("kinds_before").isNull(), "appeared").when(F.col("kinds_now").isNull(), "vanished").when(F.col("kinds_now") != F.col("kinds_before"), "changed")
    none = F.array().cast("array<string>")
    return both.select("topic", "day", "path", change.alias("change"), *[F.coalesce(c, none).alias(c) for c in ("kinds_before", "kinds_now")]).where("change is not null")


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes from day to day in the fields of all JSON topics, at any depth."""
    records = union_topics(read_topic_table(spark, data_dir, table) for table in (LOGIN_TABLE, LOGOUT_TABLE, ACCOUNT_TABLE, COUNT_TABLE))
    path = fresh_dir(spark, "topic_schema_drift")
    # written, because each day is read as itself and as the day before the next
    daily_path_kinds(records.select("topic", utc_day(F.col("timestamp")).alias("day"), "value")).write.parquet(path)
    return schema_drift(spark.read.parquet(path))


def login_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit line of each decoded login, password masked."""
    d = decoded_logins(spark, data_dir).where(F.col("status") == STATUS_OK)
    return d.select("partition", "offset", render_login(F.col("userName"), F.col("ip"), F.col("date")).alias("line"))


def date_string_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded logins whose ``dateAsString`` is not their ``date`` in the fixed format."""
    d = decoded_logins(spark, data_dir).where(
        (F.col("status") == STATUS_OK) & F.col("date").isNotNull() & F.col("dateAsString").isNotNull()
    )
    expected = format_event_time(F.col("date"))
    return d.select("partition", "offset", "date", "dateAsString", expected.alias("expected")).where(
        ~F.col("dateAsString").eqNullSafe(F.col("expected"))
    )


def encode_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded logins written back as JSON with all five fields, nulls included."""
    d = decoded_logins(spark, data_dir).where(F.col("status") == STATUS_OK)
    value = encode_json({n: F.col(n) for n in ["userName", "userPassword", "ip", "date", "dateAsString"]})
    return d.select("partition", "offset", value.alias("value"))


def decode_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published count records decoded into typed rows with their position."""
    d = decode_counts(read_topic_table(spark, data_dir, COUNT_TABLE), keep=["partition", "offset"])
    return distinct_records(d, ["partition", "offset"]).select("partition", "offset", "key", "status", *COUNT_MODEL)


def decode_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account changelog decoded with its own model (the custom-schema codec)."""
    d = decode_accounts(read_topic_table(spark, data_dir, ACCOUNT_TABLE), keep=["partition", "offset", "timestamp"])
    return distinct_records(
        d.select("partition", "offset", "timestamp", "key", "status_code", *ACCOUNT_MODEL), ["partition", "offset"]
    )
