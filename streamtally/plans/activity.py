"""User-activity analytics over valid logins (and logouts).

All times are record timestamps; days and hours are UTC and epoch-aligned; user
names are compared exactly (case, spaces and Unicode form matter).

Each report ``name(spark, data_dir)`` decodes the login topic and calls
``name_of(valid)``, which takes any DataFrame of decoded valid logins (columns
``partition, offset, timestamp, userName`` plus ``ip`` or ``date`` where used), for
instance the landed day-partitioned login table, so a deployment can decode once
and run every report over the typed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.names import normal_form
from streamtally.functions.net import is_ipv4
from streamtally.functions.time import HOUR_MS, MINUTE_MS, bucket_start, bucket_timestamp, epoch_ms, utc_day
from streamtally.operators.graph import components
from streamtally.operators.ranking import top_k
from streamtally.operators.scans import running_max_before
from streamtally.operators.records import valid_logins, valid_logouts
from streamtally.plans.counting import logins
from streamtally.schemas import LOGOUT_TABLE
from streamtally.sources.topics import read_topic_table

TOP_USERS = 10
SPRAY_MIN_USERS = 3
HEAVY_HITTER_SHARE = 0.01
PROBE_USER = "svc_probe"
# Minutes checked for probe gaps: the login span, UTC, inclusive.
PROBE_FIRST_MINUTE = dt.datetime(2025, 6, 2, 0, 0, tzinfo=dt.timezone.utc)
PROBE_LAST_MINUTE = dt.datetime(2025, 6, 8, 23, 59, tzinfo=dt.timezone.utc)
# Addresses shared by more users than this on one day are not links between users.
CLUSTER_MAX_IP_USERS = 50
UNKNOWN_IP = "n/a"
SEQUENCE_FEED_PREFIX = "gen_user"


def _valid(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return valid_logins(logins(spark, data_dir), ["partition", "offset", "timestamp", "userName", *(extra or [])])


def top_users_daily_of(valid: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` users with the most valid logins per UTC day (ties by name)."""
    per_day = valid.groupBy(utc_day(F.col("timestamp")).alias("day"), "userName").agg(
        F.count(F.lit(1)).alias("logins")
    )
    ranked = top_k(per_day, ["day"], [F.col("logins").desc(), F.col("userName").asc()], k, "userName")
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "userName", "logins")


def top_users_daily(spark: SparkSession, data_dir: str, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` users with the most valid logins per UTC day (ties by name), decoding the login topic first."""
    return top_users_daily_of(_valid(spark, data_dir), k=k)


def user_distinct_ips_daily_of(valid: DataFrame) -> DataFrame:
    """Logins and distinct IP texts per user and UTC day."""
    return valid.groupBy("userName", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("ip").alias("distinct_ips")
    )


def user_distinct_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins and distinct IP texts per user and UTC day, decoding the login topic first."""
    return user_distinct_ips_daily_of(_valid(spark, data_dir, ["ip"]))


def hourly_active_users_of(valid: DataFrame) -> DataFrame:
    """Exact distinct users and logins per UTC hour."""
    return valid.groupBy(bucket_timestamp(F.col("timestamp"), HOUR_MS).alias("hourStart")).agg(
        F.count_distinct("userName").alias("users"), F.count(F.lit(1)).alias("logins")
    )


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and logins per UTC hour, decoding the login topic first."""
    return hourly_active_users_of(_valid(spark, data_dir))


def approx_distinct_users_hourly_of(valid: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per hour (mergeable, fixed memory)."""
    return valid.groupBy(bucket_timestamp(F.col("timestamp"), HOUR_MS).alias("hourStart")).agg(
        F.approx_count_distinct("userName", rsd).alias("users_approx"), F.count(F.lit(1)).alias("logins")
    )


def approx_distinct_users_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per hour (mergeable, fixed memory), decoding the login topic first."""
    return approx_distinct_users_hourly_of(_valid(spark, data_dir), rsd=rsd)


def approx_top_users_daily_of(valid: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Users holding at least ``share`` of a day's valid logins, with their counts.

    Per-user daily counts pre-aggregate map-side, so the hot users cost one partial
    count per task; day totals are a tiny aggregate joined back.  The reported count
    is exact, which is within any over-estimate bound and never below the truth.
    """
    v = valid.withColumn("day", utc_day(F.col("timestamp")))
    per_user = v.groupBy("day", "userName").agg(F.count(F.lit(1)).alias("logins_est"))
    totals = per_user.groupBy("day").agg(F.sum("logins_est").alias("n"))
    return (
        per_user.join(totals, "day")
        .where(F.col("logins_est") >= F.lit(share) * F.col("n"))
        .select("day", "userName", "logins_est")
    )


def approx_top_users_daily(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Users holding at least ``share`` of a day's valid logins, with their counts, decoding the login topic first."""
    return approx_top_users_daily_of(_valid(spark, data_dir), share=share)


def approx_daily_count_quantiles_of(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of per-user daily login counts, exact users and maximum."""
    per_user = valid.groupBy(utc_day(F.col("timestamp")).alias("day"), "userName").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        per_user.groupBy("day")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("q"), F.max("n").alias("max_logins"))
        .select(
            "day",
            "users",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
            "max_logins",
        )
    )


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of per-user daily login counts, exact users and maximum, decoding the login topic first."""
    return approx_daily_count_quantiles_of(_valid(spark, data_dir), accuracy=accuracy)


def password_spray_ips_of(valid: DataFrame, min_users: int = SPRAY_MIN_USERS) -> DataFrame:
    """IPs logging in as at least ``min_users`` distinct users within one minute."""
    v = valid.where(F.col("ip").isNotNull() & (F.col("ip") != UNKNOWN_IP))
    return (
        v.groupBy("ip", bucket_timestamp(F.col("timestamp"), MINUTE_MS).alias("minuteStart"))
        .agg(F.count_distinct("userName").alias("users"), F.count(F.lit(1)).alias("logins"))
        .where(F.col("users") >= min_users)
    )


def password_spray_ips(spark: SparkSession, data_dir: str, min_users: int = SPRAY_MIN_USERS) -> DataFrame:
    """IPs logging in as at least ``min_users`` distinct users within one minute, decoding the login topic first."""
    return password_spray_ips_of(_valid(spark, data_dir, ["ip"]), min_users=min_users)


def user_login_profile_of(valid: DataFrame) -> DataFrame:
    """First and last login, logins, active days and distinct IPs per user."""
    # one row for each user, day and address before the two distinct counts, which copy their rows
    daily = valid.groupBy("userName", utc_day(F.col("timestamp")).alias("day"), "ip").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n")
    )
    return daily.groupBy("userName").agg(
        F.min("first").alias("first_login"),
        F.max("last").alias("last_login"),
        F.sum("n").alias("logins"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("ip").alias("distinct_ips"),
    )


def user_login_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last login, logins, active days and distinct IPs per user, decoding the login topic first."""
    return user_login_profile_of(_valid(spark, data_dir, ["ip"]))


def user_ip_first_seen_of(valid: DataFrame) -> DataFrame:
    """First login of each user from each IP (ties by partition, offset)."""
    v = valid.where(F.col("ip").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return v.groupBy("userName", "ip").agg(first.alias("f"), F.count(F.lit(1)).alias("logins")).select(
        "userName",
        "ip",
        F.col("f.timestamp").alias("first_seen"),
        F.col("f.partition").alias("first_partition"),
        F.col("f.offset").alias("first_offset"),
        "logins",
    )


def user_ip_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First login of each user from each IP (ties by partition, offset), decoding the login topic first."""
    return user_ip_first_seen_of(_valid(spark, data_dir, ["ip"]))


def clock_skew_hourly_of(valid: DataFrame) -> DataFrame:
    """How far the payload clock lags record time per hour (sequence feed excluded)."""
    v = valid.where(
        F.col("date").isNotNull() & ~F.col("userName").startswith(SEQUENCE_FEED_PREFIX)
    )
    skew = epoch_ms(F.col("timestamp")) - F.col("date")
    return (
        v.withColumn("skew", skew)
        .groupBy(bucket_timestamp(F.col("timestamp"), HOUR_MS).alias("hourStart"))
        .agg(
            F.count(F.lit(1)).alias("logins"),
            F.min("skew").alias("min_skew"),
            F.max("skew").alias("max_skew"),
            F.avg("skew").cast("double").alias("avg_skew"),
            F.count_if(F.col("skew") < 0).alias("negative"),
        )
    )


def clock_skew_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the payload clock lags record time per hour (sequence feed excluded), decoding the login topic first."""
    return clock_skew_hourly_of(_valid(spark, data_dir, ["date"]))


def invalid_ip_logins_of(valid: DataFrame) -> DataFrame:
    """Valid logins per user and IP text where the IP is not a well-formed IPv4 address."""
    v = valid.where(~F.coalesce(is_ipv4(F.col("ip")), F.lit(False)))
    return v.groupBy("userName", "ip").agg(F.count(F.lit(1)).alias("logins"))


def invalid_ip_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logins per user and IP text where the IP is not a well-formed IPv4 address, decoding the login topic first."""
    return invalid_ip_logins_of(_valid(spark, data_dir, ["ip"]))


def probe_gap_minutes_of(
    valid: DataFrame,
    first_minute: dt.datetime = PROBE_FIRST_MINUTE,
    last_minute: dt.datetime = PROBE_LAST_MINUTE,
    probe_user: str = PROBE_USER,
) -> DataFrame:
    """Minutes of the checked span without a probe login, with the length of their gap.

    The gap holding an empty minute runs from just after the previous probe minute to
    just before the next one (or the span's ends).  Both neighbours come from ordered
    scans over the minute grid in day blocks, so no step sees the whole grid at once.
    """
    lo = int(first_minute.timestamp() * 1000) // MINUTE_MS
    hi = int(last_minute.timestamp() * 1000) // MINUTE_MS
    probes = (
        valid
        .where(F.col("userName") == probe_user)
        .select((F.floor(epoch_ms(F.col("timestamp")) / MINUTE_MS)).alias("m"))
        .where(F.col("m").between(lo, hi))
        .distinct()
        .withColumn("probe", F.lit(True))
    )
    grid = valid.sparkSession.range(lo, hi + 1).select(F.col("id").alias("m"), F.lit(0).alias("g"))
    marked = grid.join(probes, "m", "left").select(
        "g", "m", "probe", F.when(F.col("probe"), F.col("m")).alias("pm"), F.when(F.col("probe"), -F.col("m")).alias("neg_pm"),
        (-F.col("m")).alias("neg_m"),
    )
    day = 1440
    with_prev = running_max_before(marked, ["g"], "m", "pm", "prev_probe", block_size=day)
    with_both = running_max_before(with_prev, ["g"], "neg_m", "neg_pm", "neg_next_probe", block_size=day)
    empty = with_both.where(F.col("probe").isNull())
    prev_probe = F.coalesce(F.col("prev_probe"), F.lit(lo - 1))
    next_probe = F.coalesce(-F.col("neg_next_probe"), F.lit(hi + 1))
    return empty.select(
        F.timestamp_millis(F.col("m") * MINUTE_MS).alias("minuteStart"),
        (next_probe - prev_probe - 1).cast("bigint").alias("gap_minutes"),
    )


def probe_gap_minutes(
    spark: SparkSession,
    data_dir: str,
    first_minute: dt.datetime = PROBE_FIRST_MINUTE,
    last_minute: dt.datetime = PROBE_LAST_MINUTE,
    probe_user: str = PROBE_USER,
) -> DataFrame:
    """Minutes of the checked span without a probe login, with the length of their gap, decoding the login topic first."""
    return probe_gap_minutes_of(
        _valid(spark, data_dir), first_minute=first_minute, last_minute=last_minute, probe_user=probe_user
    )


def user_name_near_collisions_of(valid: DataFrame) -> DataFrame:
    """Distinct user names that collide after trimming, NFC and case folding."""
    per_name = valid.groupBy("userName").agg(F.count(F.lit(1)).alias("logins"))
    with_form = per_name.withColumn("normal_form", normal_form(F.col("userName")))
    return (
        with_form.groupBy("normal_form")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.array_sort(F.collect_list("userName")).alias("variants"),
            F.sum("logins").alias("logins"),
        )
        .where(F.col("names") >= 2)
        .select("normal_form", "variants", "logins")
    )


def user_name_near_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user names that collide after trimming, NFC and case folding, decoding the login topic first."""
    return user_name_near_collisions_of(_valid(spark, data_dir))


def logout_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logouts and distinct users per UTC day and reason."""
    lo = valid_logouts(
        read_topic_table(spark, data_dir, LOGOUT_TABLE), ["partition", "offset", "timestamp", "userName", "reason"]
    )
    return lo.groupBy(utc_day(F.col("timestamp")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("logouts"), F.count_distinct("userName").alias("users")
    )


def multi_topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login and logout topics read as one input: events per topic, user and hour."""
    cols = ["topic", "partition", "offset", "timestamp", "userName"]
    lg = valid_logins(logins(spark, data_dir), cols)
    lo = valid_logouts(read_topic_table(spark, data_dir, LOGOUT_TABLE), cols)
    both = lg.unionByName(lo)
    return both.groupBy(
        "topic", "userName", bucket_start(epoch_ms(F.col("timestamp")), HOUR_MS).alias("hourStart")
    ).agg(F.count(F.lit(1)).alias("events"))


def shared_ip_user_clusters_of(valid: DataFrame, max_ip_users: int = CLUSTER_MAX_IP_USERS) -> DataFrame:
    """Users linked by logging in from the same IP on the same day, as components.

    An (ip, day) with 2..``max_ip_users`` distinct users links them; the component
    id is its least user name.
    """
    v = valid.where(F.col("ip").isNotNull() & (F.col("ip") != UNKNOWN_IP))
    member = v.select("userName", F.struct(F.col("ip"), utc_day(F.col("timestamp")).alias("day")).alias("g")).distinct()
    sizes = member.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    linking = sizes.where((F.col("n") >= 2) & (F.col("n") <= max_ip_users)).select("g")
    edges = member.join(linking, "g", "left_semi")
    labels = components(edges, node="userName", group="g")
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(size, "label").select("userName", F.col("label").alias("cluster_id"), "cluster_size")


def shared_ip_user_clusters(
    spark: SparkSession, data_dir: str, max_ip_users: int = CLUSTER_MAX_IP_USERS
) -> DataFrame:
    """Users linked by logging in from the same IP on the same day, as components, decoding the login topic first."""
    return shared_ip_user_clusters_of(_valid(spark, data_dir, ["ip"]), max_ip_users=max_ip_users)


def _active_days(valid: DataFrame) -> DataFrame:
    """``userName, day, first_day``: the days on which each user logged in, and the first of them."""
    days = valid.select("userName", utc_day(F.col("timestamp")).alias("day")).distinct()
    return days.withColumn("first_day", F.min("day").over(Window.partitionBy("userName")))


def new_users_daily_of(valid: DataFrame) -> DataFrame:
    """Per UTC day: active users, users whose first valid login ever falls that day, and returning users.

    Logins are reduced to one row for each user and day first, so a user has at most
    as many rows as there are days.
    """
    return _active_days(valid).groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_users"),
    )


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: active users, users whose first valid login ever falls that day, and returning users, decoding the login topic first."""
    return new_users_daily_of(_valid(spark, data_dir))


def login_retention_of(valid: DataFrame) -> DataFrame:
    """Per day of first login: how many of those users log in again each number of days later."""
    number = F.date_diff("day", "first_day")
    users = _active_days(valid).groupBy(F.col("first_day").alias("cohort"), number.alias("day_number")).agg(F.count(F.lit(1)).alias("users"))
    # everyone in a cohort is there on day 0, which has the most users
    sized = users.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort")))
    return sized.withColumn("share", F.col("users") / F.col("cohort_users"))


def login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first login: how many of those users log in again each number of days later, decoding the login topic first."""
    return login_retention_of(_valid(spark, data_dir))
