"""Signals of taken-over accounts: what was known just before each login, and how unusual it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.time import MINUTE_MS
from streamtally.operators.records import valid_logins
from streamtally.operators.scans import BUSY_ROWS, busy_blocks, next_in_order, sums_before
from streamtally.plans.counting import logins
from streamtally.session import fresh_dir

HOUR_MS = 3_600_000
#: Logins before this time teach the model what is usual; later ones are scored.
LEARNED_UNTIL = "2025-06-07T00:00:00Z"
#: Logins that a user's own past must outweigh before it counts more than the address's general use.
PRIOR_LOGINS = 1.0

_ORDER = ["ms", "arrives", "partition", "offset"]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, "risk", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_expiry(rows: DataFrame, age_ms: int) -> DataFrame:
    """Each row twice: as it arrives (``arrives`` 1, ``step`` 1) and, without its position, as it gets older than ``age_ms`` (0, -1)."""
    moments = F.array(
        F.struct(F.col("ms"), F.lit(1).alias("arrives"), F.lit(1).alias("step")),
        F.struct((F.col("ms") + age_ms + 1).alias("ms"), F.lit(0).alias("arrives"), F.lit(-1).alias("step")),
    )
    events = rows.select(*[c for c in rows.columns if c != "ms"], F.inline(moments))
    return events.withColumns({c: F.when(F.col("arrives") == 1, F.col(c)) for c in ("partition", "offset")})


def risk_features(valid: DataFrame, age_ms: int = HOUR_MS, block_ms: int = MINUTE_MS, most: int = BUSY_ROWS) -> DataFrame:
    """For each login of ``partition, offset, timestamp, userName, ip`` what earlier logins tell of it.

    Counts over the last hour are running sums in which every login adds one when it arrives and
    takes it back when it is too old. For the users of an address only a user's first current login
    adds and only the last one takes back, so each counts once. Logins are dealt by user once and by
    address once, and carry what was found along. Users and addresses with more than ``most`` rows
    are summed in time blocks with a carry, so none of them is ever ordered in one task.
    """
    time_block, block = F.floor(F.col("ms") / F.lit(block_ms)), F.col("block")
    known = F.when(F.col("ip") != "n/a", F.col("ip")).alias("address")
    rows = _written(valid.select("partition", "offset", "userName", known, F.unix_millis("timestamp").alias("ms")), "logins")
    events = busy_blocks(_with_expiry(rows, age_ms), ["userName"], time_block, "block", most)

    # all of a user's sums find the events where they are
    found = sums_before(events.repartition("userName", "block"), ["userName"], _ORDER, {"prior_logins": "arrives", "user_hour": "step"}, block, events)
    found = next_in_order(found, ["userName", "arrives"], ["ms", "partition", "offset"], "ms", "last_ms", block, events, backwards=True)
    found = sums_before(found, ["address", "userName"], _ORDER, {"pair_logins": "arrives", "current": "step"}, block, events)
    edge = F.when((F.col("arrives") == 1) & (F.col("current") == 0), 1).when((F.col("arrives") == 0) & (F.col("current") == 1), -1).otherwise(0)
    needed = (F.col("arrives") == 1) | (F.col("address").isNotNull() & (F.col("edge") != 0))
    arrived = {c: F.when(F.col("arrives") == 1, F.col(c)) for c in ("userName", "prior_logins", "user_hour", "last_ms", "pair_logins", "current")}
    found = _written(found.withColumn("edge", edge).where(needed).withColumns(arrived).drop("block", "step"), "by-user")

    placed = busy_blocks(found.where("address is not null"), ["address"], time_block, "block", most)
    by_address = sums_before(placed, ["address"], _ORDER, {"users": "edge"}, block).where("arrives = 1").drop("block")
    nowhere = found.where("address is null").withColumn("users", F.lit(None).cast("bigint"))
    return by_address.unionByName(nowhere).select(
        "partition", "offset", "userName", F.timestamp_millis("ms").alias("login_time"), "prior_logins",
        (F.col("ms") - F.col("last_ms")).alias("since_last_ms"), "user_hour",
        F.when(F.col("address").isNotNull(), F.col("pair_logins") == 0).alias("new_ip"),
        (F.col("users") - (F.col("current") > 0).cast("int")).alias("ip_users_hour"),
    )


def login_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk features of every valid login, as input for fraud models."""
    return risk_features(valid_logins(logins(spark, data_dir), ["partition", "offset", "timestamp", "userName", "ip"]))


def following_names(names: DataFrame) -> DataFrame:
    """``userName, other``: the least learned name after each of ``userName, learned``, or the least of all.

    Names are dealt by range and ordered within each range; the ranges pass on one name each.
    """
    own = F.when(F.col("learned"), F.col("userName")).alias("own")
    placed = _written(names.repartitionByRange("userName").select("userName", own, F.spark_partition_id().alias("range")), "names")
    above = Window.partitionBy("range").orderBy(F.desc("userName")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("range").agg(F.min("own").alias("first"))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    carry = firsts.select("range", F.min("first").over(later).alias("next"), F.min("first").over(Window.partitionBy()).alias("least"))
    found = placed.withColumn("near", F.min("own").over(above)).join(carry, "range")
    return found.select("userName", F.coalesce("near", "next", "least").alias("other"))


def anomaly_scores(valid: DataFrame, learned_until: str = LEARNED_UNTIL) -> DataFrame:
    """Scores the logins of ``partition, offset, timestamp, userName, ip`` from ``learned_until`` on.

    A user's share of past logins from the address, smoothed by the address's share of all logins,
    is how usual a login is; the score is the rest to 1. ``swapped_score`` is what the login
    would score had the next user in order made it: a model that knows its users scores that higher.
    """
    rows = _written(valid, "scored-logins")
    start = F.lit(learned_until).cast("timestamp")
    past, later = rows.where(F.col("timestamp") < start), rows.where(F.col("timestamp") >= start)
    pairs = _written(past.groupBy("userName", "ip").agg(F.count("*").alias("times")), "user-addresses")
    users = pairs.groupBy("userName").agg(F.sum("times").alias("total"))
    addresses = pairs.where("ip is not null").groupBy("ip").agg(F.sum("times").alias("uses"))
    all_logins = pairs.agg(F.sum("times")).first()[0] or 1
    names = users.select("userName", F.lit(True).alias("learned")).unionAll(later.select("userName", F.lit(False)).distinct())
    others = following_names(names.groupBy("userName").agg(F.max("learned").alias("learned")))

    # each user and address is scored once, however many logins they share
    asked = later.select("userName", "ip").distinct().join(others, "userName").join(addresses, "ip", "left")
    share = F.coalesce(F.col("uses") / F.lit(all_logins), F.lit(0.0))
    scores = asked.select("userName", "ip", "other", share.alias("share"))
    for who, out in (("userName", "score"), ("other", "swapped_score")):
        own = pairs.where("ip is not null").select(F.col("userName").alias("u"), F.col("ip").alias("a"), "times")
        total = users.select(F.col("userName").alias("t"), "total")
        usual = (F.coalesce("times", F.lit(0)) + PRIOR_LOGINS * F.col("share")) / (F.coalesce("total", F.lit(0)) + PRIOR_LOGINS)
        scores = scores.join(own, (F.col(who) == F.col("u")) & (F.col("ip") == F.col("a")), "left").join(total, F.col(who) == F.col("t"), "left")
        scores = scores.withColumn(out, 1 - usual).drop("u", "a", "times", "t", "total")
    scores = scores.select(F.col("userName").alias("u"), F.col("ip").alias("a"), "score", "swapped_score")
    found = later.join(scores, (F.col("userName") == F.col("u")) & F.col("ip").eqNullSafe(F.col("a")))
    return found.select("partition", "offset", "userName", "score", "swapped_score")


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each login of the later days is for its user."""
    return anomaly_scores(valid_logins(logins(spark, data_dir), ["partition", "offset", "timestamp", "userName", "ip"]))
