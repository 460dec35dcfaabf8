"""Epoch-millisecond time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
CYCLE_MS = 146_097 * DAY_MS


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp (floored)."""
    return F.unix_millis(ts)


def bucket_start(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned half-open bucket [start, start + size) holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def bucket_timestamp(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of a timestamp, as a timestamp."""
    return F.timestamp_millis(bucket_start(epoch_ms(ts), size_ms))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / DAY_MS).cast("int"))


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))


def format_event_time(date_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.`` in UTC, then the milliseconds left-padded to six digits.

    This is the login payload's ``dateAsString`` (1545346143123 gives
    ``2018-12-20 22:49:03.000123``).  The calendar repeats every 400 years, so any date is
    formatted within one such cycle and the years are added back; years before 1 are
    given as years of their era.
    """
    within = F.pmod(date_ms, F.lit(CYCLE_MS))
    cycles = F.call_function("div", date_ms, F.lit(CYCLE_MS)) - F.when(date_ms % CYCLE_MS < 0, 1).otherwise(0)
    utc_wall = F.to_utc_timestamp(F.timestamp_millis(within), F.current_timezone())
    year = F.year(utc_wall) + 400 * cycles
    era_year = F.when(year > 0, year).otherwise(1 - year).cast("string")
    return F.concat(
        F.lpad(era_year, F.greatest(F.length(era_year), F.lit(4)), F.lit("0")),
        F.date_format(utc_wall, "-MM-dd HH:mm:ss."),
        F.lpad(F.pmod(date_ms, F.lit(1000)).cast("string"), 6, "0"),
    )
