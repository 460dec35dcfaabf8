"""Decoding landed topics into typed records.

Decoding is narrow: each record is decoded where it is read.  The ``valid_*`` helpers end with the de-duplication of landed copies on
the record position, after decoding, so only the projected typed columns cross the
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.json_codec import REASON_FIELD, STATUS_ERROR, STATUS_FIELD, STATUS_NULL, STATUS_OK, decode_frame
from streamtally.schemas import ACCOUNT_MODEL, COUNT_MODEL, LOGIN_MODEL, LOGOUT_MODEL
from streamtally.sources.topics import distinct_records


def key_text(key: Column | None = None) -> Column:
    """The record key as UTF-8 text (null when the producer sent none)."""
    return (key if key is not None else F.col("key")).cast("string")


def decode_records(
    df: DataFrame,
    model: dict[str, str],
    keep: list[str] | None = None,
    status_name: str = "status",
    reason_name: str = "reason",
    fields: list[str] | None = None,
    with_key: bool = True,
    ignore_unknown: bool = False,
) -> DataFrame:
    """Envelope rows -> ``keep`` columns, key text, status, reason and the model's fields.

    ``status_name`` and ``reason_name`` rename the decode status and error reason for
    models that have fields of those names.  ``fields`` limits the model fields
    returned and ``with_key=False`` leaves out the key text, so a job carries only
    the columns it uses past the decode.  ``ignore_unknown`` passes over names outside the model.
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "timestamp"]
    extra = [key_text().alias("__key")] if with_key else []
    framed = df.select(*[F.col(c) for c in keep], *extra, F.col("value"))
    decoded = decode_frame(framed, "value", model, [*keep, *(["__key"] if with_key else [])], fields, ignore_unknown)
    return decoded.select(
        *keep,
        *([F.col("__key").alias("key")] if with_key else []),
        F.col(STATUS_FIELD).alias(status_name),
        F.col(REASON_FIELD).alias(reason_name),
        *(model if fields is None else fields),
    )


def decode_logins(df: DataFrame, keep: list[str] | None = None, **kw) -> DataFrame:
    return decode_records(df, LOGIN_MODEL, keep, **kw)


def decode_logouts(df: DataFrame, keep: list[str] | None = None, **kw) -> DataFrame:
    """Logout records; the decode error reason is ``decode_reason`` (``reason`` is a field)."""
    return decode_records(df, LOGOUT_MODEL, keep, reason_name="decode_reason", **kw)


def decode_counts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return decode_records(df, COUNT_MODEL, keep)


def decode_accounts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Account records; the decode status is ``status_code`` (``ok``/``tombstone``/``error``)."""
    d = decode_records(df, ACCOUNT_MODEL, keep, status_name="status_code", reason_name="decode_reason")
    return d.withColumn(
        "status_code", F.when(F.col("status_code") == STATUS_NULL, F.lit("tombstone")).otherwise(F.col("status_code"))
    )


def strict_status() -> Column:
    """The decode ``status`` column, failing the job at the first undecodable record.

    The check replaces the status itself, so every filter on status evaluates it and
    the optimizer cannot prune it away.
    """
    failure = F.raise_error(
        F.format_string("undecodable record at partition %s offset %s (%s)", "partition", "offset", "reason")
    )
    return F.when(F.col("status") == STATUS_ERROR, failure).otherwise(F.col("status"))


def valid_logins(df: DataFrame, columns: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Distinct login records that decode to a login with a non-null ``userName``.

    ``columns`` are the output columns (envelope or login fields); the record
    position (partition, offset) is always kept so copies collapse exactly.
    Null records and null user names are dropped silently; undecodable records are
    the quarantine's business (``login_quarantine``).  With ``distinct=False`` landed
    copies are kept, for callers that count distinct positions themselves.
    """
    columns = columns or ["partition", "offset", "timestamp", "userName"]
    need = list(dict.fromkeys(["partition", "offset", *columns]))
    envelope = [c for c in need if c in ("topic", "partition", "offset", "timestamp", "timestampType")]
    fields = list(dict.fromkeys(["userName", *[c for c in need if c in LOGIN_MODEL]]))
    logins = decode_logins(df, keep=envelope, fields=fields, with_key="key" in need)
    valid = logins.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull()).select(*need)
    if not distinct:
        return valid.select(*columns)
    return distinct_records(valid, ["partition", "offset"]).select(*columns)


def valid_logouts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct logout records that decode with a non-null ``userName``."""
    columns = columns or ["partition", "offset", "timestamp", "userName"]
    need = list(dict.fromkeys(["partition", "offset", *columns]))
    envelope = [c for c in need if c in ("topic", "partition", "offset", "timestamp", "timestampType")]
    fields = list(dict.fromkeys(["userName", *[c for c in need if c in LOGOUT_MODEL]]))
    logouts = decode_logouts(df, keep=envelope, fields=fields, with_key="key" in need)
    valid = logouts.where((F.col("status") == STATUS_OK) & F.col("userName").isNotNull())
    return distinct_records(valid.select(*need), ["partition", "offset"]).select(*columns)
