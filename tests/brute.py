"""Plain-Python versions of the decoding and counting rules, for comparison.

They read whole tables into memory with pyarrow, so they only suit the small test
tables; they exist to check the Spark jobs against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1
LOGIN_FIELDS = {"userName": "string", "userPassword": "string", "ip": "string", "date": "long", "dateAsString": "string"}
LOGOUT_FIELDS = {"userName": "string", "ip": "string", "date": "long", "reason": "string"}


class _Obj(list):
    """A decoded JSON object as its (name, value) pairs in order."""


def _reject(name):
    raise ValueError(name)


class _Fraction(Decimal):
    """A number with a fraction or an exponent, which keeps its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


_DECODER = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_reject, parse_float=_Fraction)
_NULL = re.compile(r"null(?![\w$])")


def _string(v):
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, str):
        return True, v
    if isinstance(v, _Fraction):
        return True, v.text
    if isinstance(v, int):
        return True, str(v)
    return False, None


def _long(v):
    if v is None:
        return True, None
    if isinstance(v, bool) or isinstance(v, (list, _Obj)):
        return False, None
    if isinstance(v, str):
        if re.fullmatch(r"-?[0-9]+", v) and BIGINT_MIN <= int(v) <= BIGINT_MAX:
            return True, int(v)
        return False, None
    if isinstance(v, int):
        return (True, v) if BIGINT_MIN <= v <= BIGINT_MAX else (False, None)
    if isinstance(v, _Fraction):
        t = int(v)
        return (True, t) if BIGINT_MIN <= t <= BIGINT_MAX else (False, None)
    return False, None


def _integer(v):
    if v is None:
        return True, None
    if isinstance(v, int) and not isinstance(v, bool) and BIGINT_MIN <= v <= BIGINT_MAX:
        return True, v
    return False, None


_RULES = {"string": _string, "long": _long, "integer": _integer}


def decode(raw: bytes | None, model: dict[str, str], ignore_unknown: bool = False):
    """(status, reason, fields) of one record value by the decoding rules."""
    if raw is None:
        return "null", None, {}
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "error", "not_json", {}
    s = text.lstrip(" \t\r\n")
    if _NULL.match(s):
        return "null", None, {}
    if not s.startswith("{"):
        return "error", "not_json", {}
    try:
        obj, _ = _DECODER.raw_decode(s)
    except (ValueError, RecursionError):
        return "error", "not_json", {}
    if not ignore_unknown and any(k not in model for k, _ in obj):
        return "error", "unknown_field", {}
    values = dict(obj)
    out = {}
    for name, kind in model.items():
        ok, val = _RULES[kind](values.get(name))
        if not ok:
            return "error", "bad_type", {}
        out[name] = val
    return "ok", None, out


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct_positions(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(r)
    return out


def epoch_ms(ts) -> int:
    """Epoch milliseconds of a datetime (naive values are UTC), floored."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def valid_logins(path: str) -> list[dict]:
    """Distinct login records that decode with a non-null userName."""
    out = []
    for r in distinct_positions(read_rows(path)):
        status, _, f = decode(r["value"], LOGIN_FIELDS)
        if status == "ok" and f["userName"] is not None:
            out.append({**r, **f, "ms": epoch_ms(r["timestamp"])})
    return out


def window_counts(logins: list[dict], size_ms: int) -> dict[tuple[str, int], int]:
    counts: dict[tuple[str, int], int] = defaultdict(int)
    for r in logins:
        counts[(r["userName"], r["ms"] - r["ms"] % size_ms)] += 1
    return dict(counts)


ACCOUNT_FIELDS = {
    "userName": "string", "displayName": "string", "email": "string", "plan": "string",
    "status": "string", "country": "string", "updatedAt": "long",
}


def decoded(path: str, model: dict[str, str]) -> list[dict]:
    """Distinct records with key text, status and decoded fields (prefixed ``f_``)."""
    out = []
    for r in distinct_positions(read_rows(path)):
        status, reason, f = decode(r["value"], model)
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        out.append({**r, "key_text": key, "status": status, "reason": reason, "ms": epoch_ms(r["timestamp"]),
                    **{f"f_{k}": v for k, v in f.items()}})
    return out


def valid_logouts(path: str) -> list[dict]:
    return [r for r in decoded(path, LOGOUT_FIELDS) if r["status"] == "ok" and r["f_userName"] is not None]


COUNT_FIELDS = {"userName": "string", "count": "integer", "windowStart": "integer", "windowEnd": "integer"}
