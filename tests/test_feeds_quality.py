"""The delimited feed and the data-quality jobs against brute force."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

import brute
from streamtally.plans import quality

HEADER = "userName,userPassword,ip,date"


def parse_line(line):
    """RFC 4180 fields of one line, or None when quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            if j == n:
                return fields
            i = j + 1


def classify_line(raw):
    if raw is None:
        return "skip", None, None
    line = re.sub(r"(\r\n|\n|\r)\Z", "", bytes(raw).decode("utf-8", "replace"))
    if line == HEADER:
        return "skip", line, None
    if line == "":
        return "empty", line, None
    f = parse_line(line)
    if f is None or len(f) != 4:
        return "field_count", line, None
    if f[0] == "":
        return "no_user", line, None
    if not re.fullmatch(r"-?[0-9]+", f[3]) or not (brute.BIGINT_MIN <= int(f[3]) <= brute.BIGINT_MAX):
        return "bad_date", line, None
    return None, line, f


@pytest.fixture(scope="module")
def feed(odd_dir):
    return [(r, *classify_line(r["value"])) for r in brute.distinct_positions(brute.read_rows(f"{odd_dir}/login_csv_topic.parquet"))]


def test_csv_parser_edges():
    assert parse_line('a,"b,c","d""e",') == ["a", "b,c", 'd"e', ""]
    assert parse_line('a"b,c') is None and parse_line('"a"b,c') is None and parse_line('"abc') is None


def test_duplicates_and_partition_summary(spark, odd_dir):
    copies, agree = defaultdict(int), defaultdict(set)
    parts = defaultdict(dict)
    for t in ["login_topic", "logout_topic", "account_topic", "count_topic", "login_csv_topic"]:
        for r in brute.read_rows(f"{odd_dir}/{t}.parquet"):
            pos = (r["topic"], r["partition"], r["offset"])
            copies[pos] += 1
            agree[pos].add((r["key"], r["value"], r["timestamp"], r["timestampType"]))
            parts[(r["topic"], r["partition"])][r["offset"]] = r
    got = {(r.topic, r.partition, r.offset): (r.copies, r.identical) for r in quality.exact_duplicate_records(spark, odd_dir).collect()}
    assert got == {p: (n, len(agree[p]) == 1) for p, n in copies.items() if n > 1}
    expected = {}
    for k, recs in parts.items():
        offs = sorted(recs)
        times = [brute.epoch_ms(recs[o]["timestamp"]) for o in offs]
        expected[k] = (
            len(offs), offs[0], offs[-1], min(times), max(times),
            sum(recs[o]["key"] is None for o in offs), sum(recs[o]["value"] is None for o in offs),
            sum(times[i] < times[i - 1] for i in range(1, len(times))),
        )
    got = {(r.topic, r.partition): (r.records, r.min_offset, r.max_offset, brute.epoch_ms(r.min_time), brute.epoch_ms(r.max_time),
                                    r.null_keys, r.null_values, r.out_of_order)
           for r in quality.topic_partition_summary(spark, odd_dir).collect()}
    assert got == expected


def test_login_quality_jobs(spark, odd_dir):
    recs = brute.decoded(f"{odd_dir}/login_topic.parquet", brute.LOGIN_FIELDS)
    hours = defaultdict(lambda: [0, 0, 0, 0])
    mismatch, audit, dates = {}, {}, {}
    for r in recs:
        h = hours[r["ms"] - r["ms"] % 3_600_000]
        h[{"ok": 0, "null": 1, "error": 2}[r["status"]]] += 1
        if r["status"] != "ok":
            continue
        if r["f_userName"] is None:
            h[3] += 1
        else:
            if r["key_text"] is None or r["key_text"] != r["f_userName"]:
                mismatch[(r["partition"], r["offset"])] = (r["key_text"], "missing_key" if r["key_text"] is None else "different_key")
        show = {n: ("null" if r[f"f_{n}"] is None else r[f"f_{n}"]) for n in brute.LOGIN_FIELDS}
        audit[(r["partition"], r["offset"])] = f"LoginData{{userName='{show['userName']}', userPassword='****', ip='{show['ip']}', date={show['date']}}}"
        d, s = r["f_date"], r["f_dateAsString"]
        if d is not None and s is not None:
            when = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=d - d % 1000)
            exp = f"{when:%Y-%m-%d %H:%M:%S}.{d % 1000:06d}"
            if exp != s:
                dates[(r["partition"], r["offset"])] = (s, exp)
    got = {brute.epoch_ms(r.hourStart): (r.ok, r.nulls, r.errors, r.no_user, r.error_share)
           for r in quality.decode_error_rate_hourly(spark, odd_dir).collect()}
    assert got == {k: (*v, v[2] / (v[0] + v[1] + v[2])) for k, v in hours.items()}
    got = {(r.partition, r.offset): (r.key, r.kind) for r in quality.key_payload_mismatch(spark, odd_dir).collect()}
    assert got == mismatch
    lines = {(r.partition, r.offset): r.line for r in quality.login_audit_lines(spark, odd_dir).collect()}
    assert lines == audit
    assert not any("pw_" in line for line in lines.values())
    got = {(r.partition, r.offset): (r.dateAsString, r.expected) for r in quality.date_string_check(spark, odd_dir).collect()}
    assert got == dates


def test_field_census(spark, odd_dir):
    expected = defaultdict(int)
    for r in brute.distinct_positions(brute.read_rows(f"{odd_dir}/login_topic.parquet")):
        if r["value"] is None:
            continue
        try:
            obj = json.loads(bytes(r["value"]).decode("utf-8"), object_pairs_hook=lambda p: ("obj", dict(p)),
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (ValueError, UnicodeDecodeError):
            continue
        if not (isinstance(obj, tuple) and obj[0] == "obj"):
            continue
        for k, v in obj[1].items():
            kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                    else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
            expected[(k, kind)] += 1
    got = {(r.field, r.kind): r.records for r in quality.json_field_census(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_schemaless_values(spark):
    from pyspark.sql import functions as F

    from streamtally.functions.json_codec import parse_schemaless

    df = spark.createDataFrame([(b'{"a": {"b": [1, 2]}, "c": "x"}',), (b"not json",), (None,)], "value binary")
    v = df.select(parse_schemaless(F.col("value")).alias("v"))
    got = v.select(F.try_variant_get("v", "$.a.b[1]", "int").alias("b"), F.try_variant_get("v", "$.c", "string").alias("c")).collect()
    assert [tuple(r) for r in got] == [(2, "x"), (None, None), (None, None)]
