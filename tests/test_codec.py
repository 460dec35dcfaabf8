"""The JSON record codec: edge cases and a record-by-record check against brute force."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from brute import LOGIN_FIELDS, decode, distinct_positions, read_rows
from streamtally.functions.json_codec import _decode_stages, decode_frame, encode_json
from streamtally.functions.time import format_event_time
from streamtally.operators.records import decode_counts, decode_logins
from streamtally.plans import counting
from streamtally.schemas import ENVELOPE, LOGIN_MODEL

# Made-up record values covering the decoding rules, with the expected
# (status, reason, userName, date).
CASES = [
    (None, ("null", None, None, None)),
    (b"null", ("null", None, None, None)),
    (b"  null \n", ("null", None, None, None)),
    (b"", ("error", "not_json", None, None)),
    (b"   ", ("error", "not_json", None, None)),
    (b"{}", ("ok", None, None, None)),
    (b'{"userName":""}', ("ok", None, "", None)),
    (b'{"userName":"a","x":1}', ("error", "unknown_field", None, None)),
    (b'{"username":"a"}', ("error", "unknown_field", None, None)),
    (b'{"userName":7}', ("ok", None, "7", None)),
    (b'{"userName":1.0}', ("ok", None, "1.0", None)),
    (b'{"userName":1.50}', ("ok", None, "1.50", None)),
    (b'{"userName":1e2}', ("ok", None, "1e2", None)),
    (b'{"userName":{"a":1}}', ("error", "bad_type", None, None)),
    (b'{"userName":true}', ("error", "bad_type", None, None)),
    (b'{"userName":"a","date":"12"}', ("ok", None, "a", 12)),
    (b'{"userName":"a","date":1.9}', ("ok", None, "a", 1)),
    (b'{"userName":"a","date":-1.9}', ("ok", None, "a", -1)),
    (b'{"userName":"a","date":1.9999999999999999999}', ("ok", None, "a", 1)),
    (b'{"userName":"a","date":-0.5}', ("ok", None, "a", 0)),
    (b'{"userName":"a","date":1e2}', ("ok", None, "a", 100)),
    (b'{"userName":"a","date":"x"}', ("error", "bad_type", None, None)),
    (b'{"userName":"a","date":"1.5"}', ("error", "bad_type", None, None)),
    (b'{"userName":"a","date":12345678901234567890}', ("error", "bad_type", None, None)),
    (b'[{"userName":"a"}]', ("error", "not_json", None, None)),
    (b"{'userName':'a'}", ("error", "not_json", None, None)),
    (b'{"userName":"a"', ("error", "not_json", None, None)),
    (b'{"userName":"a"} junk', ("ok", None, "a", None)),
    (b'{"userName":"a","userName":"b"}', ("ok", None, "b", None)),
    (b'{"userName":"a","userName":{"x":1}}', ("error", "bad_type", None, None)),
    (b'  {"date" : 5, "userName" : "z" }\n', ("ok", None, "z", 5)),
    (b'{"userName":"a","date":NaN}', ("error", "not_json", None, None)),
    (b'{"userName":"x\\u00e9"}', ("ok", None, "xé", None)),
    (b'{"userName":"a\xff"}', ("error", "not_json", None, None)),
    (b'"just text"', ("error", "not_json", None, None)),
    (b'{"userName":null,"date":null}', ("ok", None, None, None)),
]


def _frame(spark, values):
    rows = [Row(key=None, value=v, topic="t", partition=0, offset=i, timestamp=None, timestampType=0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_edge_cases(spark):
    df = decode_logins(_frame(spark, [v for v, _ in CASES]), keep=["offset"])
    got = {r.offset: (r.status, r.reason, r.userName, r.date) for r in df.collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] == expected, (value, got[i], expected)


def test_counts_are_integers(spark):
    # made-up count records
    values = [b'{"count":1}', b'{"count":-7}', b'{"count":1.0}', b'{"count":10.0}', b'{"count":1e2}', b'{"count":"1"}', b'{"count":12345678901234567890}']
    got = [(r.status, r["count"]) for r in decode_counts(_frame(spark, values), keep=["offset"]).orderBy("offset").collect()]
    assert got == [("ok", 1), ("ok", -7)] + [("error", None)] * 5


def test_edge_cases_agree_with_brute_force(spark):
    for value, expected in CASES:
        status, reason, fields = decode(value, LOGIN_FIELDS)
        assert (status, reason, fields.get("userName"), fields.get("date")) == expected, value


def test_odd_table_matches_brute_force(spark, odd_dir):
    path = f"{odd_dir}/login_topic.parquet"
    expected = {}
    for r in distinct_positions(read_rows(path)):
        status, reason, fields = decode(r["value"], LOGIN_FIELDS)
        expected[(r["partition"], r["offset"])] = (status, reason, *[fields.get(n) for n in LOGIN_MODEL])
    got = {
        (r.partition, r.offset): (r.status, r.reason, *[r[n] for n in LOGIN_MODEL])
        for r in decode_logins(spark.read.parquet(path), keep=["partition", "offset"]).distinct().collect()
    }
    assert got.keys() == expected.keys()
    diff = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not diff, diff[:5]


def test_quarantine_reasons_and_status_counts(spark, odd_dir):
    q = counting.quarantined_logins(spark, odd_dir)
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"not_json", "unknown_field", "bad_type"}
    d = counting.decoded_logins(spark, odd_dir)
    assert d.count() == d.select("partition", "offset").distinct().count()
    assert q.count() == d.where(F.col("status") == "error").count()


def test_encode_round_trip(spark, odd_dir):
    d = counting.decoded_logins(spark, odd_dir).where(F.col("status") == "ok")
    enc = d.select("partition", "offset", *LOGIN_MODEL, encode_json({n: F.col(n) for n in LOGIN_MODEL}).cast("binary").alias("value"))
    again = decode_frame(enc.select("partition", "offset", "value"), "value", LOGIN_MODEL, ["partition", "offset"])
    again = again.select("partition", "offset", "__status", *[F.col(n).alias(f"again_{n}") for n in LOGIN_MODEL])
    joined = again.join(d, ["partition", "offset"])
    assert joined.count() == d.count()
    differs = F.lit(False)
    for n in LOGIN_MODEL:
        differs = differs | ~F.col(f"again_{n}").eqNullSafe(F.col(n))
    assert joined.where(differs).count() == 0
    assert joined.where(F.col("__status") != "ok").count() == 0
    # every field is written, nulls included
    sample = enc.where(F.col("ip").isNull()).select(F.col("value").cast("string")).limit(1).collect()
    for r in sample:
        assert '"ip":null' in r[0] and '"dateAsString"' in r[0]


def test_format_event_time(spark):
    df = spark.createDataFrame([(1545346143123,), (0,), (1749379030988,), (999,)], "d long")
    got = [r[0] for r in df.select(format_event_time(F.col("d"))).collect()]
    assert got == [
        "2018-12-20 22:49:03.000123",
        "1970-01-01 00:00:00.000000",
        "2025-06-08 10:37:10.000988",
        "1970-01-01 00:00:00.000999",
    ]


def test_mid_table_matches_brute_force(spark, mid_dir):
    path = f"{mid_dir}/login_topic.parquet"
    expected = {}
    for r in distinct_positions(read_rows(path)):
        status, reason, fields = decode(r["value"], LOGIN_FIELDS)
        expected[(r["partition"], r["offset"])] = (status, reason, *[fields.get(n) for n in LOGIN_MODEL])
    got = {
        (r.partition, r.offset): (r.status, r.reason, *[r[n] for n in LOGIN_MODEL])
        for r in decode_logins(spark.read.parquet(path), keep=["partition", "offset"]).distinct().collect()
    }
    assert got == expected


def test_only_plain_records_skip_the_checks(spark):
    # made-up values, some of them broken on purpose
    plain = [b"{}", b'{"userName":"a\xc3\xa9 }","ip":null,"date":-12}', b'{"date":999999999999999999,"userName":"a","userName":"b"}']
    others = [None, b"", b"null", b'{"userName":"a",}', b'{"userName":"a""ip":"b"}', b'{"userName":"a"} ', b'{"userName":"a"}\n', b'{"userName":"a\\n"}', b'{"userName":7}']
    others += [b'{"userName":"a\xff"}', b'{"userName":"a\tb"}', b'{"date":"12"}', b'{"date":012}', b'{"date":1.0}', b'{"date":1234567890123456789}', b'{"x":"a"}', b'{"userName":{}}']
    ((_, is_plain),) = _decode_stages("value", LOGIN_MODEL)[0]
    found = _frame(spark, plain + others).selectExpr("offset", f"{is_plain} AS plain").where("plain").collect()
    assert sorted(r.offset for r in found) == list(range(len(plain)))
    rows = decode_logins(_frame(spark, plain), keep=["offset"]).orderBy("offset").collect()
    assert [(r.status, r.userName, r.date) for r in rows] == [("ok", None, None), ("ok", "aé }", -12), ("ok", "b", 999999999999999999)]
