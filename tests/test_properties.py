"""Property tests: operators against brute force on random small inputs."""

import json
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from streamtally.operators import graph
from streamtally.operators.graph import components
from streamtally.operators.intervals import next_within, previous_within
from streamtally.operators.ranking import top_k
from streamtally.operators.records import decode_logins
from streamtally.schemas import ENVELOPE

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 400), st.integers(-50, 50)), min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])
)


events = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40)), min_size=0, max_size=30)


def _frame(spark, evs, part):
    rows = [(part, i, u, t * 300_000) for i, (u, t) in enumerate(evs)]
    return spark.createDataFrame(rows, "partition int, offset long, userName string, ms long").withColumn(
        "timestamp", F.timestamp_millis("ms")
    ).drop("ms")


@SETTINGS
@given(logins=events, logouts=events, block=st.sampled_from([60_000, 600_000, 3_600_000, 86_400_000]))
def test_nearest_event_joins(spark, logins, logouts, block):
    hour = 3_600_000
    L, R = _frame(spark, logins, 0), _frame(spark, logouts, 1)
    nxt = {r.offset: r.next_offset for r in next_within(L, R, "userName", hour, block_ms=block).collect()}
    prev = {r.offset: r.prev_time is not None for r in previous_within(R, L, "userName", hour, block_ms=block).collect()}
    for i, (u, t) in enumerate(logins):
        cands = [(tt, j) for j, (uu, tt) in enumerate(logouts) if uu == u and t * 300_000 <= tt * 300_000 <= t * 300_000 + hour]
        assert nxt[i] == (min(cands)[1] if cands else None)
    for j, (u, t) in enumerate(logouts):
        assert prev[j] == any(uu == u and t * 300_000 - hour <= tt * 300_000 <= t * 300_000 for uu, tt in logins)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.text("abcxyz", min_size=1, max_size=4), st.integers(0, 9)), min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1])),
    k=st.integers(1, 6),
    splits=st.integers(1, 8),
)
def test_top_k(spark, rows, k, splits):
    df = spark.createDataFrame(rows, "d string, u string, n long")
    got = {(r.d, r.rank): r.u for r in top_k(df, ["d"], [F.col("n").desc(), F.col("u").asc()], k, "u", splits=splits).collect()}
    expected = {}
    for d in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == d], key=lambda r: (-r[2], r[1].encode()))[:k]
        for i, r in enumerate(ranked, 1):
            expected[(d, i)] = r[1]
    assert got == expected


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), min_size=1, max_size=50))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame([(f"u{n:02d}", g) for n, g in edges], "node string, group int")
    got = {r.node: r.label for r in components(df, "node", "group").collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    members = defaultdict(list)
    for n, g in edges:
        parent.setdefault(f"u{n:02d}", f"u{n:02d}")
        members[g].append(f"u{n:02d}")
    for ms in members.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    assert got == {n: find(n) for n in parent}


def test_a_large_group_is_joined_once_however_many_rounds_follow(spark, monkeypatch):
    joined = []
    write = graph._written

    def counted(df, name):
        out = write(df, name)
        if name == "linked":
            joined.append(out.count())
        return out

    monkeypatch.setattr(graph, "_written", counted)
    large = [(n, 0) for n in range(100, 600)]
    zigzag = [(n, g) for g, pair in enumerate([(599, 50), (50, 90), (90, 10), (10, 80), (80, 5), (5, 95), (95, 1)], 1) for n in pair]
    got = components(spark.createDataFrame(large + zigzag, "node long, group long"))
    assert {tuple(r) for r in got.collect()} == {(n, 1) for n, _ in large + zigzag}
    assert len(joined) > 2 and sum(joined) < 1.1 * len(large + zigzag)


names = st.sampled_from(["userName", "userPassword", "ip", "date", "dateAsString", "username", "deviceId"])
values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**20), 10**20),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text("ab1 -9.", max_size=6),
    st.just({"x": 1}),
    st.just([1, 2]),
)


def _render(pairs, spacing, trailing):
    body = ("," + spacing).join(f"{json.dumps(k)}{spacing}:{spacing}{json.dumps(v)}" for k, v in pairs)
    return f"{spacing}{{{spacing}{body}{spacing}}}{trailing}"


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    records=st.lists(
        st.tuples(st.lists(st.tuples(names, values), max_size=6), st.sampled_from(["", " ", "\n  "]), st.sampled_from(["", " tail", "\n", "{}", "]"])),
        min_size=1,
        max_size=25,
    ),
    broken=st.lists(st.sampled_from(["", "null", " null", "[1]", "{'a':1}", '{"userName":', "nul", '"text"']), max_size=4),
)
def test_decoder_matches_brute_force(spark, records, broken):
    # generated, made-up record values: random objects, spacing and trailing text
    texts = [_render(p, s, t) for p, s, t in records] + broken
    values = [t.encode("utf-8") for t in texts] + [None]
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    got = {r.offset: (r.status, r.reason, *[r[n] for n in brute.LOGIN_FIELDS])
           for r in decode_logins(spark.createDataFrame(rows, ENVELOPE), keep=["offset"]).collect()}
    for i, v in enumerate(values):
        status, reason, fields = brute.decode(v, brute.LOGIN_FIELDS)
        expected = (status, reason, *[fields.get(n) for n in brute.LOGIN_FIELDS])
        assert got[i][:2] == expected[:2], (v, got[i], expected)
        if status == "ok":
            for n, a, b in zip(brute.LOGIN_FIELDS, got[i][2:], expected[2:]):
                assert a == b, (v, n, a, b)


changes = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 2), st.integers(0, 30), st.integers(0, 9)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[1], r[2]),
)
