"""Login risk features and anomaly scores against plain Python over the same logins."""

from streamtally.operators.records import valid_logins
from streamtally.plans import counting, risk

HOUR = 3_600_000


def _logins(spark, folder):
    rows = valid_logins(counting.logins(spark, folder), ["partition", "offset", "timestamp", "userName", "ip"])
    found = [(int(round(r.timestamp.timestamp() * 1000)), r.partition, r.offset, r.userName, r.ip) for r in rows.collect()]
    return sorted(found, key=lambda r: r[:3])


def _features(rows):
    out, by_user, by_ip = {}, {}, {}
    for ms, partition, offset, user, ip in rows:
        mine = by_user.setdefault(user, [])
        new = users = None
        if ip not in (None, "n/a"):
            here = by_ip.setdefault(ip, [])
            new = all(x != ip for _, x in mine)
            users = len({u for t, u in here if t >= ms - HOUR and u != user})
            here.append((ms, user))
        out[partition, offset] = (user, len(mine), ms - mine[-1][0] if mine else None, sum(t >= ms - HOUR for t, _ in mine), new, users)
        mine.append((ms, ip))
    return out


def test_risk_features_equal_brute_force(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        rows = risk.login_risk_features(spark, folder).collect()
        got = {(r.partition, r.offset): (r.userName, r.prior_logins, r.since_last_ms, r.user_hour, r.new_ip, r.ip_users_hour) for r in rows}
        assert len(rows) == len(got) and got == _features(_logins(spark, folder))


def test_busy_users_and_addresses_are_summed_in_blocks(spark, odd_dir):
    valid = valid_logins(counting.logins(spark, odd_dir), ["partition", "offset", "timestamp", "userName", "ip"])
    rows = risk.risk_features(valid, most=5).collect()
    got = {(r.partition, r.offset): (r.userName, r.prior_logins, r.since_last_ms, r.user_hour, r.new_ip, r.ip_users_hour) for r in rows}
    assert len(rows) == len(got) and got == _features(_logins(spark, odd_dir))


def test_anomaly_scores_tell_users_apart(spark, small_dir):
    rows = risk.login_anomaly_scores(spark, small_dir).collect()
    start = 1_749_254_400_000
    assert {(r.partition, r.offset) for r in rows} == {x[1:3] for x in _logins(spark, small_dir) if x[0] >= start} and len(rows) > 100
    assert all(0 <= r.score <= 1 and 0 <= r.swapped_score <= 1 for r in rows)
    assert sum(r.swapped_score > r.score for r in rows) >= 0.7 * len(rows)


def test_following_names(spark):
    names = {"a": True, "b": False, "é": True, "z": False, "ab": True, "": False}
    got = {r.userName: r.other for r in risk.following_names(spark.createDataFrame(list(names.items()), "userName string, learned boolean")).collect()}
    assert got == {"": "a", "a": "ab", "ab": "é", "b": "é", "z": "é", "é": "a"}
