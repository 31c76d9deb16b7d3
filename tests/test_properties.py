"""Property tests of one hourly step against a plain Python model.

Inputs are small random sets of made-up raw rows and snapshot rows, with
repeated keys, zero and negative counts, expired rows and names that differ
only by case or padding.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stickytop.plans.hourly import hourly_step

NOW = 1748822400
TTL = 86400
APPS = st.sampled_from(["a", "b", "c"])
NAMES = st.sampled_from(["m", "M", "m ", "n", "", "é", "z"])
RAW = st.lists(st.tuples(APPS, NAMES, st.integers(-5, 20)), max_size=25)
STATE = st.lists(
    st.tuples(APPS, NAMES, st.integers(-3, 50), st.sampled_from([NOW - TTL, NOW - TTL + 1, NOW - 3600, NOW - 7200])),
    max_size=10,
)


def model(raw, state, k):
    cur, seen = {}, set()
    for app, name, cnt in raw:
        cur[(app, name)] = cur.get((app, name), 0) + cnt
        seen.add((app, name))
    prev, last = {}, {}
    for app, name, cnt, ts in state:
        if ts > NOW - TTL:
            prev[(app, name)] = prev.get((app, name), 0) + cnt
            last[(app, name)] = max(last.get((app, name), ts), ts)
    rows = []
    for key in seen | set(prev):
        c = cur.get(key, 0)
        cnt = c if c != 0 else prev.get(key, 0)
        ts = NOW if key in seen else last[key]
        rows.append((key[0], key[1], cnt, ts, 1 if key in prev else 0))
    winners = []
    for app in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == app), key=lambda r: (-r[4], -r[2], r[1]))
        winners += [(a, n, c, t) for a, n, c, t, _ in mine[:k]]
    return sorted(rows), sorted(winners)


def frames(spark, raw, state, partitions):
    r = spark.createDataFrame(raw, "app_id string, content string, cnt long").repartition(partitions)
    s = spark.createDataFrame(state, "app_id string, content string, cnt long, last_ts long")
    return r, s


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=RAW, state=STATE, k=st.integers(1, 3))
def test_step_matches_model(spark, raw, state, k):
    r, s = frames(spark, raw, state, 3)
    step = hourly_step(r, s, NOW, k, TTL)
    want_merged, want_winners = model(raw, state, k)
    got_merged = sorted(tuple(x) for x in step.merged.select("app_id", "content", "cnt", "last_ts", "mark").collect())
    got_winners = sorted(tuple(x) for x in step.winners.select("app_id", "content", "cnt", "last_ts").collect())
    assert got_merged == want_merged
    assert got_winners == want_winners


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=RAW, state=STATE)
def test_step_ignores_row_order_and_partitioning(spark, raw, state):
    a = hourly_step(*frames(spark, raw, state, 1), NOW, 2, TTL).winners.collect()
    b = hourly_step(*frames(spark, list(reversed(raw)), list(reversed(state)), 7), NOW, 2, TTL).winners.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=RAW)
def test_without_state_the_step_is_a_plain_top_k(spark, raw):
    r, _ = frames(spark, raw, [], 2)
    got = sorted(tuple(x) for x in hourly_step(r, None, NOW, 2, TTL).winners.select("app_id", "content", "cnt").collect())
    totals = {}
    for app, name, cnt in raw:
        totals[(app, name)] = totals.get((app, name), 0) + cnt
    want = []
    for app in {a for a, _ in totals}:
        mine = sorted(((n, c) for (a, n), c in totals.items() if a == app), key=lambda x: (-x[1], x[0]))
        want += [(app, n, c) for n, c in mine[:2]]
    assert got == sorted(want)
