"""The replay against a brute-force model, against chained single steps,
and across an interruption."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from stickytop.functions.time import HOUR
from stickytop.plans.corrections import inside_steps, outside_steps
from stickytop.sources import parse_raw_lines, parse_snapshot_lines, read_table

FIRST = 1748822400  # 2025-06-02 00:00 UTC
LAST = 1750028400  # 2025-06-15 23:00 UTC


def brute_force(raw_rows, initial_rows, first, last, k, ttl):
    """Step through every hour with every name: no candidate pruning."""
    totals = {}
    for h, app, content, cnt in raw_rows:
        if first <= h <= last:
            key = (h, app)
            totals.setdefault(key, {})
            totals[key][content] = totals[key].get(content, 0) + cnt
    apps = {a for _, a, _, _ in raw_rows} | {a for a, *_ in initial_rows}
    out = []
    for app in apps:
        rows = [(c, n, t) for a, c, n, t in initial_rows if a == app]
        state = None
        for h in range(first, last + 1, HOUR):
            merged = {}
            src = rows if state is None else [(c, n, t) for c, (n, t) in state.items()]
            for c, n, t in src:
                if t > h - ttl:
                    prev, seen = merged.get(c, (0, t))
                    merged[c] = (prev + n, max(seen, t))
            raw = totals.get((h, app), {})
            table = []
            for c in set(merged) | set(raw):
                cur = raw.get(c, 0)
                prev, old = merged.get(c, (0, None))
                cnt = cur if cur != 0 else prev
                last_ts = h if c in raw else old
                table.append((1 if c in merged else 0, cnt, c, last_ts))
            table.sort(key=lambda r: (-r[0], -r[1], r[2]))
            win = table[:k]
            state = {c: (n, t) for _, n, c, t in win}
            out += [(h, app, c, n, t, i + 1) for i, (_, n, c, t) in enumerate(win)]
    return sorted(out)


def inputs(spark, tables):
    raw = parse_raw_lines(read_table(spark, tables, "metric_lines"))
    snap = parse_snapshot_lines(read_table(spark, tables, "topk_state")).select("app_id", "content", "cnt", "last_ts")
    return raw, snap


# Made-up lines for the test: an incumbent whose small count never makes an
# hour's own top-K, names that cancel out, expiry and a hot application.
HOURS = [FIRST + i * HOUR for i in range(30)]


def synthetic_lines(spark):
    rows = []
    for i, h in enumerate(HOURS):
        ts = dt.datetime.fromtimestamp(h, dt.timezone.utc).replace(tzinfo=None)
        rows.append((ts, "f", f"hot\tsmall\t{1 if i % 5 == 0 else 0}"))
        for j in range(6):
            rows.append((ts, "f", f"hot\tn{(i + j) % 9}\t{10 + (i * j) % 7}"))
        if i in (0, 1, 27):
            rows.append((ts, "f", "quiet\tonly\t5"))
        rows.append((ts, "f", "c\twash\t5"))
        rows.append((ts, "f", "c\twash\t-5"))
    return spark.createDataFrame(rows, "hour_ts timestamp, file string, line string")


def synthetic_snapshot(spark):
    ts = dt.datetime.fromtimestamp(FIRST - HOUR, dt.timezone.utc).replace(tzinfo=None)
    lines = ["hot\tsmall\t1000\t1748818800\t1748818800", "c\twash\t3\t1748818800\t1748818800"]
    return spark.createDataFrame([(ts, l) for l in lines], "hour_ts timestamp, line string")


def test_replaced_steps_are_told_apart_without_shuffling_stored_rows(spark):
    rows = spark.createDataFrame([(h, app) for h in (1, 2, 3) for app in ("a", "b", None)], "h long, app_id string")
    steps = spark.createDataFrame([(1, "a"), (2, "a")], "h long, app_id string")
    inside, outside = inside_steps(rows, steps), outside_steps(rows, steps, "h")
    assert sorted(map(tuple, inside.collect())) == [(1, "a"), (2, "a")]
    assert {tuple(r) for r in outside.collect()} == {tuple(r) for r in rows.collect()} - {(1, "a"), (2, "a")}
    for df in (inside, outside):
        assert "SortMergeJoin" not in df._jdf.queryExecution().toString()


# Random made-up hours: many names per hour so that pruning matters, small
# incumbent counts, zeros, negatives and counts that cancel out.
R_HOURS = 6
R_NAMES = st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "B"])
R_RAW = st.lists(
    st.tuples(st.integers(0, R_HOURS - 1), st.sampled_from(["x", "y"]), R_NAMES, st.integers(-3, 12)), max_size=40
)
R_STATE = st.lists(
    st.tuples(
        st.sampled_from(["x", "y"]),
        R_NAMES,
        st.integers(0, 20),
        st.sampled_from([FIRST - 86400, FIRST - 3600, FIRST - 7200 + 1]),
    ),
    max_size=6,
)
