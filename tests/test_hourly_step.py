"""Golden test of one hourly step on hand-built raw and snapshot lines.

Every row of the merge case table is covered: trimmed and summed counts,
carried-over, expired and returning incumbents, zero and negative counts,
ties, and a snapshot holding more rows than K.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from stickytop.plans.hourly import hourly_step
from stickytop.sources import parse_raw_lines, parse_snapshot_lines, quarantine_raw_lines

NOW = 1491876000  # 2017-04-11 02:00:00 UTC
HOUR_TS = dt.datetime(2017, 4, 11, 2)

# Raw and snapshot lines below are made up for the test, including the
# deliberately malformed ones.
RAW = [
    "a\theld\t2",
    " a\t held \t 3",
    "a\tbig\t900",
    "a\tmid\t800",
    "b\tedge\t1",
    "b\tx\t7",
    "b\ty\t7",
    "b\tz\t7",
    "b\tzero\t0",
    "c\tnil\t0",
    "c\tneg\t-4",
    "c\twash\t5",
    "c\twash\t-5",
    "d\tnew\t99",
    "a\t12345678\t5000",
    "a\t  padded\t5000",
    "a\tshort",
    "a\textra\t1\t",
]

SNAPSHOT = [
    "a\theld\t100\t1491872400\t1491872400",
    "a\tidle\t40\t1491793200\t1491872400",
    "a\told\t999\t1491789600\t1491872400",
    "b\tedge\t50\t1491789600\t1491872400",
    "b\tzero\t6\t1491868800\t1491872400",
    "c\twash\t8\t1491872400\t1491872400",
    "d\tp1\t1\t1491872400\t1491872400",
    "d\tp2\t2\t1491872400\t1491872400",
    "d\tp3\t3\t1491872400\t1491872400",
    "d\tp4\t4\t1491872400\t1491872400",
]

# (app_id, content, cnt, last_ts, mark, archived, wins)
EXPECTED = [
    ("a", "held", 5, 1491876000, 1, True, True),
    ("a", "idle", 40, 1491793200, 1, True, True),
    ("a", "big", 900, 1491876000, 0, True, True),
    ("a", "mid", 800, 1491876000, 0, True, False),
    ("b", "zero", 6, 1491876000, 1, True, True),
    ("b", "x", 7, 1491876000, 0, True, True),
    ("b", "y", 7, 1491876000, 0, True, True),
    ("b", "z", 7, 1491876000, 0, True, False),
    ("b", "edge", 1, 1491876000, 0, True, False),
    ("c", "wash", 8, 1491876000, 1, True, True),
    ("c", "nil", 0, 1491876000, 0, False, True),
    ("c", "neg", -4, 1491876000, 0, False, True),
    ("d", "p4", 4, 1491872400, 1, True, True),
    ("d", "p3", 3, 1491872400, 1, True, True),
    ("d", "p2", 2, 1491872400, 1, True, True),
    ("d", "p1", 1, 1491872400, 1, True, False),
    ("d", "new", 99, 1491876000, 0, True, False),
]


def lines_df(spark, lines, with_file=True):
    rows = [(HOUR_TS, "f.log", line) for line in lines]
    df = spark.createDataFrame(rows, "hour_ts timestamp, file string, line string")
    return df if with_file else df.drop("file")


@pytest.fixture(scope="module")
def step(spark):
    raw = parse_raw_lines(lines_df(spark, RAW), max_len=8)
    snap = parse_snapshot_lines(lines_df(spark, SNAPSHOT, with_file=False))
    return hourly_step(raw, snap, NOW, k=3, ttl=86400)


def test_merge_rows(step):
    got = {(r.app_id, r.content): (r.cnt, r.last_ts, r.mark) for r in step.merged.collect()}
    want = {(a, c): (n, t, m) for a, c, n, t, m, _, _ in EXPECTED}
    assert got == want


def test_archive_rows(step):
    got = {(r.app_id, r.content, r.cnt, r.last_ts, r.insert_ts, r.mark) for r in step.archive.collect()}
    want = {(a, c, n, t, NOW, m) for a, c, n, t, m, arch, _ in EXPECTED if arch}
    assert got == want
    assert len(want) == 15


def test_winners(step):
    got = {(r.app_id, r.content, r.cnt, r.last_ts, r.update_ts) for r in step.winners.collect()}
    want = {(a, c, n, t, NOW) for a, c, n, t, _, _, wins in EXPECTED if wins}
    assert got == want
    assert len(want) == 12


def test_serving_rows_in_two_zones(step):
    utc = {r.m_time for r in step.serving("UTC").collect()}
    shanghai = {r.m_time for r in step.serving("Asia/Shanghai").collect()}
    assert utc == {"2017-04-11 02:00:00"}
    assert shanghai == {"2017-04-11 10:00:00"}


def test_cold_start_is_plain_top_k(spark):
    raw = parse_raw_lines(lines_df(spark, RAW), max_len=8)
    got = {(r.app_id, r.content) for r in hourly_step(raw, None, NOW, k=1).winners.collect()}
    assert got == {("a", "big"), ("b", "x"), ("c", "nil"), ("d", "new")}


def test_k_below_one_is_rejected(spark):
    raw = parse_raw_lines(lines_df(spark, RAW), max_len=8)
    with pytest.raises(ValueError):
        hourly_step(raw, None, NOW, k=0)


# Deliberately malformed lines, made up for the test.
@pytest.mark.parametrize(
    "line,reason",
    [
        ("a\tm\tx", "count"),
        ("a\tm\t1.0", "count"),
        ("a\tm\t", "count"),
        ("a\tm\t2147483648", "count"),
        ("a\t12345678\tx", "name_length"),
        ("a\t\U0001F600\U0001F600\U0001F600\U0001F600\t1", "name_length"),
        ("", "arity"),
        ("a\tb\tc\t", "arity"),
    ],
)
def test_quarantine_reasons(spark, line, reason):
    got = [r.reason for r in quarantine_raw_lines(lines_df(spark, [line]), max_len=8).collect()]
    assert got == [reason]


@pytest.mark.parametrize(
    "line,parsed",
    [
        ("a\t\t2", ("a", "", 2)),
        ('a\t"q\t1', ("a", '"q', 1)),
        ("\x01a\r\t b \t+07\r", ("a", "b", 7)),
        ("a\tm\t-2147483648", ("a", "m", -2147483648)),
    ],
)
def test_kept_lines(spark, line, parsed):
    rows = parse_raw_lines(lines_df(spark, [line]), max_len=8).collect()
    assert [(r.app_id, r.content, r.cnt) for r in rows] == [parsed]


def explained(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_step_plan_has_group_limit_and_no_python(step):
    plan = explained(step.ranked)
    assert "WindowGroupLimit" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow"):
        assert python_node not in plan


def test_strict_mode_fails_on_a_bad_count_only(spark):
    from stickytop.sources import strict_raw_lines

    ok = strict_raw_lines(lines_df(spark, ["a\tm\t1", "a\tshort", "a\t12345678\tx"]), max_len=8)
    assert [(r.content, r.cnt) for r in ok.collect()] == [("m", 1)]
    with pytest.raises(Exception, match="malformed count"):
        strict_raw_lines(lines_df(spark, ["a\tm\t1.0"]), max_len=8).collect()
