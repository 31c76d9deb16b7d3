"""Daily summaries on made-up skewed volumes, against exact totals."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stickytop.operators.summaries import daily_summaries, heaviest_names

DAYS = [dt.datetime(2025, 6, day, 5) for day in range(1, 11)]


def skewed_rows(apps: int = 3, per_day: int = 3000) -> list[tuple]:
    """A few heavy names among very many light ones, heavier on some days."""
    rng = random.Random(4)
    rows = []
    for i, day in enumerate(DAYS):
        for app in range(apps):
            rows += [(day, f"a{app}", f"n{int(rng.paretovariate(0.6)) % 5000}", rng.randrange(-2, 40)) for _ in range(per_day)]
            rows += [(day, f"a{app}", f"day{i % 4}", 900), (day, f"a{app}", "", 700)]
    return rows


@pytest.mark.parametrize("partitions,names", [(1, 200), (7, 200), (5, 20)])
def test_estimates_keep_their_bounds(spark, partitions, names):
    rows = skewed_rows()
    table = spark.createDataFrame(rows, "hour_ts timestamp, app_id string, content string, cnt long").repartition(partitions)
    summaries = daily_summaries(table, names).persist()
    sizes = summaries.where("content is not null").groupBy("day", "app_id").count().agg({"count": "max"}).first()[0]
    assert sizes <= names
    for days in (1, 7):
        share = 0.1
        got = {(r.app_id, r.content): r.est for r in heaviest_names(summaries, ["2025-06-09"], days, share).collect()}
        own = [r for r in rows if r[3] > 0 and 0 <= (dt.date(2025, 6, 9) - r[0].date()).days < days]
        for app in ("a0", "a1", "a2"):
            true: dict[str, int] = {}
            for _, a, name, cnt in own:
                if a == app:
                    true[name] = true.get(name, 0) + cnt
            volume = sum(true.values())
            for name, cnt in true.items():
                if cnt >= share * volume:
                    assert (app, name) in got
                if (app, name) in got:
                    assert cnt <= got[app, name] <= cnt + volume / names
                    assert got[app, name] >= share * volume
    summaries.unpersist()


def test_no_rows(spark):
    none = spark.createDataFrame([], "hour_ts timestamp, app_id string, content string, cnt long")
    assert heaviest_names(daily_summaries(none), ["2025-06-09"]).collect() == []


def test_applications_and_days_cost_no_python_call_each(spark):
    table = spark.createDataFrame(skewed_rows(1, 10), "hour_ts timestamp, app_id string, content string, cnt long")
    assert "Pandas" not in daily_summaries(table)._jdf.queryExecution().toString()


def test_counters_lack_no_more_than_the_first_name_left_out(spark):
    rows = [(DAYS[0], "a", f"n{i:02}", 100 - i) for i in range(40)]
    table = spark.createDataFrame(rows, "hour_ts timestamp, app_id string, content string, cnt long").repartition(9)
    got = sorted((r.content or "", r.cnt, r.lack) for r in daily_summaries(table, 3).collect())
    assert got == [("", sum(r[3] for r in rows), 97), ("n00", 3, 0), ("n01", 2, 0), ("n02", 1, 0)]
