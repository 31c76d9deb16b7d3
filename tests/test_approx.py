"""Sketch-based and forecast reports checked against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stickytop.functions.time import HOUR
from stickytop.operators.aggregates import daily_cardinality
from stickytop.operators.approx import approx_daily_cardinality, count_quantiles, heavy_hitters
from stickytop.operators.timeseries import dense_hourly_totals, seasonal_forecast
from stickytop.sources import parse_raw_lines, read_table


@pytest.fixture(scope="module")
def raw(spark, tables):
    return parse_raw_lines(read_table(spark, tables, "metric_lines")).persist()


def test_distinct_estimates_within_bounds(raw):
    exact = {(r.day, r.app_id): r.names for r in daily_cardinality(raw).collect()}
    est = {(r.day, r.app_id): r.names_est for r in approx_daily_cardinality(raw).collect()}
    assert exact.keys() == est.keys()
    close = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= max(2, 0.2 * v) for k, v in exact.items())


def test_quantiles_are_counts_with_close_ranks(raw):
    counts = {}
    for r in raw.select("app_id", "cnt").collect():
        counts.setdefault(r.app_id, []).append(r.cnt)
    for r in count_quantiles(raw).collect():
        values = sorted(counts[r.app_id])
        n = len(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_cover_and_bound(raw):
    true, volume = {}, {}
    for r in raw.where(F.col("cnt") > 0).select("app_id", "content", "cnt").collect():
        true[(r.app_id, r.content)] = true.get((r.app_id, r.content), 0) + r.cnt
        volume[r.app_id] = volume.get(r.app_id, 0) + r.cnt
    got = {(r.app_id, r.content): r.est for r in heavy_hitters(raw, 0.01).collect()}
    for (app, name), t in true.items():
        if t >= 0.01 * volume[app]:
            assert (app, name) in got
    for (app, name), est in got.items():
        t = true[(app, name)]
        assert t >= 0.005 * volume[app]
        assert t <= est <= t + 0.001 * volume[app]


def test_forecast_beats_silence_on_a_held_out_day(raw):
    """Held-out accuracy: the forecast for the last day, made from the days
    before it, has a smaller absolute error than forecasting silence."""
    first, last = 1748822400, 1750028400
    cut = last - 24 * HOUR
    fc = seasonal_forecast(raw.where(F.unix_seconds("hour_ts") <= cut), first, cut)
    actual = dense_hourly_totals(raw, cut + HOUR, last).select(
        "app_id", F.timestamp_seconds("h").alias("hour_ts"), "total"
    )
    joined = fc.join(actual, ["app_id", "hour_ts"]).collect()
    assert joined
    model = sum(abs(r.forecast - r.total) for r in joined)
    silence = sum(abs(r.total) for r in joined)
    assert model < silence
    assert all(r.low <= r.forecast <= r.high for r in joined)
    assert {r.hour_ts for r in fc.collect()} == {
        r.hour_ts for r in actual.select("hour_ts").distinct().collect()
    }
