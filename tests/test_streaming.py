"""Streaming jobs across a stop and restart from their checkpoints.

The event table is split into several Parquet files by arrival time; the
stream first sees the early files, stops, and is restarted after the rest
arrive. Results must equal the same computation done in one batch.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from stickytop.session import scratch_path
from stickytop.sources import read_table
from stickytop.streaming.expiry import ExpiryNotices

FIRST, LAST = 1748822400, 1750028400


@pytest.fixture(scope="module")
def events(spark, small_tables):
    return read_table(spark, small_tables, "metric_events")


def split_by_arrival(spark, events, parts):
    """Write the events as ``parts`` files of consecutive arrival periods."""
    bounds = events.agg(F.min(F.unix_seconds("ingest_ts")), F.max(F.unix_seconds("ingest_ts"))).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    folders = []
    for i in range(parts):
        part = events.where(F.unix_seconds("ingest_ts").between(lo + i * step, lo + (i + 1) * step - 1))
        path = scratch_path(spark, f"events-part{i}")
        part.coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def feed(spark, src_folders, target):
    """Move the given part files into the stream's input folder."""
    os.makedirs(target, exist_ok=True)
    for folder in src_folders:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(target, os.path.basename(folder) + "-" + name))


def silences(rows: list[tuple], ttl: int) -> list[tuple]:
    """Plain version: (app_id, content, last hour, cnt) from (arrival hour, app_id, content, cnt), None for ignored points."""
    now = max(r[0] for r in rows)
    heard: dict[tuple, dict[int, int]] = {}
    for hour, app, content, cnt in rows:
        if cnt is not None:
            own = heard.setdefault((app, content), {})
            own[hour] = own.get(hour, 0) + cnt
    return sorted((*key, h, cnt) for key, own in heard.items() for h, cnt in own.items() if h + ttl <= now and not any(h < other < h + ttl for other in own))


def test_a_repeated_micro_batch_gives_its_notices_once(spark):
    rows = [("a", "m", 1, hour) for hour in (0, 5, 40)] + [("a", "n", 2, 41), ("a", None, None, 70)]
    points = spark.createDataFrame(rows, "app_id string, metric string, value long, hour long").withColumn("ingest_ts", F.timestamp_seconds(F.col("hour") * 3600))
    notices = ExpiryNotices(scratch_path(spark, "repeated"))
    for batch_id, (first, last) in [(0, (0, 5)), (1, (6, 40)), (1, (6, 40)), (2, (41, 70)), (2, (41, 70))]:
        notices(points.where(F.col("hour").between(first, last)), batch_id)
    got = notices.read(spark).select("content", F.unix_seconds("last_hour") / 3600, "cnt").collect()
    assert sorted(tuple(r) for r in got) == [("m", 5, 1), ("m", 40, 1), ("n", 41, 2)]
