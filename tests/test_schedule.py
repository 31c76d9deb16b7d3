"""Scheduled runs chain their state through the snapshots they write."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stickytop.cli import main
from stickytop.plans.hourly import hourly_step
from stickytop.session import scratch_path
from stickytop.sources import parse_raw_lines

HOURS = [1748822400, 1748826000, 1748829600]
# Made-up raw lines per hour, written as hourly text folders.
LINES = {
    0: ["a\tm\t5", "a\tn\t9", "a\to\t1", "b\tx\t2"],
    1: ["a\tn\t0", "a\tq\t50", "b\ty\t3"],
    2: ["a\tm\t1", "b\tx\t-4"],
}


def write_text_hours(root):
    for i, lines in LINES.items():
        label = dt.datetime.fromtimestamp(HOURS[i], dt.timezone.utc).strftime("%Y%m%d%H")
        os.makedirs(os.path.join(root, label))
        with open(os.path.join(root, label, "flume.0000.log"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_scheduled_hours_chain_state(spark):
    raw_root, out = scratch_path(spark, "raw-text"), scratch_path(spark, "scheduled")
    write_text_hours(raw_root)
    for h in HOURS:
        run_time = dt.datetime.fromtimestamp(h + 3600 + 600, dt.timezone.utc).isoformat()
        main(["hourly", "--raw", raw_root, "--out", out, "--run-time", run_time, "--k", "2", "--format", "text", *["--cold-start"] * (h == HOURS[0])], spark)
    state = None
    for i, h in enumerate(HOURS):
        ts = dt.datetime.fromtimestamp(h, dt.timezone.utc).replace(tzinfo=None)
        raw = parse_raw_lines(spark.createDataFrame([(ts, "f", l) for l in LINES[i]], "hour_ts timestamp, file string, line string"))
        winners = hourly_step(raw, state, h, k=2).winners
        state = spark.createDataFrame(
            [(r.app_id, r.content, r.cnt, r.last_ts) for r in winners.collect()],
            "app_id string, content string, cnt long, last_ts long",
        )
    label = dt.datetime.fromtimestamp(HOURS[-1], dt.timezone.utc).strftime("%Y%m%d%H")
    written = spark.read.text(f"{out}/snapshot/hour={label}")
    got = sorted(tuple(r.value.split("\t")[:4]) for r in written.collect())
    want = sorted((r.app_id, r.content, str(r.cnt), str(r.last_ts)) for r in state.collect())
    assert got == want


def test_a_skipped_hour_is_an_error(spark):
    raw_root, out = scratch_path(spark, "raw-text"), scratch_path(spark, "scheduled")
    write_text_hours(raw_root)
    times = [dt.datetime.fromtimestamp(h + 4200, dt.timezone.utc).isoformat() for h in HOURS]
    main(["hourly", "--raw", raw_root, "--out", out, "--run-time", times[0], "--cold-start"], spark)
    with pytest.raises(FileNotFoundError, match="cold start"):
        main(["hourly", "--raw", raw_root, "--out", out, "--run-time", times[2]], spark)
