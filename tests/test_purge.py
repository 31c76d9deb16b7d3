"""Removing an application: ids in any form, malformed lines, null ids, and a second run."""

from __future__ import annotations

from stickytop.plans.purge import purge_application
from stickytop.session import scratch_path


def test_only_the_application_goes(spark):
    # Made-up lines: the first list belongs to application 42, the second doesn't.
    lines = ["42\ta\t1", " 42\r", "42\tx\ty\tz\t"], ["042\ta\t1", "a\t42\t1", "", None, "421\ta\t1"]
    logs = ["d\t42\t0", "d\t 0042 \t0\t", "d\t+42"], ["42\td\t0", "d\t42.0", "d\t", None, "42"]
    bodies = ['{"appId":"42"}', '{"appId":" 42 ","count":"x"}'], ['{"appId":42}', "{", None]
    frame = lambda rows, column: spark.createDataFrame([(i, r) for i, r in enumerate(rows[0] + rows[1])], f"row int, {column} string")
    tables = {
        "metric_lines": frame(lines, "line"),
        "app_daily_log": frame(logs, "line"),
        "index_docs": frame(bodies, "source"),
        "metric_events": frame((["42", "42 "], ["4", None]), "app_id"),
        "topk_state": frame(([], []), "line"),
    }
    out = scratch_path(spark, "purged")
    report = [tuple(r) for r in purge_application(tables, "42", out).collect()]
    assert report == [("metric_lines", 3, 5), ("app_daily_log", 3, 5), ("index_docs", 2, 3), ("metric_events", 2, 2), ("topk_state", 0, 0)]
    stored = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in tables}
    assert sorted(stored["metric_lines"].collect()) == [(i + 3, line) for i, line in enumerate(lines[1])]
    again = purge_application(stored, "42", scratch_path(spark, "purged"))
    assert [(r.removed, r.kept) for r in again.collect()] == [(0, kept) for _, _, kept in report]
