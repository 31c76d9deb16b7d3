"""Tumbling one-hour event-time totals per application and metric name.

Three variants trade completeness against state size:

* ``hourly_counts`` keeps every window open, so no late point is dropped; the
  state holds one row per (hour, app, metric) ever seen.
* ``dedup_hourly_counts`` also remembers every event_id to count redelivered
  points once, across micro-batches and restarts.
* ``watermarked_hourly_counts`` closes a window once the watermark passes its
  end, emits it once (append mode) and drops later points; its state is
  bounded by the watermark delay.

Windows are aligned to UTC hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_KEYS = ["window_start", "app_id", "metric"]


def _windowed(events: DataFrame) -> DataFrame:
    w = F.window("event_ts", "1 hour")
    return events.groupBy(w.alias("w"), "app_id", "metric").agg(
        F.count(F.lit(1)).alias("points"), F.sum("value").alias("total")
    )


def _flatten(agg: DataFrame) -> DataFrame:
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "app_id",
        "metric",
        "points",
        F.col("total").cast("long").alias("total"),
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Points and total per (UTC hour, app_id, metric as sent), redeliveries included."""
    return _flatten(_windowed(events))


def dedup_hourly_counts(events: DataFrame) -> DataFrame:
    """As ``hourly_counts`` but each event_id counts once."""
    return _flatten(_windowed(events.dropDuplicates(["event_id"])))


def watermarked_hourly_counts(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Per-hour totals emitted once, after the watermark (max event time - delay) passes the hour."""
    return _flatten(_windowed(events.withWatermark("event_ts", delay)))
