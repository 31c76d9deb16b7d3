"""Hourly totals published from the stream when an hour ends, and again when late points change them.

The stream keeps no state. Each micro-batch adds up its points by the time at
which they are published and stores these differences; what has been published
for an hour at any time is the sum of the differences up to then. So a point
counts however late it arrives, and nothing grows but the stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stickytop.functions.time import HOUR, epoch, floor_hour
from stickytop.streaming.counts import COUNT_KEYS
from stickytop.streaming.sinks import BatchLog

_SCHEMA = "window_start timestamp, app_id string, metric string, published_at timestamp, points long, total long, batch_id long"


def differences(events: DataFrame) -> DataFrame:
    """Points and total by event hour, app_id, metric and ``published_at``.

    A point is published when the UTC hour in which it arrived ends, but not
    before its own event hour ends.
    """
    end = lambda c: epoch(floor_hour(c)) + HOUR
    published = F.timestamp_seconds(F.greatest(end("ingest_ts"), end("event_ts")))
    return events.groupBy(floor_hour("event_ts").alias("window_start"), "app_id", "metric", published.alias("published_at")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("value").cast("long").alias("total")
    )


@dataclass
class RevisionLog:
    """Stores each micro-batch's differences under ``root``; a repeated batch replaces its own."""

    root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        BatchLog(self.root)(differences(batch), batch_id)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True):
        writer = events.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every publication: its keys, ``published_at``, points and total by then, and its ``revision`` number."""
    keys = [*COUNT_KEYS, "published_at"]
    changes = spark.read.schema(_SCHEMA).parquet(root).groupBy(*keys).agg(F.sum("points").alias("points"), F.sum("total").alias("total"))
    order = Window.partitionBy(*COUNT_KEYS).orderBy("published_at")
    return changes.select(
        *keys, F.sum("points").over(order).alias("points"), F.sum("total").over(order).alias("total"), F.row_number().over(order).alias("revision")
    )
