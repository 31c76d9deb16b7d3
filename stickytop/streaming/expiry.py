"""A notice from the stream when a metric has been silent for a day.

Each micro-batch stores what arrived, by metric and arrival hour, and how far
arrival time has come. It then gives the notices that fell due since the batch
before, from the stored hours that a silence ending now can have begun in. A
notice is due in one batch only, and a batch repeated after a failure replaces
what it stored, so a restart neither loses nor repeats a notice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stickytop.config import MAX_NAME_LEN, TTL_SECONDS
from stickytop.functions.time import epoch, floor_hour
from stickytop.operators.events import events_as_raw_rows
from stickytop.streaming.sinks import BatchLog

_ARRIVALS = "app_id string, content string, hour long, cnt long, batch_id long"
_NOTICES = "app_id string, content string, last_hour timestamp, expired_at timestamp, cnt long"


@dataclass
class ExpiryNotices:
    """Notices and what they are made from, under ``root``.

    The stream must be in order of arrival, as collectors file it. Points without
    a value or with a name of ``max_len`` or more UTF-16 units only move time on.
    """

    root: str
    ttl: int = TTL_SECONDS
    max_len: int = MAX_NAME_LEN

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = events_as_raw_rows(batch.withColumn("event_ts", F.col("ingest_ts")), self.max_len)
        arrived = points.groupBy("app_id", "content", epoch("hour_ts").alias("hour")).agg(F.sum("cnt").alias("cnt"))
        BatchLog(f"{self.root}/arrivals")(arrived, batch_id)
        BatchLog(f"{self.root}/marks")(batch.agg(F.max(epoch(floor_hour("ingest_ts"))).alias("reached")), batch_id)
        marks = spark.read.schema("reached long, batch_id long").parquet(f"{self.root}/marks").where(F.col("batch_id") <= batch_id)
        reached, before = marks.agg(F.max("reached"), F.max(F.when(F.col("batch_id") < batch_id, F.col("reached")))).first()
        stored = spark.read.schema(_ARRIVALS).parquet(f"{self.root}/arrivals").where(F.col("batch_id") <= batch_id)
        if before is not None:
            stored = stored.where(F.col("hour") > before - self.ttl)
        BatchLog(f"{self.root}/notices")(silences(stored, reached, self.ttl), batch_id)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True):
        writer = events.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every notice given so far: ``app_id, content, last_hour, expired_at, cnt``."""
        return spark.read.schema(_NOTICES).parquet(f"{self.root}/notices").select("app_id", "content", "last_hour", "expired_at", "cnt")


def silences(arrivals: DataFrame, reached: int | None, ttl: int = TTL_SECONDS) -> DataFrame:
    """The last hour before each silence of ``ttl`` seconds that is over by the hour ``reached``."""
    hours = arrivals.groupBy("app_id", "content", "hour").agg(F.sum("cnt").alias("cnt"))
    again = F.lead("hour").over(Window.partitionBy("app_id", "content").orderBy("hour"))
    expired = F.col("hour") + ttl
    ended = hours.withColumn("again", again).where((expired <= F.lit(reached)) & (F.col("again").isNull() | (F.col("again") >= expired)))
    return ended.select("app_id", "content", F.timestamp_seconds("hour").alias("last_hour"), F.timestamp_seconds(expired).alias("expired_at"), "cnt")
