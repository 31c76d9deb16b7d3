"""Filing the event stream into hourly raw text folders by arrival hour.

Each delivered point becomes one ``app_id TAB metric TAB value`` line (empty
fields for a null metric or value) in the folder of the UTC hour it was
received, ``hour=yyyyMMddHH``, which is the layout the hourly job reads. The
file sink's commit log makes the output exactly-once across restarts.

A point whose text holds a line break would become two lines, so such points
are kept in a Parquet folder of their own, also by arrival hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stickytop.functions.time import epoch, floor_hour, format_epoch
from stickytop.sinks.files import read_partitioned_text


def event_lines(events: DataFrame) -> DataFrame:
    """``hour``, ``value``: arrival-hour label and the raw line of each delivered point."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    line = F.concat_ws("\t", text("app_id"), text("metric"), text("value"))
    hour = format_epoch(epoch(floor_hour("ingest_ts")), "UTC", "yyyyMMddHH")
    return events.select(hour.alias("hour"), line.alias("value"))


LINE_BREAK = r"[\r\n]"


def _start(lines: DataFrame, fmt: str, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = lines.writeStream.format(fmt).partitionBy("hour").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_filing(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing the points that fit on a line as text files partitioned by arrival hour."""
    return _start(event_lines(events).where(~F.col("value").rlike(LINE_BREAK)), "text", out, checkpoint, available_now)


def start_setting_aside(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing the points that hold line breaks, each as one Parquet row."""
    return _start(event_lines(events).where(F.col("value").rlike(LINE_BREAK)), "parquet", out, checkpoint, available_now)


def read_filed_lines(spark: SparkSession, out: str, aside: str | None = None) -> DataFrame:
    """The filed lines with ``hour_ts``, and those set aside if their folder is given; only committed files are read."""
    df = read_partitioned_text(spark, out, "hour").select("hour", "value")
    if aside is not None:
        df = df.union(spark.read.schema("value string, hour string").parquet(aside).select("hour", "value"))
    stamp = F.concat(F.col("hour").cast("string"), F.lit("+0000"))
    return df.select(F.to_timestamp(stamp, "yyyyMMddHHZ").alias("hour_ts"), F.col("value").alias("line"))
