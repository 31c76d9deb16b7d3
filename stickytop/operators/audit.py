"""Checks and totals of what earlier runs stored: archives, snapshots and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stickytop.functions.time import format_epoch

NAME = ["hour_ts", "app_id", "content"]
METRIC = ["app_id", "content", "count", "last_ts", "insert_ts", "mark"]
TIMES = (-(2**31), 2**31 - 1)


def snapshot_consistency(archive: DataFrame, snapshots: DataFrame, k: int) -> DataFrame:
    """Per hour and application, stored winners against those that the archive gives.

    Snapshot rows without a positive count hold a place but are never archived,
    so the archive's best rows fill the places left over. Only the best ``k``
    rows of an application's archive leave the ranking, whatever its size.
    """
    archived = archive.groupBy(*NAME).agg(F.sum("cnt").alias("cnt"), F.max("last_ts").alias("last_ts"), F.max("mark").alias("mark"))
    order = Window.partitionBy("hour_ts", "app_id").orderBy(F.desc("mark"), F.desc("cnt"), "content")
    best = archived.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    stored = snapshots.groupBy(*NAME).agg(F.sum("cnt").alias("stored_cnt"), F.max("last_ts").alias("stored_last"))
    rows = best.select(*NAME, "rank", "cnt", "last_ts").unionByName(stored, allowMissingColumns=True)
    rows = rows.groupBy(*NAME).agg(*(F.max(c).alias(c) for c in ("rank", "cnt", "last_ts", "stored_cnt", "stored_last")))
    idle = F.count_if(F.col("stored_cnt") <= 0).over(Window.partitionBy("hour_ts", "app_id"))
    wins, held = F.coalesce(F.col("rank") <= k - F.col("idle"), F.lit(False)), F.coalesce(F.col("stored_cnt") > 0, F.lit(False))
    differs = (F.col("cnt") != F.col("stored_cnt")) | (F.col("last_ts") != F.col("stored_last"))
    counts = rows.withColumn("idle", idle).groupBy("hour_ts", "app_id").agg(
        F.count_if(wins).alias("expected"),
        F.count_if(held).alias("stored"),
        F.count_if(wins & ~held).alias("missing"),
        F.count_if(held & ~wins).alias("extra"),
        F.count_if(wins & held & differs).alias("changed"),
    )
    return counts.withColumn("consistent", F.col("missing") + F.col("extra") + F.col("changed") == 0)


def history_totals(documents: DataFrame, archive: DataFrame) -> DataFrame:
    """Monthly totals per metric from parsed documents and archive rows together.

    Rows equal in all values are reloads and count once. Rows last seen before
    their hour repeat an earlier count and don't count.
    """
    complete = documents.select(*METRIC).dropna().where(F.col("last_ts").between(*TIMES) & F.col("insert_ts").between(*TIMES))
    rows = complete.union(archive.withColumnRenamed("cnt", "count").select(*METRIC)).where(F.col("last_ts") >= F.col("insert_ts")).distinct()
    hourly = rows.groupBy("app_id", "content", "insert_ts").agg(F.sum("count").alias("total"), F.max("count").alias("peak"))
    month = format_epoch("insert_ts", "UTC", "yyyyMM").alias("month")
    return hourly.groupBy(month, "app_id", "content").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("total").alias("total"), F.max("peak").alias("peak")
    )
