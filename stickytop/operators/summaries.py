"""Small daily summaries of each application's volume by metric name.

A summary keeps at most a fixed number of names with counters. When there are
more, the largest total that has no place is subtracted from all, and what was
subtracted bounds how far any counter is too low: at most the volume divided by
the number of names. Summaries of any days add up to a summary of the whole with
the same bound, so the raw lines can go once their day is summarised.

A day's names are ranked in parts first, so no task ever needs all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stickytop.functions.time import utc_day

#: Names in a summary.
NAMES = 2000
#: Parts in which an application's names of a day are ranked before they are ranked together.
PARTS = 16

#: A row without ``content`` holds the summary's exact volume and how much counters may lack.
SUMMARY_SCHEMA = "day date, app_id string, content string, cnt long, lack long"


def daily_summaries(rows: DataFrame, names: int = NAMES) -> DataFrame:
    """A summary per application and UTC day of valid raw rows with a positive count."""
    day = ["day", "app_id"]
    totals = rows.where("cnt > 0").groupBy(utc_day("hour_ts").alias("day"), "app_id", "content").agg(F.sum("cnt").alias("cnt"))
    part = Window.partitionBy(*day, "part")
    largest = [F.col("cnt").desc(), "content"]
    # A part's volume stays with its first name, which is never left out.
    ranked = totals.withColumn("part", F.pmod(F.xxhash64("content"), F.lit(PARTS))).select(
        *day, "content", "cnt", F.row_number().over(part.orderBy(*largest)).alias("place"), F.sum("cnt").over(part).alias("volume")
    )
    found = ranked.where(F.col("place") <= names + 1).withColumn("volume", F.when(F.col("place") == 1, F.col("volume")))
    whole = Window.partitionBy(*day)
    found = found.withColumn("place", F.row_number().over(whole.orderBy(*largest)))
    left_out = F.max(F.when(F.col("place") == names + 1, F.col("cnt"))).over(whole)
    found = found.select(*day, "content", "cnt", "place", F.sum("volume").over(whole).alias("volume"), F.coalesce(left_out, F.lit(0)).alias("lack"))
    entry = lambda content, cnt, lack: F.struct(content.alias("content"), cnt.alias("cnt"), lack.cast("long").alias("lack"))
    counter = entry(F.col("content"), F.col("cnt") - F.col("lack"), F.lit(0))
    volume = entry(F.lit(None).cast("string"), F.col("volume"), F.col("lack"))
    entries = F.when(F.col("place") == 1, F.array(volume, counter)).otherwise(F.array(counter))
    return found.where(F.col("place") <= names).select(*day, F.inline(entries)).where("content is null or cnt > 0")


def heaviest_names(summaries: DataFrame, last_days: list[str], days: int = 7, share: float = 0.0075) -> DataFrame:
    """``last_day, app_id, content, est`` of the names that carry a share of their application's volume.

    For each last day the ``days`` up to it are added up from their summaries. An
    estimate is never below the true volume, and above it by at most the whole
    volume divided by the number of names in a summary. Names are listed by their
    estimate, so those within that margin of the ``share`` may go either way.
    """
    within = lambda last: F.datediff(F.lit(last).cast("date"), "day").between(0, days - 1)
    total = lambda last, name: F.sum(F.when(within(last), F.col(name))).alias(name)
    periods = F.array(*(F.struct(F.lit(last).cast("date").alias("last_day"), total(last, "cnt"), total(last, "lack")) for last in last_days))
    added = summaries.groupBy("app_id", "content").agg(periods.alias("periods")).select("app_id", "content", F.inline("periods")).where("cnt is not null")
    whole = added.where("content is null").select("last_day", "app_id", F.col("cnt").alias("volume"), F.col("lack").alias("most"))
    est = F.col("cnt") + F.col("most")
    return added.where("content is not null").join(whole, ["last_day", "app_id"]).where(est >= share * F.col("volume")).select("last_day", "app_id", "content", est.alias("est"))
