"""Quality views of the feed and of the top-K itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rejection_counts(rejects: DataFrame) -> DataFrame:
    """Refused raw lines per (hour_ts, reason)."""
    return rejects.groupBy("hour_ts", "reason").agg(F.count(F.lit(1)).alias("lines"))


def topk_coverage(hour_totals: DataFrame, winners: DataFrame) -> DataFrame:
    """How much of each application's volume in the hour its top-K names carry.

    ``hour_totals`` holds ``app_id, content, cur`` for the hour and ``winners``
    the step's winners. ``volume`` sums the positive hour totals of all names,
    ``covered`` those of the winning names; ``coverage`` is their ratio (null
    without volume). ``winners_seen`` counts winners that had lines this hour.
    Sticky incumbents that went quiet lower the coverage, which is what this
    view is meant to show.
    """
    positive = F.greatest(F.col("cur"), F.lit(0))
    won = winners.select("app_id", "content", F.lit(1).alias("_won"))
    both = hour_totals.select("app_id", "content", "cur").join(won, ["app_id", "content"], "full")
    won_row = F.col("_won") == 1
    out = both.groupBy("app_id").agg(
        F.count(F.when(won_row, 1)).alias("winners"),
        F.count(F.when(won_row & F.col("cur").isNotNull(), 1)).alias("winners_seen"),
        F.coalesce(F.sum(positive), F.lit(0)).alias("volume"),
        F.coalesce(F.sum(F.when(won_row, positive)), F.lit(0)).alias("covered"),
    )
    return out.select(
        "app_id",
        F.col("winners").cast("long").alias("winners"),
        F.col("winners_seen").cast("long").alias("winners_seen"),
        F.col("volume").cast("long").alias("volume"),
        F.col("covered").cast("long").alias("covered"),
        F.when(F.col("volume") > 0, F.col("covered") / F.col("volume")).alias("coverage"),
    )
