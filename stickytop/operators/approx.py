"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
mergeable quantile summary) both aggregate partially on the map side and merge
fixed-size sketches, so a hot application costs no more memory than a small
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.functions.time import utc_day


def approx_daily_cardinality(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names per (UTC day, app_id), relative standard deviation ``rsd``."""
    return raw.groupBy(utc_day("hour_ts").alias("day"), "app_id").agg(
        F.approx_count_distinct("content", rsd).cast("long").alias("names_est")
    )


def count_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the per-line count per app.

    Each reported value is a count of that app; its rank is within n/accuracy
    of the exact rank.
    """
    q = F.percentile_approx("cnt", [0.5, 0.9, 0.99], accuracy)
    return raw.groupBy("app_id").agg(q.alias("_q")).select(
        "app_id",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Names carrying at least ``share`` of their app's positive volume.

    Totals per (app, name) are combined map-side before the shuffle; the per-app
    volume is summed from those totals (one row per app) and joined back on
    app_id (adaptive execution broadcasts it when small and splits a hot app's
    partition otherwise). Reported totals are exact, so every name at or above the share
    appears and none below it.
    """
    per_name = raw.where(F.col("cnt") > 0).groupBy("app_id", "content").agg(F.sum("cnt").alias("est"))
    per_app = per_name.groupBy("app_id").agg(F.sum("est").alias("_volume"))
    return (
        per_name.join(per_app, "app_id")
        .where(F.col("est") >= F.col("_volume") * F.lit(share))
        .select("app_id", "content", "est")
    )
