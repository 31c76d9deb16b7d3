"""Hour-by-hour views of the metric history: changes, rolling sums, gaps,
first appearances, anomalies and a next-day forecast.

Rows are first reduced to one per (application[, name], hour), so each
per-application window sees at most one row per hour of history, never the
raw points; its size is bounded by the length of the history, not by volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stickytop.functions.time import DAY, HOUR, epoch


def hour_over_hour(totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add prev_total (the same key exactly one hour earlier) and delta."""
    keys = keys or ["app_id", "content"]
    w = Window.partitionBy(*keys).orderBy("hour_ts")
    prev_hour = F.lag("hour_ts").over(w)
    prev_total = F.lag("total").over(w)
    adjacent = epoch(prev_hour) == epoch("hour_ts") - HOUR
    out = totals.withColumn("prev_total", F.when(adjacent, prev_total))
    return out.withColumn("delta", F.col("total") - F.col("prev_total"))


def rolling_totals(raw: DataFrame, hours: int = 24) -> DataFrame:
    """Per (app_id, hour_ts) with rows: sums over the ``hours`` hours ending at hour_ts."""
    hourly = raw.groupBy("app_id", "hour_ts").agg(F.sum("cnt").alias("t"), F.count(F.lit(1)).alias("l"))
    w = Window.partitionBy("app_id").orderBy(epoch("hour_ts")).rangeBetween(-(hours - 1) * HOUR, 0)
    return hourly.select(
        "hour_ts", "app_id", F.sum("t").over(w).alias("total_24h"), F.sum("l").over(w).alias("lines_24h")
    )


def activity_gaps(raw: DataFrame, min_hours: int = 24) -> DataFrame:
    """Stretches of at least ``min_hours`` between consecutive active hours of an app."""
    active = raw.select("app_id", "hour_ts").distinct()
    w = Window.partitionBy("app_id").orderBy("hour_ts")
    gaps = active.select(
        "app_id", F.lag("hour_ts").over(w).alias("gap_start"), F.col("hour_ts").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    hours = ((epoch("gap_end") - epoch("gap_start")) / HOUR).cast("long")
    return gaps.select("app_id", "gap_start", "gap_end", hours.alias("hours")).where(F.col("hours") >= min_hours)


def first_seen_counts(raw: DataFrame) -> DataFrame:
    """Per (hour_ts, app_id), how many names appear there for the first time."""
    first = raw.groupBy("app_id", "content").agg(F.min("hour_ts").alias("hour_ts"))
    return first.groupBy("hour_ts", "app_id").agg(F.count(F.lit(1)).alias("new_names"))


def dense_hourly_totals(raw: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Hourly totals per app over [first_hour, last_hour], 0 for hours without rows.

    Covers apps with any row in the range. Each app's hours are generated with
    ``sequence`` and matched to the sparse totals by an equi-join on
    (app_id, hour), so no cross join is needed.
    """
    in_range = raw.where(
        F.col("hour_ts").between(F.timestamp_seconds(F.lit(first_hour)), F.timestamp_seconds(F.lit(last_hour)))
    )
    sparse = in_range.groupBy("app_id", epoch("hour_ts").alias("h")).agg(F.sum("cnt").alias("total"))
    grid = (
        sparse.select("app_id")
        .distinct()
        .select("app_id", F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour), F.lit(HOUR))).alias("h"))
    )
    dense = grid.join(sparse, ["app_id", "h"], "left").select(
        "app_id", "h", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")
    )
    return dense


def hourly_anomalies(
    raw: DataFrame, first_hour: int, last_hour: int, lookback: int = 24, threshold: float = 3.0
) -> DataFrame:
    """App-hours whose total is more than ``threshold`` population standard
    deviations from the mean of the preceding ``lookback`` hours."""
    dense = dense_hourly_totals(raw, first_hour, last_hour)
    w = Window.partitionBy("app_id").orderBy("h").rowsBetween(-lookback, -1)
    stats = dense.select(
        "app_id",
        "h",
        "total",
        F.avg("total").over(w).alias("mean"),
        F.stddev_pop("total").over(w).alias("std"),
    ).where(F.col("h") >= F.lit(first_hour + lookback * HOUR))
    flagged = stats.where((F.col("std") > 0) & (F.abs(F.col("total") - F.col("mean")) > threshold * F.col("std")))
    return flagged.select("app_id", F.timestamp_seconds("h").alias("hour_ts"), "total", "mean", "std")


def anomaly_drivers(
    raw: DataFrame, first_hour: int, last_hour: int, lookback: int = 24, threshold: float = 3.0, names: int = 3
) -> DataFrame:
    """The names that drove each abnormal application-hour away from the hours before it.

    A name's departure is its total in the hour minus its mean over the
    ``lookback`` hours before, silent hours counting as 0, so the departures of
    all names add up to the application's (see ``hourly_anomalies``). Listed are
    the ``names`` largest that point the same way, ties by content. Departures
    are compared as whole numbers, ``lookback`` times their size.
    """
    in_range = F.col("hour_ts").between(F.timestamp_seconds(F.lit(first_hour)), F.timestamp_seconds(F.lit(last_hour)))
    by_name = raw.where(in_range).groupBy("app_id", "content", "hour_ts").agg(F.sum("cnt").alias("cnt"))
    abnormal = hourly_anomalies(by_name, first_hour, last_hour, lookback, threshold)
    # Each abnormal hour once for itself and for every hour that it is compared with.
    compared = abnormal.select(
        "app_id",
        F.col("hour_ts").alias("at"),
        (F.col("total") - F.col("mean")).alias("departure"),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(lookback)), lambda i: F.timestamp_seconds(epoch("hour_ts") - i * HOUR))).alias("back", "hour_ts"),
    )
    now, before = (F.coalesce(F.sum(F.when(side, F.col("cnt"))), F.lit(0)) for side in (F.col("back") == 0, F.col("back") > 0))
    moved = by_name.join(compared, ["app_id", "hour_ts"]).groupBy("app_id", "at", "departure", "content").agg(now.alias("metric_total"), before.alias("before"))
    moved = moved.withColumn("moved", F.col("metric_total") * lookback - F.col("before")).where(F.col("moved") * F.signum("departure") > 0)
    order = Window.partitionBy("app_id", "at").orderBy(F.abs("moved").desc(), "content")
    return moved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= names).select(
        "app_id",
        F.col("at").alias("hour_ts"),
        "content",
        "metric_total",
        (F.col("before") / lookback).alias("metric_mean"),
        (F.col("moved") / lookback / F.col("departure")).alias("share"),
        "rank",
    )


def seasonal_forecast(
    raw: DataFrame, first_hour: int, last_hour: int, days: int | None = None, horizon_hours: int = 24
) -> DataFrame:
    """Forecast each app's next ``horizon_hours`` hourly totals.

    The forecast is the median hourly total over the whole history, or its last
    ``days`` days if given (silent hours count as 0), with the 10th and 90th percentiles as
    ``low`` and ``high``. Hourly totals are spiky and carry rare huge counts,
    so the median is a far better predictor in absolute error than means,
    hour-of-day means or the last day's values, which it beat on held-out days
    of the metric history. Each app contributes one row per hour to its
    percentile, whatever its volume.
    """
    window_start = first_hour if days is None else max(first_hour, last_hour - days * DAY + HOUR)
    dense = dense_hourly_totals(raw, window_start, last_hour)
    bands = dense.groupBy("app_id").agg(F.percentile("total", [0.1, 0.5, 0.9]).alias("_p"))
    hours = F.explode(F.sequence(F.lit(last_hour + HOUR), F.lit(last_hour + horizon_hours * HOUR), F.lit(HOUR)))
    return bands.select("app_id", hours.alias("_h"), "_p").select(
        "app_id",
        F.timestamp_seconds("_h").alias("hour_ts"),
        F.col("_p")[1].alias("forecast"),
        F.col("_p")[0].alias("low"),
        F.col("_p")[2].alias("high"),
    )
