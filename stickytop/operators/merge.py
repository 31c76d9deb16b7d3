"""Merging one hour of raw counts with the previous top-K snapshot.

Counts are not cumulative: a key's count for the hour is this hour's total,
falling back to the previous count only when the hour's total is zero. The
merge is a bag union of both sides followed by one aggregate per
(app_id, content), which Spark runs as a partial (map-side) and a final hash
aggregate around a single shuffle, rather than a full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stickytop.config import TTL_SECONDS

KEY = ["app_id", "content"]


def expire_state(snapshot: DataFrame, now: int, ttl: int = TTL_SECONDS) -> DataFrame:
    """Keep snapshot rows seen within ``ttl`` seconds before ``now`` (last_ts > now - ttl)."""
    return snapshot.where(F.col("last_ts") > F.lit(now - ttl))


def tag_origin(raw: DataFrame | None, state: DataFrame | None, by: list[str] | None = None) -> DataFrame:
    """Give raw rows and incumbent rows one shape: ``cur, prev, state_ts, seen, mark``.

    Raw rows are (cnt, 0, null, 1, 0); incumbent rows are (0, cnt, last_ts, 0, 1).
    Columns in ``by`` (such as the step hour of a replay) are carried along.
    """
    by = by or []
    parts = []
    if raw is not None:
        parts.append(
            raw.select(
                *by,
                *KEY,
                F.col("cnt").cast("long").alias("cur"),
                F.lit(0).cast("long").alias("prev"),
                F.lit(None).cast("long").alias("state_ts"),
                F.lit(1).alias("seen"),
                F.lit(0).alias("mark"),
            )
        )
    if state is not None:
        parts.append(
            state.select(
                *by,
                *KEY,
                F.lit(0).cast("long").alias("cur"),
                F.col("cnt").cast("long").alias("prev"),
                F.col("last_ts").cast("long").alias("state_ts"),
                F.lit(0).alias("seen"),
                F.lit(1).alias("mark"),
            )
        )
    if not parts:
        raise ValueError("a merge needs raw rows, state rows or both")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_counts(tagged: DataFrame, now: int | Column, by: list[str] | None = None) -> DataFrame:
    """One row per (app_id, content): ``cur, prev, cnt, last_ts, mark``.

    ``cur`` and ``prev`` are 64-bit sums of each side (repeated state keys add
    up); ``cnt`` is ``cur`` unless that is 0, then ``prev``; ``last_ts`` is
    ``now`` if the key had a raw row, else its largest state last-seen time;
    ``mark`` is 1 for an incumbent. With ``by``, rows are merged per
    (``by``, app_id, content) and ``now`` may be a column over ``by``.
    """
    by = by or []
    now_col = now if isinstance(now, Column) else F.lit(now)
    agg = tagged.groupBy(*by, *KEY).agg(
        F.sum("cur").alias("cur"),
        F.sum("prev").alias("prev"),
        F.max("seen").alias("seen"),
        F.max("state_ts").alias("state_ts"),
        F.max("mark").alias("mark"),
    )
    return agg.select(
        *by,
        *KEY,
        "cur",
        "prev",
        F.when(F.col("cur") != 0, F.col("cur")).otherwise(F.col("prev")).alias("cnt"),
        F.when(F.col("seen") == 1, now_col.cast("long")).otherwise(F.col("state_ts")).alias("last_ts"),
        F.col("mark").cast("int").alias("mark"),
    )


def merge_hour(raw: DataFrame | None, state: DataFrame | None, now: int) -> DataFrame:
    """Union the hour's valid raw rows with unexpired state rows and merge per key."""
    return merge_counts(tag_origin(raw, state), now)


def filter_positive(merged: DataFrame) -> DataFrame:
    """Rows with a positive count: what the hourly archive keeps."""
    return merged.where(F.col("cnt") > 0)
