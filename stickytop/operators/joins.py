"""Equi-joins of an hour's metric totals with the previous snapshot.

Joins use the (app_id, content) key with exact, case-sensitive matching.
Spark picks the strategy from runtime sizes: with adaptive execution a small
snapshot side is broadcast, a large one is sort-merge joined with skewed
partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["app_id", "content"]


def hour_totals(raw: DataFrame) -> DataFrame:
    """``app_id, content, cur``: the hour's 64-bit total per key."""
    return raw.groupBy(*KEY).agg(F.sum("cnt").alias("cur"))


def join_state(totals: DataFrame, state: DataFrame, how: str) -> DataFrame:
    """Join hour totals with snapshot rows (not deduplicated): ``app_id, content, cur, prev, last_ts``.

    ``how`` is ``inner``, ``left`` or ``right``; a repeated snapshot key yields
    one row per copy, and unmatched sides carry nulls.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"unsupported join type {how!r}")
    right = state.select(*KEY, F.col("cnt").alias("prev"), "last_ts")
    return totals.join(right, KEY, how).select(*KEY, "cur", "prev", "last_ts")
