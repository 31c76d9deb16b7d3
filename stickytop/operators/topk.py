"""Per-application top-K rankings.

The sticky ranking orders an application's merged rows by incumbency first
(``mark`` descending), then count descending, then name ascending by code
point, so a live member of the previous top-K outranks any newcomer and
newcomers only fill vacancies. Ties are broken by name so results do not
depend on arrival order.

The ranking is a ``row_number`` window with a ``<= k`` filter. Spark turns
that into a partial per-partition group limit before the shuffle (for k up
to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default), so at
most k rows per application leave each map task; a hot application does not
ship all of its names to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def ranked(df: DataFrame, k: int, partition_by: list[str], order_by: list[Column], rank_col: str = "rank") -> DataFrame:
    """Keep the best ``k`` rows per group and number them 1..k."""
    _check_k(k)
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sticky_order() -> list[Column]:
    """Incumbents first, then larger counts, then names in code-point order."""
    return [F.col("mark").desc(), F.col("cnt").desc(), F.col("content").asc()]


def sticky_top_k(merged: DataFrame, k: int, by: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The k best merged rows per application, with their place as ``rank``."""
    return ranked(merged, k, by or ["app_id"], sticky_order(), rank_col)


def plain_top_k(
    df: DataFrame, k: int, by: list[str], value: str, name: str = "content", rank_col: str = "rank"
) -> DataFrame:
    """The k rows with the largest ``value`` per group, ties by ``name`` ascending."""
    return ranked(df, k, by, [F.col(value).desc(), F.col(name).asc()], rank_col)
