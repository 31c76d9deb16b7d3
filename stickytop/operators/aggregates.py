"""Grouped totals, word counts and per-application shares over raw metric rows.

All of these are hash aggregates with a map-side partial step, so only one
row per group and map task crosses the shuffle, however skewed the input.
Global top-n reports use ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-n followed by a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stickytop.functions.text import control_trim, field, has_non_ascii, split_tabs, utf16_length
from stickytop.functions.time import utc_day
from stickytop.operators.topk import plain_top_k

KEY = ["app_id", "content"]


def hourly_metric_totals(raw: DataFrame) -> DataFrame:
    """Per (hour_ts, app_id, content): total (64-bit sum of cnt) and lines."""
    return raw.groupBy("hour_ts", *KEY).agg(F.sum("cnt").alias("total"), F.count(F.lit(1)).alias("lines"))


def sum_and_count(df: DataFrame, column: str = "cnt") -> DataFrame:
    """Global fold to (total, n): the 64-bit sum and the number of rows."""
    return df.agg(F.sum(F.col(column).cast("long")).alias("total"), F.count(F.lit(1)).alias("n"))


def multiply(df: DataFrame, column: str, factor: int, alias: str) -> DataFrame:
    """Row-wise multiply of one column, keeping every row (a narrow, fused projection)."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, (F.col(column).cast("long") * F.lit(factor)).alias(alias))


def count_by_key(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Occurrences of each key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def word_counts(raw: DataFrame) -> DataFrame:
    """Rows per non-empty metric name, as ``word, n``."""
    words = raw.select(F.col("content").alias("word")).where(F.col("word") != "")
    return count_by_key(words, "word")


def top_n(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The n first rows in ``order`` with their place 1..n (a bounded global top-n)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_words(raw: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent names by rows, ties by name ascending, ranked 1..n."""
    return top_n(word_counts(raw), n, [F.col("n").desc(), F.col("word").asc()])


def top_word_by_name(raw: DataFrame) -> DataFrame:
    """The (word, n) pair with the greatest word in code-point order, whatever its n."""
    return word_counts(raw).orderBy(F.col("word").desc()).limit(1)


def app_shares(raw: DataFrame, n: int = 10) -> DataFrame:
    """The n applications with most rows, their share of all rows, ranked 1..n.

    The grand total is a scalar subquery evaluated once, so no window or join
    gathers all applications in one task.
    """
    per_app = raw.groupBy("app_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_app.select(F.sum("lines")).scalar()
    top = top_n(per_app, n, [F.col("lines").desc(), F.col("app_id").asc()])
    return top.select("app_id", "lines", (F.col("lines") / total).cast("double").alias("share"), "rank")


def name_hygiene(lines: DataFrame) -> DataFrame:
    """Per trimmed app_id, counts of padded, empty, over-long and non-ASCII names.

    Covers every three-field raw line, whatever its count field holds.
    """
    f = F.col("_f")
    df = lines.select(split_tabs("line").alias("_f")).where(F.size(f) == 3)
    name = field(f, 1)
    trimmed = control_trim(name)
    flag = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("long")
    return df.groupBy(control_trim(field(f, 0)).alias("app_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        flag(name != trimmed).alias("padded"),
        flag(trimmed == "").alias("empty"),
        flag(utf16_length(name) >= 512).alias("too_long"),
        flag(has_non_ascii(trimmed)).alias("non_ascii"),
    )


def category_totals(raw: DataFrame) -> DataFrame:
    """Daily totals per application and name family (text before the first '/')."""
    return raw.groupBy(
        utc_day("hour_ts").alias("day"), "app_id", F.substring_index("content", "/", 1).alias("category")
    ).agg(F.sum("cnt").alias("total"), F.count(F.lit(1)).alias("lines"))


def app_hourly_totals(raw: DataFrame) -> DataFrame:
    """Per (hour_ts, app_id): total, lines and distinct names."""
    return raw.groupBy("hour_ts", "app_id").agg(
        F.sum("cnt").alias("total"), F.count(F.lit(1)).alias("lines"), F.countDistinct("content").alias("names")
    )


def daily_cardinality(raw: DataFrame) -> DataFrame:
    """Exact distinct names per (UTC day, app_id)."""
    return raw.groupBy(utc_day("hour_ts").alias("day"), "app_id").agg(F.countDistinct("content").alias("names"))


def daily_top_k(raw: DataFrame, k: int = 3) -> DataFrame:
    """Plain per-day top-k names per application by summed count, ranked 1..k."""
    daily = raw.groupBy(utc_day("hour_ts").alias("day"), *KEY).agg(F.sum("cnt").alias("total"))
    return plain_top_k(daily, k, ["day", "app_id"], "total").select("day", "app_id", "content", "total", "rank")


def latest_archived(archive: DataFrame) -> DataFrame:
    """Per (app_id, content), the rows with the largest insert_ts, combined.

    cnt sums those rows, last_ts and mark take their largest values. Two
    aggregates, both combined map-side: per (key, insert_ts) first, then the
    entry with the largest insert_ts per key, so repeated rows of one key never
    gather in one task.
    """
    per_insert = archive.groupBy(*KEY, "insert_ts").agg(
        F.sum("cnt").alias("cnt"), F.max("last_ts").alias("last_ts"), F.max("mark").alias("mark")
    )
    latest = per_insert.groupBy(*KEY).agg(F.max(F.struct("insert_ts", "cnt", "last_ts", "mark")).alias("_l"))
    return latest.select(
        *KEY,
        F.col("_l.cnt").alias("cnt"),
        F.col("_l.last_ts").alias("last_ts"),
        F.col("_l.insert_ts").alias("insert_ts"),
        F.col("_l.mark").alias("mark"),
    )
