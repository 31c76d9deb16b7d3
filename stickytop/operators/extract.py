"""Daily-log extracts and totals.

The log's app_id is text that may carry leading zeros, so applications are
matched by numeric value: ``0500017`` is application 500017.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.functions.text import INT_LITERAL, parse_int32


def with_app_num(log: DataFrame) -> DataFrame:
    """Add ``app_num``: app_id read as a signed 32-bit integer (null if it is not one)."""
    return log.withColumn("app_num", parse_int32("app_id"))


def filter_app(log: DataFrame, app: int) -> DataFrame:
    """Rows whose app_id equals ``app`` numerically."""
    return with_app_num(log).where(F.col("app_num") == app).drop("app_num")


def quarantine_app_ids(log: DataFrame) -> DataFrame:
    """Rows whose app_id is not an integer."""
    return with_app_num(log).where(F.col("app_num").isNull()).drop("app_num")


def filter_date_prefix(log: DataFrame, prefix: str) -> DataFrame:
    """Rows whose log_date starts with ``prefix`` (text comparison)."""
    return log.where(F.col("log_date").startswith(prefix))


def project_log(log: DataFrame) -> DataFrame:
    """Keep log_date, app_id, f3 and f4."""
    return log.select("log_date", "app_id", "f3", "f4")


def month_by_app(log: DataFrame, prefix: str) -> DataFrame:
    """One month's rows of every application with a numeric app_id, keyed by app_num."""
    return (
        with_app_num(filter_date_prefix(log, prefix))
        .where(F.col("app_num").isNotNull())
        .select("app_num", "log_date", "app_id", "f3", "f4")
    )


def monthly_totals(log: DataFrame) -> DataFrame:
    """Per (app_num, month): rows and 64-bit sum of f3, over rows with numeric app_id and f3."""
    f3 = F.when(F.col("f3").rlike(INT_LITERAL), F.col("f3").try_cast("long"))
    df = with_app_num(log).where(F.col("app_num").isNotNull() & f3.isNotNull())
    return df.groupBy("app_num", F.substring("log_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(f3).alias("f3_total")
    )
