"""Daily application log lines: ``date TAB app_id TAB f2 TAB f3 TAB f4 TAB f5``.

Trailing empty fields (trailing tabs) are removed before the fields are
counted, so a six-field line followed by tabs is kept while a five-field line
with a trailing tab is dropped. Fields stay untrimmed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.functions.text import field, split_tabs_dropping_trailing

LOG_FIELDS = ("log_date", "app_id", "f2", "f3", "f4", "f5")


def parse_daily_log(lines: DataFrame) -> DataFrame:
    """Kept log rows with all six fields as text."""
    f = F.col("_f")
    return (
        lines.withColumn("_f", split_tabs_dropping_trailing("line"))
        .where(F.size(f) == len(LOG_FIELDS))
        .select(*[field(f, i).alias(name) for i, name in enumerate(LOG_FIELDS)])
    )


def read_daily_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read daily log text files; a comma-separated string names several paths."""
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    return parse_daily_log(spark.read.text(paths).withColumnRenamed("value", "line"))
