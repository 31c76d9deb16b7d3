"""Archive lines: ``app_id TAB metric TAB count TAB last_seen TAB insert_time TAB mark``.

Lines must have exactly six fields; others are dropped. Fields are not trimmed:
the four numbers must be signed 32-bit integers exactly as written, else the
line is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.functions.text import field, parse_int32, split_tabs

ARCHIVE_FIELDS = 6


def classify_archive_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and a rejection reason (null if valid)."""
    f = F.col("_f")
    nums = {"cnt": 2, "last_ts": 3, "insert_ts": 4, "mark": 5}
    df = lines.withColumn("_f", split_tabs("line"))
    for name, i in nums.items():
        df = df.withColumn(name, parse_int32(field(f, i)))
    bad = F.lit(False)
    for name in nums:
        bad = bad | F.col(name).isNull()
    return (
        df.withColumn("reason", F.when(F.size(f) != ARCHIVE_FIELDS, F.lit("arity")).when(bad, F.lit("count")))
        .withColumn("app_id", field(f, 0))
        .withColumn("content", field(f, 1))
        .withColumn("mark", F.col("mark").cast("int"))
    )


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Valid archive rows: ``hour_ts, app_id, content, cnt, last_ts, insert_ts, mark``."""
    return (
        classify_archive_lines(lines)
        .where(F.col("reason").isNull())
        .select("hour_ts", "app_id", "content", "cnt", "last_ts", "insert_ts", "mark")
    )


def quarantine_archive_lines(lines: DataFrame) -> DataFrame:
    """Six-field archive lines with a malformed number."""
    return classify_archive_lines(lines).where(F.col("reason") == "count").select("hour_ts", "line", "reason")
