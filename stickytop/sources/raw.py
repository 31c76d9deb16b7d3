"""Raw metric lines: ``app_id TAB metric TAB count``, one file per hour.

A line is kept when it has exactly three tab-separated fields (empty fields
count) and its untrimmed metric name is shorter than the name limit in UTF-16
code units. Fields are then trimmed of U+0000-U+0020 and the count must be a
signed 32-bit decimal integer. Lines failing the first two checks are dropped
by the service; lines failing the count check are quarantined with a reason,
so a bad number never silently disappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stickytop.config import MAX_NAME_LEN
from stickytop.functions.text import control_trim, field, parse_int32, split_tabs, utf16_length

RAW_FIELDS = 3


def _reason(lines: DataFrame, max_len: int) -> tuple[DataFrame, dict[str, Column]]:
    fields = split_tabs("line")
    df = lines.withColumn("_f", fields)
    name = field(F.col("_f"), 1)
    count = parse_int32(control_trim(field(F.col("_f"), 2)))
    reason = (
        F.when(F.size("_f") != RAW_FIELDS, F.lit("arity"))
        .when(utf16_length(name) >= max_len, F.lit("name_length"))
        .when(count.isNull(), F.lit("count"))
    )
    cols = {
        "app_id": control_trim(field(F.col("_f"), 0)),
        "content": control_trim(name),
        "cnt": count,
    }
    return df.withColumn("reason", reason), cols


def classify_raw_lines(lines: DataFrame, max_len: int = MAX_NAME_LEN) -> DataFrame:
    """Every input line with its parsed fields and a rejection reason (null if valid).

    Reasons, checked in order: ``arity`` (not exactly 3 fields), ``name_length``
    (untrimmed name of ``max_len`` or more UTF-16 units), ``count`` (trimmed count
    not a signed 32-bit integer).
    """
    df, cols = _reason(lines, max_len)
    return df.select(*[c for c in lines.columns], "reason", *[v.alias(k) for k, v in cols.items()])


def parse_raw_lines(lines: DataFrame, max_len: int = MAX_NAME_LEN) -> DataFrame:
    """Valid raw rows: ``hour_ts, app_id, content, cnt`` (repeats kept)."""
    df, cols = _reason(lines, max_len)
    return df.where(F.col("reason").isNull()).select(
        "hour_ts", cols["app_id"].alias("app_id"), cols["content"].alias("content"), cols["cnt"].alias("cnt")
    )


def quarantine_raw_lines(lines: DataFrame, max_len: int = MAX_NAME_LEN) -> DataFrame:
    """Rejected raw lines, unchanged, with the first failing check as ``reason``."""
    df, _ = _reason(lines, max_len)
    return df.where(F.col("reason").isNotNull()).select("hour_ts", "file", "line", "reason")


def strict_raw_lines(lines: DataFrame, max_len: int = MAX_NAME_LEN) -> DataFrame:
    """Valid raw rows, failing the job on a malformed count.

    Lines with the wrong field count or an over-long name are dropped silently;
    a line that passes both but carries a bad count raises an error.
    """
    df, cols = _reason(lines, max_len)
    checked = F.when(
        F.col("reason") == "count", F.raise_error(F.concat(F.lit("malformed count in raw line: "), F.col("line")))
    ).otherwise(cols["cnt"])
    return df.where(F.col("reason").isNull() | (F.col("reason") == "count")).select(
        "hour_ts", cols["app_id"].alias("app_id"), cols["content"].alias("content"), checked.cast("long").alias("cnt")
    )
