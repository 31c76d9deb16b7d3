"""Top-K snapshot lines: ``app_id TAB metric TAB count TAB last_seen TAB update_time``.

Lines must have exactly five fields; others are dropped. The first four fields
are trimmed of U+0000-U+0020; count and last-seen must be signed 32-bit
integers, else the line is quarantined. The fifth field must exist but is not
interpreted. Snapshot names are not length-limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.functions.text import control_trim, field, parse_int32, split_tabs

SNAPSHOT_FIELDS = 5


def _parsed(lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    return (
        lines.withColumn("_f", split_tabs("line"))
        .withColumn("cnt", parse_int32(control_trim(field(f, 2))))
        .withColumn("last_ts", parse_int32(control_trim(field(f, 3))))
        .withColumn(
            "reason",
            F.when(F.size(f) != SNAPSHOT_FIELDS, F.lit("arity")).when(
                F.col("cnt").isNull() | F.col("last_ts").isNull(), F.lit("count")
            ),
        )
        .withColumn("app_id", control_trim(field(f, 0)))
        .withColumn("content", control_trim(field(f, 1)))
    )


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Valid snapshot rows: ``hour_ts, app_id, content, cnt, last_ts``."""
    return _parsed(lines).where(F.col("reason").isNull()).select("hour_ts", "app_id", "content", "cnt", "last_ts")


def quarantine_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Five-field snapshot lines whose count or last-seen is not an integer."""
    return _parsed(lines).where(F.col("reason") == "count").select("hour_ts", "line", "reason")
