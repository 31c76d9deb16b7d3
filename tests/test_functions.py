"""Column helpers: integer literals, trimming, UTF-16 length, field splits and
UTC time handling under a non-UTC session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stickytop.functions import (
    control_trim,
    format_epoch,
    month_key,
    parse_int32,
    split_tabs,
    split_tabs_dropping_trailing,
    utc_day,
    utf16_length,
)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "text,value",
    [
        ("7", 7),
        ("+07", 7),
        ("-0", 0),
        ("000000000000012", 12),
        ("-2147483648", -2147483648),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("99999999999999999999", None),
        ("1.0", None),
        ("12.0", None),
        ("n/a", None),
        (" 5", None),
        ("5\r", None),
        ("12\n", None),
        ("+-1", None),
        ("", None),
        ("١٢", None),
    ],
)
def test_parse_int32(spark, text, value):
    assert one(spark, parse_int32("s"), text) == value


def test_control_trim_and_length(spark):
    assert one(spark, control_trim("s"), "\x00\t a b \r\n") == "a b"
    assert one(spark, control_trim("s"), " x ") == " x "
    assert one(spark, utf16_length("s"), "\U0001F600\U0001F600x") == 5
    assert one(spark, utf16_length("s"), "指标") == 2


def test_splits(spark):
    assert one(spark, split_tabs("s"), "a\t\tb\t") == ["a", "", "b", ""]
    assert one(spark, split_tabs("s"), "") == [""]
    assert one(spark, split_tabs_dropping_trailing("s"), "a\tb\t\t") == ["a", "b"]


def test_time_helpers_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert one(spark, format_epoch("s"), 1748822400, "s long") == "2025-06-02 00:00:00"
        assert one(spark, format_epoch("s", "Asia/Shanghai"), 1748822400, "s long") == "2025-06-02 08:00:00"
        ts = F.timestamp_seconds(F.col("s"))
        assert str(one(spark, utc_day(ts), 1748822399, "s long")) == "2025-06-01"
        assert one(spark, month_key(ts), 1748735999, "s long") == "202505"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
