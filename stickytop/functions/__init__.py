"""Reusable column expressions: text fields, integer parsing and UTC time."""

from stickytop.functions.text import (
    INT32_MAX,
    INT32_MIN,
    TRIM_CHARS,
    control_trim,
    field,
    has_non_ascii,
    is_int32,
    parse_int32,
    split_tabs,
    split_tabs_dropping_trailing,
    utf16_length,
)
from stickytop.functions.time import (
    DAY,
    HOUR,
    SERVING_TIME_FORMAT,
    epoch,
    floor_hour,
    format_epoch,
    from_epoch,
    hour_floor_epoch,
    month_key,
    to_epoch,
    utc_day,
    utc_wall_clock,
)

__all__ = [
    "DAY",
    "HOUR",
    "INT32_MAX",
    "INT32_MIN",
    "SERVING_TIME_FORMAT",
    "TRIM_CHARS",
    "control_trim",
    "epoch",
    "field",
    "floor_hour",
    "format_epoch",
    "from_epoch",
    "has_non_ascii",
    "hour_floor_epoch",
    "is_int32",
    "month_key",
    "parse_int32",
    "split_tabs",
    "split_tabs_dropping_trailing",
    "to_epoch",
    "utc_day",
    "utc_wall_clock",
    "utf16_length",
]
