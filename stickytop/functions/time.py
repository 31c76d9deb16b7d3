"""Time helpers that give the same answer whatever the session time zone is.

Tables carry instants (``timestamp``) and text records carry epoch seconds.
Hours, days and months are always taken in UTC unless a zone is passed, so
these helpers work on epoch seconds and zone-free timestamps instead of relying
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

# Layout of readable times in the serving table: two-digit 24-hour fields.
SERVING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch(ts: Column | str) -> Column:
    """Epoch seconds of an instant."""
    return F.unix_seconds(_col(ts))


def from_epoch(seconds: Column | str) -> Column:
    """Instant (``timestamp``) from epoch seconds."""
    return F.timestamp_seconds(_col(seconds))


def floor_hour(ts: Column | str) -> Column:
    """Instant floored to the UTC hour."""
    return F.timestamp_seconds(F.floor(epoch(ts) / HOUR) * HOUR)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch(ts) / DAY).cast("int"))


def utc_wall_clock(seconds: Column | str) -> Column:
    """Zone-free timestamp holding the UTC wall-clock time of epoch seconds."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds), origin)


def format_epoch(seconds: Column | str, tz: str = "UTC", fmt: str = SERVING_TIME_FORMAT) -> Column:
    """Format epoch seconds as wall-clock text in time zone ``tz``."""
    wall = utc_wall_clock(seconds)
    if tz != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    return F.date_format(wall, fmt)


def month_key(ts: Column | str) -> Column:
    """``yyyyMM`` of an instant in UTC."""
    return format_epoch(epoch(ts), "UTC", "yyyyMM")


def to_epoch(value: str | int | _dt.datetime) -> int:
    """Epoch seconds of a UTC time given as text, a datetime or seconds."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp())


def hour_floor_epoch(value: str | int | _dt.datetime) -> int:
    """Epoch seconds of a UTC time floored to the hour."""
    s = to_epoch(value)
    return s - s % HOUR
