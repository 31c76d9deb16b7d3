"""Resolving which hour a scheduled run processes, and selecting it.

A run started at time T processes the hour before the one T falls in; the
previous snapshot it reads is the hour before that. Selecting an hour filters
on the ``hour_ts`` column, which prunes partitions of a table partitioned by
hour and is pushed into the Parquet scan otherwise.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.functions.time import HOUR, hour_floor_epoch


@dataclass(frozen=True)
class RunHours:
    """Hours, as epoch seconds, that one scheduled run touches."""

    run_ts: int
    input_hour: int
    state_hour: int

    def label(self, which: str = "input", layout: str = "yyyyMMddHH") -> str:
        """Folder name of an hour in the compact or the day/hour layout."""
        t = _dt.datetime.fromtimestamp(getattr(self, f"{which}_hour"), _dt.timezone.utc)
        return t.strftime("%Y%m%d%H") if layout == "yyyyMMddHH" else t.strftime("%Y%m%d/%H")


def resolve_run_hours(run_time: str | int | _dt.datetime) -> RunHours:
    """Input hour = run time floored to the hour minus one hour; state hour minus two."""
    floor = hour_floor_epoch(run_time)
    return RunHours(run_ts=floor, input_hour=floor - HOUR, state_hour=floor - 2 * HOUR)


def scan_hour(table: DataFrame, hour_epoch: int, column: str = "hour_ts") -> DataFrame:
    """Rows of one hour, unchanged."""
    return table.where(F.col(column) == F.timestamp_seconds(F.lit(hour_epoch)))
