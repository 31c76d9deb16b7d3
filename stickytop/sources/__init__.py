"""Readers and parsers for the service's inputs."""

from stickytop.sources.archive import parse_archive_lines, quarantine_archive_lines
from stickytop.sources.daily_log import parse_daily_log, read_daily_log_text
from stickytop.sources.hours import RunHours, resolve_run_hours, scan_hour
from stickytop.sources.raw import classify_raw_lines, parse_raw_lines, quarantine_raw_lines, strict_raw_lines
from stickytop.sources.snapshot import parse_snapshot_lines, quarantine_snapshot_lines
from stickytop.sources.tables import read_hourly_text, read_table, table_path

__all__ = [
    "RunHours",
    "classify_raw_lines",
    "parse_archive_lines",
    "parse_daily_log",
    "parse_raw_lines",
    "parse_snapshot_lines",
    "quarantine_archive_lines",
    "quarantine_raw_lines",
    "quarantine_snapshot_lines",
    "read_daily_log_text",
    "read_hourly_text",
    "read_table",
    "resolve_run_hours",
    "scan_hour",
    "strict_raw_lines",
    "table_path",
]
