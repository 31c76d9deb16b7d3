"""Jobs over the metric event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stickytop.jobs.hourly import raw_rows
from stickytop.operators.events import dedupe_events, late_event_report, reconcile
from stickytop.sources import read_table


def events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "metric_events")


def dedupe_events_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each metric point once: the earliest-received copy."""
    return dedupe_events(events(spark, tables))


def late_event_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Late arrivals per event hour."""
    return late_event_report(events(spark, tables))


def reconcile_events_vs_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream deliveries against validated raw files, per arrival hour and application."""
    return reconcile(events(spark, tables), raw_rows(spark, tables))
