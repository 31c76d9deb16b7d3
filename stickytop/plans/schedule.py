"""Scheduled runs: what an hourly launcher does, as one call.

A run started at time T processes the hour before T's hour and takes as state
the snapshot the previous run wrote for the hour before that. Raw lines come
from a Parquet line table or from hourly text folders (``<root>/yyyyMMddHH``
or ``<root>/yyyyMMdd/HH``).
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.config import DEFAULT_K, DOC_TYPE, INDEX_PREFIX, TTL_SECONDS
from stickytop.plans.hourly import HourOutputs, run_hour
from stickytop.plans.indexing import index_archive
from stickytop.sinks.files import HOUR_PARTITION, hour_folder, hour_label
from stickytop.sources.hours import RunHours, resolve_run_hours, scan_hour
from stickytop.sources.tables import read_hourly_text


def raw_hour_lines(spark: SparkSession, raw_source: str, hours: RunHours, layout: str = "yyyyMMddHH") -> DataFrame:
    """The input hour's raw lines from a Parquet line table or hourly text folders."""
    if raw_source.rstrip("/").endswith(".parquet"):
        return scan_hour(spark.read.parquet(raw_source), hours.input_hour)
    return read_hourly_text(spark, os.path.join(raw_source, hours.label("input", layout)))


def previous_snapshot(
    spark: SparkSession, out_root: str, hours: RunHours, fmt: str = "parquet", cold_start: bool = False,
    out_layout: str = HOUR_PARTITION,
) -> DataFrame | None:
    """The snapshot the previous run wrote.

    A missing one is an error, because going on would forget every current
    member; with ``cold_start`` the run begins from nothing instead.
    """
    folder = hour_folder(f"{out_root.rstrip('/')}/snapshot", hours.state_hour, out_layout)
    try:
        if fmt == "text":
            return read_hourly_text(spark, f"{folder}/*").select("hour_ts", "line")
        return spark.read.parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        if cold_start:
            return None
        raise FileNotFoundError(f"no snapshot in {folder}; run the hour before, or ask for a cold start") from err


def run_scheduled_hour(
    spark: SparkSession,
    raw_source: str,
    out_root: str,
    run_time: str | int | _dt.datetime,
    k: int = DEFAULT_K,
    ttl: int = TTL_SECONDS,
    serving_url: str | None = None,
    serving_table: str = "metric_topk",
    fmt: str = "parquet",
    layout: str = "yyyyMMddHH",
    cold_start: bool = False,
    serving_properties: dict[str, str] | None = None,
    out_layout: str = HOUR_PARTITION,
    **settings,
) -> HourOutputs:
    """Run the hour a launcher started at ``run_time`` processes, chaining state.

    ``layout`` is that of the raw folders, ``out_layout`` that of the outputs. The
    other ``settings`` are those of ``run_hour``, such as ``max_len`` or ``serving_names``.
    """
    hours = resolve_run_hours(run_time)
    lines = raw_hour_lines(spark, raw_source, hours, layout)
    state = previous_snapshot(spark, out_root, hours, fmt, cold_start, out_layout)
    return run_hour(
        lines, state, hours.input_hour, out_root, k, ttl, serving_url, serving_table, fmt=fmt, serving_properties=serving_properties, layout=out_layout, **settings
    )


def run_scheduled_index(
    spark: SparkSession,
    archive_root: str,
    store: str,
    run_time: str | int | _dt.datetime,
    prefix: str = INDEX_PREFIX,
    doc_type: str = DOC_TYPE,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Load the archive hour a run at ``run_time`` processed into its monthly index."""
    hours = resolve_run_hours(run_time)
    folder = hour_folder(archive_root, hours.input_hour)
    lines = read_hourly_text(spark, f"{folder}/*")
    filed = lines.withColumn("hour_ts", F.timestamp_seconds(F.lit(hours.input_hour)))
    index_archive(filed, store, prefix, doc_type, batch=hour_label(hours.input_hour), fmt=fmt, options=options)
