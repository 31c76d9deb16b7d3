"""Reports over the raw metric history, the snapshot and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stickytop.jobs.documents import stored_docs
from stickytop.jobs.hourly import hour_raw_rows, raw_rows, snapshot_rows
from stickytop.jobs.schedule import REPLAY_FIRST_HOUR, REPLAY_LAST_HOUR, STEP_HOUR, WEEKS_UNTIL
from stickytop.config import DEFAULT_K, TTL_SECONDS
from stickytop.operators import aggregates as agg
from stickytop.operators import approx, audit, timeseries
from stickytop.operators.documents import parse_documents
from stickytop.operators.joins import hour_totals, join_state
from stickytop.operators.merge import expire_state
from stickytop.operators.summaries import SUMMARY_SCHEMA, daily_summaries, heaviest_names
from stickytop.operators.templates import template_totals
from stickytop.session import scratch_path
from stickytop.sources import parse_archive_lines, parse_snapshot_lines, read_table


def hourly_metric_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Totals and line counts per filed hour, application and metric name."""
    return agg.hourly_metric_totals(raw_rows(spark, tables))


def sum_and_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of all valid raw counts and how many there are."""
    return agg.sum_and_count(raw_rows(spark, tables))


def triple_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid raw row with its count multiplied by three."""
    return agg.multiply(raw_rows(spark, tables), "cnt", 3, "cnt3")


def _join(spark: SparkSession, tables: str, how: str) -> DataFrame:
    totals = hour_totals(hour_raw_rows(spark, tables, STEP_HOUR))
    state = expire_state(snapshot_rows(spark, tables), STEP_HOUR, TTL_SECONDS)
    return join_state(totals, state, how)


def join_inner_state_job(spark: SparkSession, tables: str) -> DataFrame:
    """The step hour's totals matched with live snapshot rows."""
    return _join(spark, tables, "inner")


def join_left_state_job(spark: SparkSession, tables: str) -> DataFrame:
    """The step hour's totals, with live snapshot rows where they match."""
    return _join(spark, tables, "left")


def join_right_state_job(spark: SparkSession, tables: str) -> DataFrame:
    """Live snapshot rows, with the step hour's totals where they match."""
    return _join(spark, tables, "right")


def top_words_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent metric names over all raw lines."""
    return agg.top_words(raw_rows(spark, tables), 20)


def metric_name_templates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Volume of metric names grouped by template, so that names with ids in them count together."""
    return template_totals(raw_rows(spark, tables))


def weekly_top_from_summaries_job(spark: SparkSession, tables: str) -> DataFrame:
    """The heaviest names of every week, from stored daily summaries alone."""
    path = scratch_path(spark, "daily-summaries")
    daily_summaries(raw_rows(spark, tables)).write.partitionBy("day").parquet(path)
    return heaviest_names(spark.read.schema(SUMMARY_SCHEMA).parquet(path), WEEKS_UNTIL)


def top_word_by_name_job(spark: SparkSession, tables: str) -> DataFrame:
    """The word count of the greatest metric name."""
    return agg.top_word_by_name(raw_rows(spark, tables))


def hot_app_share_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten applications with most raw lines and their share of all lines."""
    return agg.app_shares(raw_rows(spark, tables), 10)


def metric_name_hygiene_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per application, raw lines with padded, empty, over-long or non-ASCII names."""
    return agg.name_hygiene(read_table(spark, tables, "metric_lines"))


def metric_category_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily totals per application and metric family."""
    return agg.category_totals(raw_rows(spark, tables))


def app_hourly_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly volume per application."""
    return agg.app_hourly_totals(raw_rows(spark, tables))


def metric_cardinality_per_app_day_job(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct metric names per application and day."""
    return agg.daily_cardinality(raw_rows(spark, tables))


def daily_top_k_job(spark: SparkSession, tables: str) -> DataFrame:
    """Plain daily top-3 metric names per application."""
    return agg.daily_top_k(raw_rows(spark, tables), 3)


def hour_over_hour_change_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each (app, name, hour) total with the previous hour's total and the change."""
    totals = agg.hourly_metric_totals(raw_rows(spark, tables))
    return timeseries.hour_over_hour(totals).select(
        "hour_ts", "app_id", "content", "total", "prev_total", "delta"
    )


def rolling_24h_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sliding 24-hour totals per application at each hour it reported."""
    return timeseries.rolling_totals(raw_rows(spark, tables), 24)


def app_activity_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silences of a day or more per application."""
    return timeseries.activity_gaps(raw_rows(spark, tables), 24)


def new_metric_names_per_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    """Metric names each application reports for the first time, per hour."""
    return timeseries.first_seen_counts(raw_rows(spark, tables))


def hourly_total_anomalies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Application-hours far outside the previous 24 hours' range."""
    return timeseries.hourly_anomalies(raw_rows(spark, tables), REPLAY_FIRST_HOUR, REPLAY_LAST_HOUR)


def explain_hourly_anomalies_job(spark: SparkSession, tables: str) -> DataFrame:
    """The three names that moved each abnormal application-hour most."""
    return timeseries.anomaly_drivers(raw_rows(spark, tables), REPLAY_FIRST_HOUR, REPLAY_LAST_HOUR)


def forecast_app_hourly_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day hourly totals per application: the last week's median with a 10-90% band."""
    return timeseries.seasonal_forecast(raw_rows(spark, tables), REPLAY_FIRST_HOUR, REPLAY_LAST_HOUR)


def approx_distinct_metrics_per_app_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct metric names per application and day."""
    return approx.approx_daily_cardinality(raw_rows(spark, tables))


def approx_count_quantiles_per_app_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, p90 and p99 of the per-line count per application."""
    return approx.count_quantiles(raw_rows(spark, tables))


def heavy_hitter_metrics_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    """Metric names carrying at least 1% of their application's positive volume."""
    return approx.heavy_hitters(raw_rows(spark, tables), 0.01)


def archive_latest_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """The most recently archived count of every application and metric."""
    archive = parse_archive_lines(read_table(spark, tables, "archive_lines"))
    return agg.latest_archived(archive).select("app_id", "content", "cnt", "last_ts", "insert_ts", "mark")


def archive_snapshot_consistency_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored snapshots checked against the archives of the same hours."""
    archive = parse_archive_lines(read_table(spark, tables, "archive_lines"))
    lines = read_table(spark, tables, "snapshot_lines").select("hour_ts", "line").union(read_table(spark, tables, "topk_state").select("hour_ts", "line"))
    return audit.snapshot_consistency(archive, parse_snapshot_lines(lines), DEFAULT_K)


def metric_history_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly totals per application and metric from indexed documents and archives."""
    archive = parse_archive_lines(read_table(spark, tables, "archive_lines"))
    return audit.history_totals(parse_documents(stored_docs(spark, tables)), archive)
