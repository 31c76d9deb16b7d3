"""Daily-log extract and total jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stickytop.jobs.schedule import EXTRACT_APP, EXTRACT_MONTH
from stickytop.operators.extract import monthly_totals
from stickytop.plans.extract import EXTRACT_COLUMNS, read_month_by_app, read_tsv, write_app_month, write_month_by_app
from stickytop.session import scratch_path
from stickytop.sources import parse_daily_log, read_table


def log_rows(spark: SparkSession, tables: str) -> DataFrame:
    return parse_daily_log(read_table(spark, tables, "app_daily_log"))


def extract_app_month_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write one application's month as 4-field TSV in five files; return the lines read back."""
    dest = scratch_path(spark, "extract")
    write_app_month(log_rows(spark, tables), EXTRACT_APP, EXTRACT_MONTH, dest)
    return read_tsv(spark, dest, EXTRACT_COLUMNS)


def extract_month_by_app_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write one month of every application, a folder per application; read it back."""
    dest = scratch_path(spark, "extract-by-app")
    write_month_by_app(log_rows(spark, tables), EXTRACT_MONTH, dest)
    return read_month_by_app(spark, dest)


def daily_log_monthly_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly row counts and f3 totals per application."""
    return monthly_totals(log_rows(spark, tables))
