"""Daily-log extracts: one application's month into a fixed number of files,
or one month of every application split into a folder per application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.config import EXTRACT_FILES
from stickytop.operators.extract import filter_app, filter_date_prefix, month_by_app, project_log, quarantine_app_ids
from stickytop.sinks.files import read_partitioned_text, tsv_line, write_tsv

EXTRACT_COLUMNS = ["log_date", "app_id", "f3", "f4"]


def extract_app_month(log: DataFrame, app: int, prefix: str) -> DataFrame:
    """Rows of application ``app`` (numeric match) whose date starts with ``prefix``."""
    return project_log(filter_app(filter_date_prefix(log, prefix), app))


def write_app_month(log: DataFrame, app: int, prefix: str, dest: str, files: int = EXTRACT_FILES) -> tuple[str, str]:
    """Write the extract as 4-field TSV in exactly ``files`` files; some are
    empty if there are fewer rows. Non-numeric app ids of the month go to
    ``<dest>-quarantine``. Returns both paths."""
    month = filter_date_prefix(log, prefix)
    write_tsv(project_log(filter_app(month, app)), dest, EXTRACT_COLUMNS, files=files)
    quarantine = f"{dest.rstrip('/')}-quarantine"
    write_tsv(quarantine_app_ids(month), quarantine, list(log.columns))
    return dest, quarantine


def read_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read tab-separated lines back into named text columns."""
    f = F.split("value", "\t", -1)
    return spark.read.text(path).select(*[F.get(f, i).alias(c) for i, c in enumerate(columns)])


def write_month_by_app(log: DataFrame, prefix: str, dest: str) -> str:
    """Write one month of every application, one folder ``app_num=<n>`` per app.

    An application's rows are brought together first, so that each folder gets
    one file, or several for a very large application."""
    rows = month_by_app(log, prefix)
    lines = rows.select("app_num", tsv_line(EXTRACT_COLUMNS)).hint("rebalance", "app_num")
    lines.write.mode("overwrite").partitionBy("app_num").text(dest)
    return dest


def read_month_by_app(spark: SparkSession, dest: str) -> DataFrame:
    f = F.split("value", "\t", -1)
    return read_partitioned_text(spark, dest, "app_num").select(
        F.col("app_num").cast("long").alias("app_num"), *[F.get(f, i).alias(c) for i, c in enumerate(EXTRACT_COLUMNS)]
    )
