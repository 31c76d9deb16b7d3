"""Loading the service's inputs.

Every table is read by name from a folder of Parquet files
(``<folder>/<name>.parquet``). Hourly text folders as written by collectors
(``<root>/yyyyMMddHH/`` or ``<root>/yyyyMMdd/HH/``) can be read with
``read_hourly_text``, which yields the same ``hour_ts, file, line`` shape as
the Parquet line tables, so every parser below accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the service by name."""
    return spark.read.parquet(table_path(folder, name))


def read_hourly_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read hour-partitioned text files into ``hour_ts, file, line``.

    The hour comes from the folder path: either one ``yyyyMMddHH`` folder
    (optionally named ``hour=yyyyMMddHH``) or a ``yyyyMMdd/HH`` pair. Lines are read verbatim, with no quoting rules, as the
    files are not CSV.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(paths).withColumn("_path", F.col("_metadata.file_path"))
    compact = F.regexp_extract("_path", r"/(?:hour=)?(\d{10})/[^/]+$", 1)
    split_day = F.regexp_extract("_path", r"/(\d{8})/(\d{2})/[^/]+$", 1)
    split_hour = F.regexp_extract("_path", r"/(\d{8})/(\d{2})/[^/]+$", 2)
    stamp = F.when(compact != "", compact).otherwise(F.concat(split_day, split_hour))
    hour_ts = F.to_timestamp(F.concat(stamp, F.lit("+0000")), "yyyyMMddHHZ")
    return df.select(
        hour_ts.alias("hour_ts"),
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("file"),
        F.col("value").alias("line"),
    )
