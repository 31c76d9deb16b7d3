"""Combining the many small files of hour folders into one file for each hour.

A table folder holds ``hour=yyyyMMddHH`` folders with any number of Parquet
files, also in folders of their own. Combined files replace them in three steps,
each of which is complete before the next begins:

1. every hour with more than one file is written as a single file beside the table;
2. a record names that copy as the one to trust;
3. the hours' folders are overwritten from it, and the record is closed.

Stopped before step 2, nothing has happened to the table. Stopped after it, the
next run finds the open record and finishes step 3 first, so no line is ever
lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "copy string, entry long, open boolean"


def read_hour_files(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All rows under the hour folders, whatever files they lie in, with ``hour`` and ``path``."""
    path = F.col("_metadata.file_path")
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(root)
    return rows.select("*", F.regexp_extract(path, r"/hour=(\d{10})/", 1).alias("hour"), path.alias("path"))


def count_files(rows: DataFrame) -> DataFrame:
    """``hour, files, lines`` of what ``read_hour_files`` returns; a task adds up its files first."""
    return rows.groupBy("hour", "path").agg(F.count(F.lit(1)).alias("lines")).groupBy("hour").agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))


def combine_hours(spark: SparkSession, root: str, schema: StructType | str, stop_after: str | None = None) -> list[str]:
    """Give every hour under ``root`` a single file; returns the hours that had several.

    Rows stay as they are, in any order. ``stop_after`` (``copy`` or ``record``) ends
    the run after that step, as an interruption would.
    """
    root = root.rstrip("/")
    side = f"{root}-combined"
    entry, unfinished = _open_copy(spark, side)
    if unfinished is not None:
        _replace_hours(spark, root, unfinished, schema)
        entry = _record(spark, side, entry, unfinished, False)
    rows = read_hour_files(spark, root, schema)
    hours = sorted(r.hour for r in count_files(rows).where("files > 1").collect())
    if not hours:
        return []
    copy = f"{side}/copy-{uuid.uuid4().hex[:12]}"
    _write_single_files(rows.where(F.col("hour").isin(hours)).drop("path"), copy, len(hours))
    if stop_after == "copy":
        return hours
    entry = _record(spark, side, entry, copy, True)
    if stop_after == "record":
        return hours
    _replace_hours(spark, root, copy, schema)
    _record(spark, side, entry, copy, False)
    return hours


def _write_single_files(rows: DataFrame, path: str, hours: int, **options: str) -> None:
    """One file for each hour: an hour's rows all go to one task, which only passes them on."""
    rows.repartition(hours, "hour").write.mode("overwrite").options(maxRecordsPerFile="0", **options).partitionBy("hour").parquet(path)


def _replace_hours(spark: SparkSession, root: str, copy: str, schema: StructType | str) -> None:
    rows = read_hour_files(spark, copy, schema).drop("path")
    hours = rows.select("hour").distinct().count()
    _write_single_files(rows, root, hours, partitionOverwriteMode="dynamic")


def _open_copy(spark: SparkSession, side: str) -> tuple[int, str | None]:
    """Number of the newest record, and its copy if that hasn't replaced the small files yet."""
    try:
        newest = spark.read.schema(_RECORD).parquet(f"{side}/records").agg(F.max(F.struct("entry", "copy", "open"))).first()[0]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        newest = None
    return (0, None) if newest is None else (newest.entry, newest.copy if newest.open else None)


def _record(spark: SparkSession, side: str, entry: int, copy: str, is_open: bool) -> int:
    row = spark.range(0, 1, 1, 1).select(F.lit(copy).alias("copy"), F.lit(entry + 1).cast("long").alias("entry"), F.lit(is_open).alias("open"))
    row.write.mode("append").parquet(f"{side}/records")
    return entry + 1
