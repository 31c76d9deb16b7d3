"""Retention of the hour-partitioned raw, archive and snapshot tables.

A sweep run at time T removes every hour at or before floor(T) - 24 hours from
each table. It always returns a report of what it removes (table, hour, rows,
malformed lines included); with ``dry_run`` (the default) it removes nothing.
Removal drops the hour partitions through the catalog
(``ALTER TABLE ... DROP PARTITION``), so the catalog deletes a managed table's
files and later hours stay intact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.config import RETENTION_HOURS
from stickytop.functions.time import HOUR, epoch, format_epoch, hour_floor_epoch
from stickytop.session import checkpoint_root


def retention_cutoff(run_time: str | int | _dt.datetime, hours: int = RETENTION_HOURS) -> int:
    """Epoch seconds of the newest hour to remove."""
    return hour_floor_epoch(run_time) - hours * HOUR


def retention_report(tables: dict[str, DataFrame], cutoff: int) -> DataFrame:
    """Per (table_name, hour_ts) at or before ``cutoff``: the hour's row count."""
    parts = [
        df.where(F.col("hour_ts") <= F.timestamp_seconds(F.lit(cutoff)))
        .groupBy("hour_ts")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "hour_ts", "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hour_partition_value(hour_epoch: int) -> str:
    return _dt.datetime.fromtimestamp(hour_epoch, _dt.timezone.utc).strftime("%Y%m%d%H")


def sweep_catalog_tables(
    spark: SparkSession,
    table_names: list[str],
    cutoff: int,
    dry_run: bool = True,
    partition_column: str = "hour",
) -> DataFrame:
    """Report, and unless ``dry_run`` drop, expired hours of catalog tables.

    The tables are partitioned by ``partition_column`` holding ``yyyyMMddHH``
    and carry ``hour_ts``. The report is computed and cached before any
    partition is dropped.
    """
    checkpoint_root(spark)
    # Materialise the report in the shared checkpoint folder first, so it still
    # describes what was removed after the partitions are gone.
    # The filter on the partition column keeps later hours from being read.
    expired = F.col(partition_column).cast("string") <= hour_partition_value(cutoff)
    report = retention_report({t: spark.table(t).where(expired) for t in table_names}, cutoff).checkpoint(eager=True)
    if not dry_run:
        # One row per (table, expired hour): bounded by the number of hours kept.
        label = format_epoch(epoch("hour_ts"), "UTC", "yyyyMMddHH").alias("label")
        for row in report.select("table_name", label).collect():
            spark.sql(
                f"ALTER TABLE {row.table_name} DROP IF EXISTS PARTITION ({partition_column} = '{row.label}')"
            )
    return report
