"""The retention sweep: report, dry run and partition removal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stickytop.plans.retention import retention_cutoff, sweep_catalog_tables
from stickytop.session import scratch_path
from stickytop.sources import resolve_run_hours


def test_run_hours_and_cutoff():
    hours = resolve_run_hours("2017-05-01 00:10:00")
    assert hours.label("input") == "2017043023"
    assert hours.label("state", "yyyyMMdd/HH") == "20170430/22"
    cutoff = retention_cutoff("2017-05-01 00:10:00")
    assert dt.datetime.fromtimestamp(cutoff, dt.timezone.utc) == dt.datetime(2017, 4, 30, 0, tzinfo=dt.timezone.utc)


def make_table(spark, db, name, hours):
    rows = []
    for h in hours:
        ts = dt.datetime(2025, 6, 1, h)
        rows += [(ts, f"line {h}"), (ts, f"line {h}"), (ts, "bad")]
    df = spark.createDataFrame(rows, "hour_ts timestamp, line string").withColumn(
        "hour", F.date_format("hour_ts", "yyyyMMddHH")
    )
    df.write.partitionBy("hour").saveAsTable(f"{db}.{name}")
    return f"{db}.{name}"


def test_sweep_reports_then_drops_only_old_hours(spark):
    location = scratch_path(spark, "retention-test")
    db = "retention_test_db"
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}'")
    raw = make_table(spark, db, "raw", [1, 2, 3, 4])
    arch = make_table(spark, db, "arch", [2, 5])
    cutoff = int(dt.datetime(2025, 6, 1, 3, tzinfo=dt.timezone.utc).timestamp())
    dry = sweep_catalog_tables(spark, [raw, arch], cutoff, dry_run=True)
    assert sorted((r.table_name, r.hour_ts.hour, r.row_count) for r in dry.collect()) == [
        (arch, 2, 3),
        (raw, 1, 3),
        (raw, 2, 3),
        (raw, 3, 3),
    ]
    assert spark.table(raw).count() == 12
    done = sweep_catalog_tables(spark, [raw, arch], cutoff, dry_run=False)
    assert done.count() == 4
    assert sorted(r.hour_ts.hour for r in spark.table(raw).select("hour_ts").distinct().collect()) == [4]
    assert sorted(r.hour_ts.hour for r in spark.table(arch).select("hour_ts").distinct().collect()) == [5]
    spark.sql(f"DROP DATABASE {db} CASCADE")
