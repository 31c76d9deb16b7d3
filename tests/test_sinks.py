"""Round trips of the outputs: exports, loads, the JDBC serving table,
document indexing, extracts and hour-keyed files."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from stickytop.plans.extract import EXTRACT_COLUMNS, read_tsv, write_app_month
from stickytop.plans.hourly import run_hour
from stickytop.plans.indexing import index_archive
from stickytop.session import scratch_path
from stickytop.sources import parse_daily_log, read_table

BODIES = ['{"b":null,"a":1.50}', '{"nested":{"xs":[1,2]},"name":"指标"}', '{"same":1}', '{"same":1}']


def docs_df(spark, bodies, index="idx", doc_type="metric"):
    rows = [(index, doc_type, f"id{i}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "index_name string, doc_type string, doc_id string, source string")


def serving_rows(spark, rows):
    return spark.createDataFrame(rows, "app_id string, content string, cnt long, last_time string, m_time string")


def test_extract_writes_exactly_five_files(spark):
    lines = [
        "2016-12-01\t4407\t0\t97189\t1525066380\t0",
        "2017-12-01\t4407\t0\t10\t20\t0",
        "2017-12-02\t04407\t0\t11\t21\t0\t\t",
        "2017-12-03\t4407\t0\t12\t22\t",
        "2017-12-04\t245\t0\t13\t23\t0",
        "2017-12-05\tx44\t0\t13\t23\t0",
    ]
    log = parse_daily_log(spark.createDataFrame([(l,) for l in lines], "line string"))
    dest = scratch_path(spark, "extract-test")
    _, quarantine = write_app_month(log, 4407, "2017-12", dest)
    assert len(glob.glob(os.path.join(dest, "part-*"))) == 5
    got = sorted(tuple(r) for r in read_tsv(spark, dest, EXTRACT_COLUMNS).collect())
    assert got == [("2017-12-01", "4407", "10", "20"), ("2017-12-02", "04407", "11", "21")]
    assert spark.read.text(quarantine).count() == 1


def test_rerunning_an_hour_replaces_only_that_hour(spark):
    h1, h2 = 1748822400, 1748826000
    ts = lambda h: dt.datetime.fromtimestamp(h, dt.timezone.utc).replace(tzinfo=None)
    lines = spark.createDataFrame(
        [(ts(h1), "f", "a\tm\t1"), (ts(h2), "f", "a\tm\t2"), (ts(h2), "f", "a\tbad\tx")],
        "hour_ts timestamp, file string, line string",
    )
    out = scratch_path(spark, "hours")
    run_hour(lines, None, h1, out)
    run_hour(lines, None, h2, out)
    run_hour(lines, None, h2, out)
    snap = spark.read.parquet(f"{out}/snapshot")
    assert sorted((r.hour, r.cnt) for r in snap.collect()) == [(2025060200, 1), (2025060201, 2)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_extract_fills_five_files_when_rows_allow(spark):
    lines = [f"2017-12-{d:02d}\t4407\t0\t{d}\t{d}\t0" for d in range(1, 29)]
    log = parse_daily_log(spark.createDataFrame([(l,) for l in lines], "line string"))
    dest = scratch_path(spark, "extract-five")
    write_app_month(log, 4407, "2017-12", dest)
    assert len(glob.glob(os.path.join(dest, "part-*"))) == 5
    assert read_tsv(spark, dest, EXTRACT_COLUMNS).count() == 28


def test_text_outputs_read_back_through_the_parsers(spark):
    from stickytop.plans.hourly import hourly_step
    from stickytop.sources import parse_archive_lines, parse_raw_lines, parse_snapshot_lines, read_hourly_text

    h = 1748822400
    ts = dt.datetime.fromtimestamp(h, dt.timezone.utc).replace(tzinfo=None)
    lines = spark.createDataFrame(
        [(ts, "f", "a\tm\t4"), (ts, "f", "a\t指标\t9"), (ts, "f", "b\tx\t-1")],
        "hour_ts timestamp, file string, line string",
    )
    out = scratch_path(spark, "text-hour")
    paths = run_hour(lines, None, h, out, fmt="text")
    archive = parse_archive_lines(read_hourly_text(spark, f"{paths.archive}/*"))
    snapshot = parse_snapshot_lines(read_hourly_text(spark, f"{paths.snapshot}/*"))
    step = hourly_step(parse_raw_lines(lines), None, h)
    assert sorted(tuple(r) for r in archive.drop("hour_ts").collect()) == sorted(
        tuple(r) for r in step.archive.collect()
    )
    assert sorted(tuple(r) for r in snapshot.drop("hour_ts").collect()) == sorted(
        (r.app_id, r.content, r.cnt, r.last_ts) for r in step.winners.collect()
    )
    assert {r.hour_ts for r in archive.collect()} == {ts}


def test_indexing_again_replaces_refused_lines(spark, small_tables):
    store = scratch_path(spark, "index")
    lines = read_table(spark, small_tables, "archive_lines").limit(50)
    lines = lines.unionByName(lines.limit(1).withColumn("line", F.lit("a\tm\tmany\t1\t1\t0")))
    for batch in (None, None, "one", "one"):
        index_archive(lines, store, quarantine=f"{store}-quarantine", batch=batch)
    assert spark.read.parquet(f"{store}-quarantine").groupBy("batch").count().where("count > 1").count() == 0
