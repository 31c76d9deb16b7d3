"""Small hand-built inputs for joins, word counts, folds, partition maps and
the text-folder readers."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from stickytop.operators.aggregates import multiply, sum_and_count, top_n, top_word_by_name, top_words
from stickytop.operators.joins import join_state
from stickytop.operators.partitions import map_partitions
from stickytop.session import scratch_path
from stickytop.sources import read_daily_log_text, read_hourly_text, resolve_run_hours, scan_hour


def test_joins_multiply_repeated_keys(spark):
    left = spark.createDataFrame(
        [("k", "1", 4), ("k", "1", 5), ("k", "2", 8), ("k", "3", 9)], "app_id string, content string, cur long"
    )
    right = spark.createDataFrame(
        [("k", "1", 2, 0), ("k", "1", 3, 0), ("k", "2", 8, 0), ("k", "4", 9, 0)],
        "app_id string, content string, cnt long, last_ts long",
    )
    rows = lambda how: sorted((r.content, r.cur, r.prev) for r in join_state(left, right, how).collect())
    inner = [("1", 4, 2), ("1", 4, 3), ("1", 5, 2), ("1", 5, 3), ("2", 8, 8)]
    assert rows("inner") == inner
    assert rows("left") == sorted(inner + [("3", 9, None)])
    assert rows("right") == sorted(inner + [("4", None, 9)])


def test_word_count_orders(spark):
    words = ["zhang", "li", "li", "zhang", "li", "wu", ""]
    raw = spark.createDataFrame([(w,) for w in words], "content string")
    assert [(r.word, r.n, r.rank) for r in top_words(raw, 3).collect()] == [("li", 3, 1), ("zhang", 2, 2), ("wu", 1, 3)]
    assert [(r.word, r.n) for r in top_word_by_name(raw).collect()] == [("zhang", 2)]
    ranked = top_n(raw.groupBy("content").count(), 1, [F.col("count").desc()])
    assert [r.content for r in ranked.collect()] == ["li"]


def test_fold_counts_every_row(spark):
    df = spark.createDataFrame([(n,) for n in [1, 5, 3, 2, 4]], "cnt long").repartition(2)
    row = sum_and_count(df).first()
    assert (row.total, row.n) == (15, 5)


def test_partition_map_matches_projection(spark):
    df = spark.createDataFrame([(n,) for n in range(1, 21)], "cnt long").repartition(2)

    def triple(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pc.multiply(batch.column(0), 3)], names=["cnt3"])

    mapped = sorted(r.cnt3 for r in map_partitions(df, triple, "cnt3 long").collect())
    projected = sorted(r.cnt3 for r in multiply(df, "cnt", 3, "cnt3").collect())
    assert mapped == projected == list(range(3, 61, 3))


def test_hourly_text_folders_in_both_layouts(spark):
    root = scratch_path(spark, "text-hours")
    for folder, line in [("2017043023", "a\tm\t1"), ("20170430/22", "a\tm\t2")]:
        os.makedirs(os.path.join(root, folder))
        with open(os.path.join(root, folder, "flume.0001.log"), "w", encoding="utf-8") as fh:
            fh.write(line + "\n")
    hours = resolve_run_hours("2017-05-01 00:10:00")
    compact = read_hourly_text(spark, os.path.join(root, hours.label("input")))
    split = read_hourly_text(spark, os.path.join(root, hours.label("state", "yyyyMMdd/HH")))
    both = compact.unionByName(split)
    got = sorted((int(r.h), r.file, r.line) for r in both.select(F.unix_seconds("hour_ts").alias("h"), "file", "line").collect())
    assert got == [(hours.state_hour, "flume.0001.log", "a\tm\t2"), (hours.input_hour, "flume.0001.log", "a\tm\t1")]
    assert scan_hour(both, hours.input_hour).count() == 1


def test_daily_log_paths_separated_by_commas(spark):
    root = scratch_path(spark, "logs")
    os.makedirs(root)
    paths = []
    for i, line in enumerate(["2017-12-01\t4407\t0\t10\t20\t0", "2017-12-02\t04407\t0\t11\t21\t0\t\t"]):
        path = os.path.join(root, f"applog.{i}.tsv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(line + "\n")
        paths.append(path)
    rows = read_daily_log_text(spark, ",".join(paths)).collect()
    assert sorted(r.app_id for r in rows) == ["04407", "4407"]


def test_selecting_an_hour_prunes_partitions(spark):
    import contextlib
    import datetime as dt
    import io

    rows = [(dt.datetime(2025, 6, 2, h), "f", f"a\tm\t{h}") for h in range(4)]
    path = scratch_path(spark, "hour-partitioned")
    spark.createDataFrame(rows, "hour_ts timestamp, file string, line string").write.partitionBy("hour_ts").parquet(path)
    table = spark.read.parquet(path)
    one = scan_hour(table, 1748826000)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain(mode="formatted")
    scan = buf.getvalue().split("(1) Scan parquet")[1].split("\n\n")[0]
    assert "PartitionFilters: [isnotnull(hour_ts" in scan and "hour_ts" in scan
    assert [r.line for r in one.collect()] == ["a\tm\t1"]
