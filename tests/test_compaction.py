"""Small files combined without loss, wherever a run stops. The lines are made up."""

from __future__ import annotations

import pytest

from stickytop.plans.compaction import combine_hours, count_files, read_hour_files
from stickytop.session import scratch_path

LINES = [("a\tm\t1", "f0"), ("a\tm\t1", "f0"), ("", "f0"), ("b\twith\nbreak\t2", "f1"), ("bad", "f1"), ("漢\t字\r\t3", "f2")]
HOURS = ["2025060200", "2025060201", "2025060202"]


def small_files(spark) -> str:
    """Two hours with three files each, and one with a single file."""
    root = scratch_path(spark, "small-files")
    rows = [(line, hour, file) for hour in HOURS[:2] for line, file in LINES] + [("alone", HOURS[2], "f0")]
    spark.createDataFrame(rows, "line string, hour string, file string").repartition("hour", "file").write.partitionBy("hour", "file").parquet(root)
    return root


def stored(spark, root: str) -> tuple[dict, list]:
    rows = read_hour_files(spark, root, "line string")
    return {r.hour: (r.files, r.lines) for r in count_files(rows).collect()}, sorted((r.hour, r.line) for r in rows.collect())


@pytest.mark.parametrize("stop_after", [None, "copy", "record"])
def test_each_hour_gets_one_file_with_all_lines(spark, stop_after):
    root = small_files(spark)
    files, lines = stored(spark, root)
    assert files == {HOURS[0]: (3, 6), HOURS[1]: (3, 6), HOURS[2]: (1, 1)}
    if stop_after:
        combine_hours(spark, root, "line string", stop_after)
        assert stored(spark, root) == (files, lines)
    assert combine_hours(spark, root, "line string") == ([] if stop_after == "record" else HOURS[:2])
    assert stored(spark, root) == ({HOURS[0]: (1, 6), HOURS[1]: (1, 6), HOURS[2]: (1, 1)}, lines)
    assert combine_hours(spark, root, "line string") == []


def test_a_stop_while_folders_are_replaced(spark):
    """One hour is replaced already and the other is not, which the next run must notice."""
    root = small_files(spark)
    _, lines = stored(spark, root)
    combine_hours(spark, root, "line string", "record")
    half = spark.createDataFrame([(line, HOURS[0]) for h, line in lines if h == HOURS[0]], "line string, hour string")
    half.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(root)
    combine_hours(spark, root, "line string")
    assert stored(spark, root) == ({HOURS[0]: (1, 6), HOURS[1]: (1, 6), HOURS[2]: (1, 1)}, lines)
