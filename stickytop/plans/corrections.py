"""Correcting one hour of a finished backfill without replaying everything after it.

Each hour's winners are the next hour's members, so a corrected hour can change
later ones. Usually it changes a few applications for about a day: once an
application's winners are again those stored, its later hours are right as they
are. Only applications that differ are replayed, for a day and then for longer
periods, and only their rows are replaced in the stored snapshots and archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.config import DEFAULT_K, TTL_SECONDS
from stickytop.functions.time import HOUR
from stickytop.operators.replay import archive_from_totals, converging_history, hour_totals
from stickytop.plans.backfill import CHUNK_HOURS, FOLD_HOURS, BackfillPaths, hours_with_rows, last_completed_hour, read_snapshot_hour, record_done, reopen, write_by_hour
from stickytop.session import scratch_path
from stickytop.sinks.files import hour_label
from stickytop.sources.raw import parse_raw_lines
from stickytop.sources.snapshot import parse_snapshot_lines


def correct_hour(
    raw_lines: DataFrame,
    snapshot_lines: DataFrame | None,
    first_hour: int,
    hour: int,
    out_root: str,
    k: int = DEFAULT_K,
    ttl: int = TTL_SECONDS,
    chunk_hours: int = CHUNK_HOURS,
    earlier: str | None = None,
) -> DataFrame:
    """Redo a completed ``hour`` whose raw lines have changed, and what follows from it.

    The other arguments are those of the backfill that wrote ``out_root``, and the
    outputs end as a new backfill would leave them. Returns the steps that were
    replayed (``h, app_id``). If the run stops halfway, the next backfill does the
    hour and all later ones again.

    A new folder ``earlier`` gets the winners stored so far for the applications and
    hours looked at. Those inside the returned steps are the ones that were replaced.
    """
    spark, paths = raw_lines.sparkSession, BackfillPaths(out_root.rstrip("/"))
    last = last_completed_hour(spark, paths)
    if last is None or not first_hour <= hour <= last:
        raise ValueError("only a completed hour can be corrected")
    if hour > first_hour:
        state = read_snapshot_hour(spark, paths, hour - HOUR)
    else:
        state = None if snapshot_lines is None else parse_snapshot_lines(snapshot_lines).select("app_id", "content", "cnt", "last_ts")
    reopen(spark, paths, hour)
    raw, differing, replayed = parse_raw_lines(raw_lines), None, []
    start = end = hour
    while start <= last:
        hours = range(start, end + HOUR, HOUR)
        totals, stored = hour_totals(raw, start, end), _stored_hours(paths.snapshot, spark, hours)
        if differing is not None:
            totals, stored = (df.join(differing, "app_id", "left_semi") for df in (totals, stored))
        if earlier is not None:
            stored.write.mode("append").parquet(earlier)
            stored = spark.read.schema(stored.schema).parquet(earlier).where(F.col("h") >= start)
        totals = _kept(totals, "corrected-totals")
        steps = _kept(converging_history(totals, state, stored, start, end, k, ttl), "corrected-winners")
        stepped, winners = steps.where("rank = 0"), steps.where("rank > 0")
        # An hour's archive depends on its lines and on the winners of the hour before.
        archived = stepped.where(F.col("h") < end).select((F.col("h") + HOUR).alias("h"), "app_id")
        archived = archived.unionByName(stepped.where(F.col("h") == start).select("h", "app_id"))
        archive = archive_from_totals(totals, state, winners, start, end, ttl).join(archived.withColumnRenamed("h", "insert_ts"), ["insert_ts", "app_id"], "left_semi")
        _replace(winners, stepped.select("h", "app_id"), paths.snapshot, "h", hours)
        _replace(_kept(archive, "corrected-archives"), archived, paths.archive, "insert_ts", hours)
        replayed.append(stepped.select("h", "app_id"))
        differing = stepped.where((F.col("h") == end) & (F.col("mark") == 1)).select("app_id")
        if differing.isEmpty():
            break
        state = winners.where(F.col("h") == end).join(differing, "app_id", "left_semi").select("app_id", "content", "cnt", "last_ts")
        start, end = end + HOUR, min(end + chunk_hours * HOUR, last)
        chunk_hours = min(2 * chunk_hours, FOLD_HOURS)  # what still differs tends to differ for long
    record_done(spark, paths, last)
    steps = replayed[0]
    for more in replayed[1:]:
        steps = steps.unionByName(more)
    return steps


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored_hours(path: str, spark, hours: range) -> DataFrame:
    """Rows of these hours, from their folders alone."""
    label = F.col("hour").cast("string")
    return spark.read.parquet(path).where(label.between(hour_label(hours[0]), hour_label(hours[-1]))).drop("hour")


def _replace(rows: DataFrame, steps: DataFrame, path: str, hour_col: str, hours: range) -> None:
    """Put ``rows``, which are read from files, in the place of what is stored for these steps (``h, app_id``).

    Stored rows lie together by hour and stay so; only the new ones are shuffled.
    Old files are removed only after all new ones are written, so the hours are
    read from the folders that they are written to, without a copy in between.
    """
    touched = hours_with_rows(steps, "h")
    if not touched:
        return
    stored = _stored_hours(path, rows.sparkSession, hours).where(F.col(hour_col).isin(touched))
    others, filled = outside_steps(stored, steps, hour_col), hours_with_rows(rows, hour_col)
    if touched - filled:
        filled |= hours_with_rows(others.where(F.col(hour_col).isin(touched - filled)), hour_col)
    merged = others.unionByName(rows.select(*stored.columns).hint("rebalance", hour_col))
    write_by_hour(merged, path, hour_col, touched, gathered=True, stored=True, filled=filled)


def outside_steps(rows: DataFrame, steps: DataFrame, hour_col: str) -> DataFrame:
    """Rows later than their application's last step, or of applications without any.

    A correction steps each application from its first hour on without a gap, so one
    row per application tells what was replaced, and is small enough for every task.
    """
    return _with_last_step(rows, steps, "left").where(F.col("_last").isNull() | (F.col(hour_col) > F.col("_last"))).drop("_last")


def inside_steps(rows: DataFrame, steps: DataFrame, hour_col: str = "h") -> DataFrame:
    """Rows up to their application's last step."""
    return _with_last_step(rows, steps, "inner").where(F.col(hour_col) <= F.col("_last")).drop("_last")


def _with_last_step(rows: DataFrame, steps: DataFrame, how: str) -> DataFrame:
    last = steps.groupBy("app_id").agg(F.max("h").alias("_last"))
    return rows.join(F.broadcast(last), "app_id", how).select(*rows.columns, "_last")
