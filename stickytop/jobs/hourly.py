"""Jobs around one hourly step: parsing the inputs and running the step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.config import DEFAULT_K, TTL_SECONDS
from stickytop.jobs.schedule import FIRST_RUN_TIME, RUN_TIME, STEP_HOUR
from stickytop.operators.joins import hour_totals
from stickytop.operators.merge import expire_state
from stickytop.operators.quality import rejection_counts, topk_coverage
from stickytop.plans.hourly import HourlyResult, hourly_step, run_hour
from stickytop.session import scratch_path
from stickytop.sinks.files import DAY_AND_HOUR, read_hours, write_hour
from stickytop.sources import (
    parse_archive_lines,
    parse_daily_log,
    parse_raw_lines,
    parse_snapshot_lines,
    quarantine_archive_lines,
    quarantine_raw_lines,
    quarantine_snapshot_lines,
    read_table,
    resolve_run_hours,
    scan_hour,
)


def raw_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid raw rows of every hour."""
    return parse_raw_lines(read_table(spark, tables, "metric_lines"))


def hour_raw_rows(spark: SparkSession, tables: str, hour: int) -> DataFrame:
    """Valid raw rows filed in one hour (the hour filter reaches the Parquet scan)."""
    return parse_raw_lines(scan_hour(read_table(spark, tables, "metric_lines"), hour))


def snapshot_rows(spark: SparkSession, tables: str) -> DataFrame:
    return parse_snapshot_lines(read_table(spark, tables, "topk_state"))


def step(spark: SparkSession, tables: str, now: int = STEP_HOUR, k: int = DEFAULT_K, ttl: int = TTL_SECONDS) -> HourlyResult:
    """The hourly step for ``now`` with the stored snapshot as previous state."""
    return hourly_step(hour_raw_rows(spark, tables, now), snapshot_rows(spark, tables), now, k, ttl)


def keep_rejects(rejects: DataFrame, name: str) -> str:
    """Store refused lines beside a parser's valid rows and return their folder."""
    path = scratch_path(rejects.sparkSession, name)
    rejects.write.parquet(path)
    return path


def parse_raw_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """All valid raw metric rows: hour_ts, app_id, content, cnt; refused lines are stored apart."""
    keep_rejects(quarantine_raw_lines(read_table(spark, tables, "metric_lines")), "refused-raw-lines")
    return raw_rows(spark, tables)


def quarantine_raw_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw metric lines refused by the parser, with the reason."""
    return quarantine_raw_lines(read_table(spark, tables, "metric_lines"))


def parse_snapshot_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of the stored top-K snapshot; refused lines are stored apart."""
    keep_rejects(quarantine_snapshot_lines(read_table(spark, tables, "topk_state")), "refused-snapshot-lines")
    return snapshot_rows(spark, tables)


def expire_state_job(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot rows still live for the next step (last_ts > now - ttl)."""
    return expire_state(snapshot_rows(spark, tables), STEP_HOUR, TTL_SECONDS)


def parse_archive_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of the hourly archive files; refused lines are stored apart."""
    keep_rejects(quarantine_archive_lines(read_table(spark, tables, "archive_lines")), "refused-archive-lines")
    return parse_archive_lines(read_table(spark, tables, "archive_lines"))


def parse_daily_log_job(spark: SparkSession, tables: str) -> DataFrame:
    """Six-field rows of the daily application log."""
    return parse_daily_log(read_table(spark, tables, "app_daily_log"))


def scan_run_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    """The raw lines a run started at the scheduled run time processes, unchanged."""
    hours = resolve_run_hours(RUN_TIME)
    return scan_hour(read_table(spark, tables, "metric_lines"), hours.input_hour).select("hour_ts", "file", "line")


def hourly_merge_job(spark: SparkSession, tables: str) -> DataFrame:
    """All merged rows of the step, before the positive filter and ranking."""
    return step(spark, tables).merged


def hourly_archive_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the step's archive and return it, read back."""
    root = scratch_path(spark, "hourly-archive")
    write_hour(step(spark, tables).archive, root, STEP_HOUR)
    return read_hours(spark, root).drop("hour_ts")


def hourly_serving_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """The step's winners as serving-table rows."""
    return step(spark, tables).serving("UTC")


def hourly_top_k_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the step end to end (archive, snapshot, quarantine, serving table) and
    return the snapshot it wrote, read back."""
    out = scratch_path(spark, "hourly")
    url = f"jdbc:derby:{out}/serving-db;create=true"
    lines = read_table(spark, tables, "metric_lines")
    state = read_table(spark, tables, "topk_state")
    paths = run_hour(lines, state, STEP_HOUR, out, serving_url=url)
    return read_hours(spark, paths.snapshot.rsplit("/", 1)[0]).select(
        "app_id", "content", "cnt", "last_ts", "update_ts"
    )


def hourly_run_outputs_job(spark: SparkSession, tables: str) -> DataFrame:
    """One scheduled hour, run twice: every record in its output folders, as tab-separated text."""
    hours, out = resolve_run_hours(FIRST_RUN_TIME), scratch_path(spark, "scheduled-hour")
    lines, state = read_table(spark, tables, "metric_lines"), scan_hour(read_table(spark, tables, "topk_state"), hours.state_hour)
    for _ in range(2):
        run_hour(lines, state, hours.input_hour, out, layout=DAY_AND_HOUR)
    folder = hours.label("input", DAY_AND_HOUR)
    stored = lambda output: spark.read.parquet(f"{out}/{output}/{folder}")
    record = lambda *columns: F.concat_ws("\t", *columns).alias("line")
    row = lambda output, rows, line: rows.select(F.lit(output).alias("output"), F.lit(folder).alias("folder"), line)
    archive = row("archive", stored("archive"), record("app_id", "content", "cnt", "last_ts", "insert_ts", "mark"))
    snapshot = row("snapshot", stored("snapshot"), record("app_id", "content", "cnt", "last_ts", "update_ts"))
    return archive.unionByName(snapshot).unionByName(row("quarantine", stored("quarantine").where("reason = 'count'"), F.col("line")))


def hourly_top_k_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The step's winners without writing any output."""
    return step(spark, tables).winners


def cold_start_top_k_job(spark: SparkSession, tables: str) -> DataFrame:
    """The step with no previous snapshot: a plain top-K by the hour's totals."""
    raw = hour_raw_rows(spark, tables, STEP_HOUR)
    return hourly_step(raw, None, STEP_HOUR, DEFAULT_K).winners


def k_shrink_step_job(spark: SparkSession, tables: str) -> DataFrame:
    """The step with K = 1 over a snapshot built with a larger K."""
    return step(spark, tables, k=1).winners


def quarantine_reason_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Refused raw lines per filed hour and reason: a monitor of the raw feed."""
    return rejection_counts(quarantine_raw_lines(read_table(spark, tables, "metric_lines")))


def topk_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per application, the share of the step hour's volume its winners carry."""
    totals = hour_totals(hour_raw_rows(spark, tables, STEP_HOUR))
    return topk_coverage(totals, step(spark, tables).winners)
