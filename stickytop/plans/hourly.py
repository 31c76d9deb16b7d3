"""One hourly step of the sticky top-K service.

Given the hour's valid raw rows and the previous snapshot, the step

1. keeps incumbents: snapshot rows seen within the time-to-live,
2. merges raw totals and incumbents per (app_id, content),
3. archives every merged row with a positive count,
4. keeps the K best rows per application, incumbents first, as winners,
5. writes the winners as the next snapshot and as serving-table rows.

``now`` is the start of the processed hour. The plan has two shuffles: the
merge aggregate (partial and final) and the per-application ranking, which
Spark limits to k rows per application before its shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.config import DEFAULT_K, JDBC_BATCH, MAX_NAME_LEN, TTL_SECONDS
from stickytop.functions.time import format_epoch
from stickytop.operators.merge import expire_state, filter_positive, merge_hour
from stickytop.operators.topk import sticky_top_k
from stickytop.sinks.files import HOUR_PARTITION, write_hour
from stickytop.sinks.jdbc import ServingLimits, publish_with_rejects
from stickytop.sources.hours import scan_hour
from stickytop.sources.raw import parse_raw_lines, quarantine_raw_lines
from stickytop.sources.snapshot import parse_snapshot_lines


@dataclass
class HourlyResult:
    """The outputs of one hourly step, as lazy DataFrames."""

    now: int
    merged: DataFrame
    ranked: DataFrame

    @property
    def archive(self) -> DataFrame:
        """Every merged row with cnt > 0, stamped with the processed hour."""
        return filter_positive(self.merged).select(
            "app_id", "content", "cnt", "last_ts", F.lit(self.now).cast("long").alias("insert_ts"), "mark"
        )

    @property
    def winners(self) -> DataFrame:
        """The next snapshot: winners with ``update_ts`` = the processed hour."""
        return self.ranked.select(
            "app_id", "content", "cnt", "last_ts", F.lit(self.now).cast("long").alias("update_ts")
        )

    def serving(self, tz: str = "UTC") -> DataFrame:
        """Winners as serving-table rows with readable times."""
        return to_serving_rows(self.ranked, self.now, tz)


def to_serving_rows(winners: DataFrame, now: int, tz: str = "UTC") -> DataFrame:
    """Format last-seen and batch times as ``yyyy-MM-dd HH:mm:ss`` in ``tz``; drop ``mark``."""
    return winners.select(
        "app_id",
        "content",
        "cnt",
        format_epoch("last_ts", tz).alias("last_time"),
        format_epoch(F.lit(now), tz).alias("m_time"),
    )


def hourly_step(
    raw: DataFrame | None,
    snapshot: DataFrame | None,
    now: int,
    k: int = DEFAULT_K,
    ttl: int = TTL_SECONDS,
) -> HourlyResult:
    """Run one step on the hour's valid raw rows and the previous snapshot rows.

    ``raw`` holds ``app_id, content, cnt``; ``snapshot`` holds
    ``app_id, content, cnt, last_ts`` or is None for an explicit cold start,
    which makes the result a plain top-K by the hour's totals.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    state = expire_state(snapshot, now, ttl) if snapshot is not None else None
    merged = merge_hour(raw, state, now)
    return HourlyResult(now=now, merged=merged, ranked=sticky_top_k(merged, k))


@dataclass
class HourOutputs:
    """Where one hourly run wrote its outputs."""

    archive: str
    snapshot: str
    quarantine: str
    serving_table: str | None


def run_hour(
    raw_lines: DataFrame,
    snapshot_lines: DataFrame | None,
    now: int,
    out_root: str,
    k: int = DEFAULT_K,
    ttl: int = TTL_SECONDS,
    serving_url: str | None = None,
    serving_table: str = "metric_topk",
    tz: str = "UTC",
    snapshot_files: int | None = None,
    fmt: str = "parquet",
    serving_properties: dict[str, str] | None = None,
    serving_batch: int = JDBC_BATCH,
    serving_limits: ServingLimits | None = None,
    serving_names: dict[str, str] | None = None,
    max_len: int = MAX_NAME_LEN,
    layout: str = HOUR_PARTITION,
) -> HourOutputs:
    """Run one scheduled hour end to end and write every output, keyed by hour.

    ``raw_lines`` and ``snapshot_lines`` are line tables (``hour_ts, file, line``
    and ``hour_ts, line``); only the processed hour's raw lines are read, and
    the snapshot lines given are taken as the previous state (None for a cold
    start). Raw lines with a malformed count go to the quarantine output instead
    of failing the run. Archive, snapshot and quarantine are written to
    ``<out_root>/{archive,snapshot,quarantine}/hour=yyyyMMddHH``, so a rerun of
    the hour replaces only that hour. With ``fmt="text"`` the archive and the
    snapshot are tab-separated lines (``app_id, content, cnt, last_ts,
    insert_ts, mark`` and ``app_id, content, cnt, last_ts, update_ts``), the
    layout the archive and snapshot parsers read. When ``serving_url`` is
    given, the winners replace the contents of the serving table; those too long
    for its columns go to ``<serving_table>_rejects``. ``serving_properties`` are
    connection properties such as user, password and driver, ``serving_names`` the
    table's own column names. Raw names of ``max_len`` or more UTF-16 units are
    refused. ``layout="yyyyMMdd/HH"`` gives the outputs day and hour folders.
    """
    hour_lines = scan_hour(raw_lines, now)
    raw = parse_raw_lines(hour_lines, max_len)
    if snapshot_lines is None:
        snapshot = None
    elif "line" in snapshot_lines.columns:
        snapshot = parse_snapshot_lines(snapshot_lines)
    else:
        snapshot = snapshot_lines.select("app_id", "content", "cnt", "last_ts")
    result = hourly_step(raw, snapshot, now, k, ttl)
    merged = result.merged.persist()
    try:
        merged.count()  # merge once; the archive and the ranking read the persisted rows
        root = out_root.rstrip("/")
        # Independent outputs: submit them together so their stages share the executors.
        with ThreadPoolExecutor(max_workers=3) as pool:
            archive = pool.submit(write_hour, result.archive, f"{root}/archive", now, fmt=fmt, layout=layout)
            snapshot = pool.submit(
                write_hour, result.winners, f"{root}/snapshot", now, fmt=fmt, files=snapshot_files, layout=layout
            )
            quarantine = pool.submit(write_hour, quarantine_raw_lines(hour_lines, max_len), f"{root}/quarantine", now, layout=layout)
            paths = HourOutputs(
                archive=archive.result(),
                snapshot=snapshot.result(),
                quarantine=quarantine.result(),
                serving_table=None,
            )
        if serving_url is not None:
            rejects = f"{serving_table}_rejects"
            publish_with_rejects(
                result.serving(tz), serving_url, serving_table, rejects, serving_batch, serving_properties, serving_limits, serving_names
            )
            paths.serving_table = serving_table
    finally:
        merged.unpersist()
    return paths
