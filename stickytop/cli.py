"""Command line for scheduled and one-off runs.

    python -m stickytop.cli hourly --raw RAW --out OUT --run-time "2025-06-02 01:10"
    python -m stickytop.cli backfill --tables DIR --out OUT --first ... --last ...
    python -m stickytop.cli index --archive OUT/archive --store STORE --run-time ...
    python -m stickytop.cli retention --table db.raw --table db.archive --run-time ... [--apply]

Every command starts (or joins) a Spark session; cluster settings come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from stickytop.config import DEFAULT_K, DOC_TYPE, INDEX_PREFIX, JDBC_BATCH, MAX_NAME_LEN, SERVING_NAMES, TTL_SECONDS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stickytop")
    sub = p.add_subparsers(dest="command", required=True)

    h = sub.add_parser("hourly", help="run the hour a launcher at --run-time processes")
    h.add_argument("--raw", required=True, help="Parquet line table or root of hourly text folders")
    h.add_argument("--out", required=True, help="root of the archive/snapshot/quarantine outputs")
    h.add_argument("--run-time", required=True)
    h.add_argument("--k", type=int, default=DEFAULT_K)
    h.add_argument("--ttl", type=int, default=TTL_SECONDS)
    h.add_argument("--serving-url")
    h.add_argument("--serving-table", default="metric_topk")
    h.add_argument("--serving-property", action="append", default=[], metavar="KEY=VALUE", help="connection property, such as user or driver")
    h.add_argument("--serving-batch", type=int, default=JDBC_BATCH, help="rows per insert batch")
    h.add_argument("--serving-names", action="store_true", help="publish in the columns appId, content, count, lastTime, mTime")
    h.add_argument("--max-name-length", type=int, default=MAX_NAME_LEN, help="refuse raw names this long or longer")
    h.add_argument("--out-layout", default="hour", choices=["hour", "yyyyMMdd/HH"], help="hour=yyyyMMddHH folders, or day and hour folders")
    h.add_argument("--format", default="parquet", choices=["parquet", "text"])
    h.add_argument("--cold-start", action="store_true", help="begin without members if there is no previous snapshot")

    b = sub.add_parser("backfill", help="replay a range of hours, resuming after a stop")
    b.add_argument("--tables", required=True, help="folder with metric_lines and topk_state")
    b.add_argument("--out", required=True)
    b.add_argument("--first", required=True, help="first hour, UTC")
    b.add_argument("--last", required=True, help="last hour, UTC")
    b.add_argument("--k", type=int, default=DEFAULT_K)
    b.add_argument("--ttl", type=int, default=TTL_SECONDS)
    b.add_argument("--chunk-hours", type=int, default=24)
    b.add_argument("--rerun-from", help="hour with corrected input, UTC: do it and all later hours again")

    i = sub.add_parser("index", help="load a processed archive hour into its monthly index")
    i.add_argument("--archive", required=True, help="root of hour=yyyyMMddHH archive text folders")
    i.add_argument("--store", required=True)
    i.add_argument("--run-time", required=True)
    i.add_argument("--prefix", default=INDEX_PREFIX, help="monthly indexes are named <prefix>-yyyyMM")
    i.add_argument("--doc-type", default=DOC_TYPE)
    i.add_argument("--store-format", default="parquet", help="format of a search connector to write to instead")
    i.add_argument("--hosts", help="search hosts, comma-separated")
    i.add_argument("--port", type=int, help="port of the search hosts")

    r = sub.add_parser("retention", help="report (and with --apply, drop) hours past retention")
    r.add_argument("--table", action="append", required=True)
    r.add_argument("--run-time", required=True)
    r.add_argument("--apply", action="store_true")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"stickytop-{args.command}").getOrCreate()
    if args.command == "hourly":
        from stickytop.plans.schedule import run_scheduled_hour

        out = run_scheduled_hour(
            spark, args.raw, args.out, args.run_time, args.k, args.ttl, args.serving_url, args.serving_table, args.format,
            cold_start=args.cold_start, serving_properties=dict(p.split("=", 1) for p in args.serving_property),
            serving_batch=args.serving_batch, serving_names=SERVING_NAMES if args.serving_names else None,
            max_len=args.max_name_length, out_layout=args.out_layout,
        )
        result = {"archive": out.archive, "snapshot": out.snapshot, "quarantine": out.quarantine}
    elif args.command == "backfill":
        from stickytop.functions.time import hour_floor_epoch
        from stickytop.plans.backfill import run_backfill
        from stickytop.sources import read_table

        paths = run_backfill(
            read_table(spark, args.tables, "metric_lines"),
            read_table(spark, args.tables, "topk_state"),
            hour_floor_epoch(args.first),
            hour_floor_epoch(args.last),
            args.out,
            args.k,
            args.ttl,
            args.chunk_hours,
            rerun_from=hour_floor_epoch(args.rerun_from) if args.rerun_from else None,
        )
        result = {"snapshot": paths.snapshot, "archive": paths.archive}
    elif args.command == "index":
        from stickytop.plans.schedule import run_scheduled_index

        options = {"es.nodes": args.hosts, "es.port": args.port}
        options = {name: str(value) for name, value in options.items() if value is not None}
        run_scheduled_index(spark, args.archive, args.store, args.run_time, args.prefix, args.doc_type, args.store_format, options)
        result = {"store": args.store}
    else:
        from stickytop.plans.retention import retention_cutoff, sweep_catalog_tables

        report = sweep_catalog_tables(spark, args.table, retention_cutoff(args.run_time), dry_run=not args.apply)
        result = {"removed" if args.apply else "would_remove": report.count()}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
