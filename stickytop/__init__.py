"""stickytop: hourly per-application metric top-K on Spark.

The service counts metric names per application hour by hour and keeps a
"sticky" top-K: a name that made the previous top-K keeps its place ahead of
any newcomer until it has gone unseen for a day. Around that core it parses
the raw, snapshot, archive and log files, publishes a relational serving
table, loads archives into monthly document collections, replays history,
runs the same logic on streams, and reports on the metric data.
"""
from stickytop.plans.hourly import HourlyResult, hourly_step, run_hour, to_serving_rows
from stickytop.plans.schedule import run_scheduled_hour, run_scheduled_index

__all__ = [
    "HourlyResult",
    "hourly_step",
    "run_hour",
    "run_scheduled_hour",
    "run_scheduled_index",
    "to_serving_rows",
]
