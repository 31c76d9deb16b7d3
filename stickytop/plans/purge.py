"""Remove one application's rows from every stored table.

An application that leaves the service must leave no row behind, not even in
malformed lines. Each table is stored again without its rows; the old tables are
only read, and can be dropped once the report is satisfactory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stickytop.functions.text import control_trim, field, parse_int32, split_tabs
from stickytop.operators.documents import document_app


def _app_of(table: str) -> Column:
    """The application id in a table's rows, as written there."""
    if table == "metric_events":
        return F.col("app_id")
    if table == "index_docs":
        return document_app()
    return field(split_tabs("line"), 1 if table == "app_daily_log" else 0)


def belongs_to(table: str, app_id: str) -> Column:
    """True for the application's rows, false (never null) for others.

    Spaces and control characters around an id don't matter. Daily logs write ids
    as numbers, so leading zeros don't matter there.
    """
    found = control_trim(_app_of(table))
    same = found == app_id
    if table == "app_daily_log":
        same |= F.coalesce(parse_int32(found) == parse_int32(F.lit(app_id)), F.lit(False))
    return F.coalesce(same, F.lit(False))


def purge_application(tables: dict[str, DataFrame], app_id: str, out: str) -> DataFrame:
    """Store every table under ``out`` without the application's rows.

    ``tables`` maps the names of the stored tables to their rows. Returns one row
    per table: ``table_name``, the rows ``removed`` and those ``kept``, counted in
    the table as it is stored afterwards.
    """
    counts = []
    for name, rows in tables.items():
        path = f"{out}/{name}.parquet"
        rows.where(~belongs_to(name, app_id)).write.parquet(path)
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        counts.append((name, rows.where(belongs_to(name, app_id)).count(), stored.count()))
    return rows.sparkSession.createDataFrame(counts, "table_name string, removed long, kept long")
