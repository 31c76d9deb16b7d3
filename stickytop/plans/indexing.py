"""Loading archive hours into monthly document indexes, and copying collections.

An archive hour's rows become one JSON document each in ``<prefix>-yyyyMM``,
chosen by the processed hour (not by last-seen time). Collections are copied
directly from store to store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stickytop.config import DOC_TYPE, INDEX_PREFIX
from stickytop.functions.time import epoch, format_epoch
from stickytop.operators.documents import archive_documents, new_id
from stickytop.sinks.documents import write_documents
from stickytop.sources.archive import parse_archive_lines, quarantine_archive_lines


def index_archive(
    lines: DataFrame,
    store: str,
    prefix: str = INDEX_PREFIX,
    doc_type: str = DOC_TYPE,
    quarantine: str | None = None,
    batch: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Store one document per valid archive line in its monthly index.

    Each archive hour is a batch of its own, replaced when the hour is indexed
    again; name one ``batch`` for all lines to replace it even if no line is
    valid any more. Lines with malformed numbers are written to ``quarantine``
    when given, by batch as well, so that a rerun replaces them. ``fmt`` and ``options`` choose a search connector.
    """
    write_documents(archive_documents(parse_archive_lines(lines), prefix, doc_type), store, batch, fmt, options)
    if quarantine is not None:
        refused = quarantine_archive_lines(lines)
        if batch is not None:
            refused.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch}")
        else:
            by_hour = refused.withColumn("batch", format_epoch(epoch("hour_ts"), "UTC", "yyyyMMddHH"))
            by_hour.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine)


def migrate(docs: DataFrame, store: str, suffix: str = "-copy", fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Copy every collection to ``<index><suffix>`` with the same type and bodies.

    Reads and writes in one job with no file in between; the source is only read.
    """
    copies = docs.select(
        F.concat("index_name", F.lit(suffix)).alias("index_name"), "doc_type", new_id().alias("doc_id"), "source"
    )
    write_documents(copies, store, fmt=fmt, options=options)
