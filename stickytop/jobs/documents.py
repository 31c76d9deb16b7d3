"""Document-collection jobs: indexing archives, export, load, migration and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.config import DOC_TYPE, INDEX_PREFIX
from stickytop.jobs.schedule import ARCHIVE_HOUR, EXPORT_DOC_TYPE, EXPORT_INDEX, LOAD_INDEX
from stickytop.operators.documents import (
    collection_counts,
    duplicate_bodies,
    parse_documents,
    validate_documents,
)
from stickytop.plans.index_rebuild import FIELDS, RebuiltIndexes
from stickytop.plans.indexing import index_archive, migrate
from stickytop.session import scratch_path
from stickytop.sinks.documents import export_documents, load_documents, read_export, read_store, write_documents
from stickytop.sources import read_table, scan_hour

DOC_OUTPUT = ["index_name", "doc_type", "app_id", "content", "count", "last_timestamp", "insert_timestamp", "mark"]


def stored_docs(spark: SparkSession, tables: str) -> DataFrame:
    """The stored collections as ``index_name, doc_type, doc_id, source``."""
    return read_table(spark, tables, "index_docs").select("index_name", "doc_type", "doc_id", "source")


def _read_back_documents(spark: SparkSession, store: str) -> DataFrame:
    docs = read_store(spark, store)
    return parse_documents(docs).select(
        "index_name",
        "doc_type",
        "app_id",
        "content",
        "count",
        F.col("last_ts").alias("last_timestamp"),
        F.col("insert_ts").alias("insert_timestamp"),
        "mark",
    )


def index_archive_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load the last archived hour into its monthly index; return the stored documents."""
    store = scratch_path(spark, "index")
    lines = scan_hour(read_table(spark, tables, "archive_lines"), ARCHIVE_HOUR)
    index_archive(lines, store, INDEX_PREFIX, DOC_TYPE, quarantine=f"{store}-quarantine")
    return _read_back_documents(spark, store)


def index_archive_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load every archived hour into the monthly index of its processed hour."""
    store = scratch_path(spark, "index")
    index_archive(read_table(spark, tables, "archive_lines"), store, INDEX_PREFIX, DOC_TYPE, quarantine=f"{store}-quarantine")
    return _read_back_documents(spark, store)


def export_index_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Export one collection's bodies to a CRLF-terminated file; return its lines."""
    path = scratch_path(spark, "export")
    export_documents(stored_docs(spark, tables), EXPORT_INDEX, EXPORT_DOC_TYPE, path)
    return read_export(spark, path)


def load_index_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Export one collection, bulk-load the file into a new index; return that index."""
    path = scratch_path(spark, "export")
    store = scratch_path(spark, "store")
    export_documents(stored_docs(spark, tables), EXPORT_INDEX, EXPORT_DOC_TYPE, path)
    write_documents(load_documents(spark, path, LOAD_INDEX, EXPORT_DOC_TYPE), store)
    return read_store(spark, store).where(F.col("index_name") == LOAD_INDEX).select("index_name", "doc_type", "source")


def migrate_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Copy every collection to ``<index>-copy``; return the copies as stored."""
    store = scratch_path(spark, "store")
    migrate(stored_docs(spark, tables), store, "-copy")
    return read_store(spark, store).select("index_name", "doc_type", "source")


def clean_index_rebuild_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the monthly indexes without repeated loads; return the documents as stored."""
    indexes = RebuiltIndexes(spark, scratch_path(spark, "rebuilt-indexes"))
    indexes.rebuild(stored_docs(spark, tables))
    return parse_documents(indexes.documents(), keep=("copies",)).select("index_name", "doc_type", *FIELDS, "copies")


def parse_index_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed metric columns of every stored document."""
    return parse_documents(stored_docs(spark, tables))


def document_body_validation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents that break the metric document schema, with the reason."""
    return validate_documents(stored_docs(spark, tables))


def duplicate_document_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bodies stored more than once in one index and type."""
    return duplicate_bodies(stored_docs(spark, tables))


def monthly_index_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and distinct bodies per index and type."""
    return collection_counts(stored_docs(spark, tables))
