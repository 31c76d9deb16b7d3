"""Rebuild monthly document indexes from their own documents.

Repeated loads leave several documents for one archive row, sometimes in the
index of another month. A rebuild keeps one of them in the month of its hour and
sets documents aside that can't be used. Each rebuild is a version of its own:
readers follow the newest complete one, so the old indexes stay in use until all
of the new ones are written, and a rebuild that stops halfway changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.config import INDEX_PREFIX
from stickytop.functions.text import INT32_MAX, INT32_MIN
from stickytop.operators.documents import document_body, monthly_index, parse_documents
from stickytop.sinks.documents import STORE_COLUMNS

FIELDS = ["app_id", "content", "count", "last_ts", "insert_ts", "mark"]
DOCUMENTS_SCHEMA = "doc_type string, doc_id string, source string, copies long, index_name string"


def split_usable(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed documents with all fields and times of 32 bits, and the others as they were stored."""
    parsed = parse_documents(docs, keep=("source",))
    usable = F.lit(True)
    for name in FIELDS:
        usable &= F.col(name).isNotNull()
    for name in ("last_ts", "insert_ts"):
        usable &= F.coalesce(F.col(name).between(INT32_MIN, INT32_MAX), F.lit(False))
    return parsed.where(usable), parsed.where(~usable).select(*STORE_COLUMNS)


def merged_documents(usable: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """One document for all that agree in type and fields, in its month, with the number of ``copies``.

    It keeps the smallest of their ids.
    """
    merged = usable.groupBy("doc_type", *FIELDS).agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"))
    index = monthly_index(F.timestamp_seconds("insert_ts"), prefix)
    return merged.select("doc_type", "doc_id", document_body(*FIELDS).alias("source"), "copies", index.alias("index_name"))


@dataclass(frozen=True)
class RebuiltIndexes:
    """Versions of rebuilt indexes under ``root``."""

    spark: SparkSession
    root: str

    def _complete(self) -> DataFrame:
        schema = "version int, folder string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/complete")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def _newest(self) -> tuple[int, str | None]:
        row = self._complete().orderBy(F.desc("version")).first()
        return (0, None) if row is None else (row.version, row.folder)

    def rebuild(self, docs: DataFrame, prefix: str = INDEX_PREFIX) -> None:
        """Rebuild from these documents (``index_name, doc_type, doc_id, source``), then let readers see the result."""
        version, folder = self._newest()[0] + 1, f"rebuild-{uuid.uuid4().hex}"
        usable, unusable = split_usable(docs)
        unusable.write.parquet(f"{self.root}/{folder}/unusable")
        merged_documents(usable, prefix).hint("rebalance", "index_name").write.partitionBy("index_name").parquet(f"{self.root}/{folder}/documents")
        self.spark.createDataFrame([(version, folder)], "version int, folder string").coalesce(1).write.mode("append").parquet(f"{self.root}/complete")

    def _read(self, part: str, schema: str) -> DataFrame:
        folder = self._newest()[1]
        return self.spark.createDataFrame([], schema) if folder is None else self.spark.read.schema(schema).parquet(f"{self.root}/{folder}/{part}")

    def documents(self) -> DataFrame:
        """The documents of the newest complete rebuild, with their ``copies``."""
        return self._read("documents", DOCUMENTS_SCHEMA)

    def unusable(self) -> DataFrame:
        """The documents that it set aside, with their bodies unchanged."""
        return self._read("unusable", ", ".join(f"{c} string" for c in STORE_COLUMNS))
