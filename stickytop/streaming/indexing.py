"""Loading archive hours into monthly indexes as their files arrive.

Each micro-batch of new archive files is parsed, turned into documents and
stored as one batch of the document store. A micro-batch replayed after a
restart replaces its own documents, and the file source's checkpoint makes sure
no file is skipped. Lines with malformed numbers go to a quarantine folder of
the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stickytop.config import DOC_TYPE, INDEX_PREFIX
from stickytop.plans.indexing import index_archive
from stickytop.sources.archive import quarantine_archive_lines


@dataclass
class ArchiveIndexer:
    store: str
    quarantine: str
    prefix: str = INDEX_PREFIX
    doc_type: str = DOC_TYPE
    fmt: str = "parquet"
    options: dict[str, str] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        index_archive(
            batch,
            self.store,
            self.prefix,
            self.doc_type,
            batch=f"stream-{batch_id}",
            fmt=self.fmt,
            options=self.options,
        )
        quarantine_archive_lines(batch).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")

    def start(self, archive_lines: DataFrame, checkpoint: str, available_now: bool = True):
        writer = archive_lines.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
