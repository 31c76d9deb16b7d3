"""Partition-wise transforms.

Simple row arithmetic stays a projection that Spark fuses into the scan's
generated code. For an arbitrary Python transform of whole batches,
``map_partitions`` streams Arrow record batches through the function without
materialising a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_partitions(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of every partition, lazily, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)
