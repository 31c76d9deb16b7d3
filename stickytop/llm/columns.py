"""Compute columns from a text column in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stickytop.llm.words import column_bytes, slices

#: Tables with at most this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000
#: Rows whose texts are unpacked at once, to bound a worker's memory.
ROWS = 500


def with_text_columns(
    df: DataFrame,
    compute: Callable[[list[bytes | None]], Sequence],
    fields: Sequence[StructField],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns that ``compute`` derives from each text.

    ``compute`` gets UTF-8 texts (None for a null) and returns one array per
    field. ``keep`` names the input columns to keep, all by default. A kept
    column whose name equals a computed one is replaced by it.
    """
    computed = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in computed]
    source = df.select(*(F.col(f"`{c}`") for c in kept), *([] if text in kept else [F.col(f"`{text}`")]))
    schema = StructType([source.schema[c] for c in kept] + list(fields))
    names = schema.names

    def run(batches):
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            parts = [compute(texts) for _, texts in slices(column_bytes(batch, text))]
            if parts:
                columns = [pa.chunked_array([pa.array(p[i]) for p in parts]).combine_chunks() for i in range(len(fields))]
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + columns, names)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return source.mapInArrow(run, schema)


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that the table doesn't have."""
    taken = {c.lower() for c in df.columns}
    return base if base not in taken else f"{base}_{uuid.uuid4().hex[:8]}"


def join_by_size(left: DataFrame, right: DataFrame, on: Column, how: str) -> DataFrame:
    """Join with a stored table, broadcast only if it is known to be small."""
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)
