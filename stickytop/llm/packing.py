"""Pack documents into training sequences of a fixed length.

Documents are cut into full sequences and a remainder. How to combine the
remainders is planned from the histogram of their lengths alone: all pairs and
triples of lengths that fill a sequence are enumerated, a non-negative least
squares fit says how often to use each, and the rounded counts become the plan.
Remainders left over are packed one after another, cut where a sequence ends,
so that only the last sequence has padding.

The plan depends on the histogram, not on the documents: a piece finds its
place from its length and its rank among pieces of that length, so packing
needs no shuffle of token ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stickytop.llm.columns import ROWS, join_by_size
from stickytop.llm.token_ids import encoder
from stickytop.llm.words import column_bytes, slices
from stickytop.session import scratch_path

SEQUENCE = 1024
#: Id after each document.
END_ID = 0


def fit_counts(parts: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Uses of each combination, at least 0, whose lengths add up nearest to the histogram.

    ``parts`` has a row per combination, padded with length 0. Accelerated
    projected gradient steps; the largest number of combinations that share a
    length bounds the step.
    """
    target = histogram.astype(float)
    flat = parts.ravel()

    def lengths_of(x: np.ndarray) -> np.ndarray:
        made = np.bincount(flat, np.repeat(x, parts.shape[1]), len(target))
        made[0] = 0
        return made

    step = 1 / max(1.0, float(parts.shape[1] * lengths_of(np.ones(len(parts))).max()))
    x = ahead = np.zeros(len(parts))
    t = 1.0
    for _ in range(rounds):
        error = lengths_of(ahead) - target
        error[0] = 0
        new = np.maximum(0, ahead - step * error[parts].sum(axis=1))
        faster = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + (t - 1) / faster * (new - x)
        x, t = new, faster
    return x


def combinations(histogram: np.ndarray, size: int) -> np.ndarray:
    """Pairs and triples of existing lengths that fill a sequence exactly, padded with 0."""
    there = np.flatnonzero(histogram[:size])
    a, b = np.meshgrid(there, there, indexing="ij")
    c = size - a - b
    fits = (a <= b) & ((c == 0) | ((c >= b) & (histogram[np.clip(c, 0, size)] > 0)))
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


@dataclass
class Plan:
    """Where the pieces of each length go.

    For length ``n``, the entries ``first[n]:first[n + 1]`` are runs of ranks
    that start at ``rank`` and go to consecutive sequences from ``sequence``
    on, at ``offset``. Ranks from ``used[n]`` on join the stream of leftovers,
    which starts at sequence ``rest`` and where length ``n`` begins at token
    ``stream[n]``.
    """

    size: int
    first: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    used: np.ndarray
    stream: np.ndarray
    rest: int

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the first token of each piece."""
        width = np.int64(1 << 40)
        keys = np.repeat(np.arange(len(self.used)), np.diff(self.first)) * width + self.rank
        run = np.searchsorted(keys, lengths * width + ranks, side="right") - 1
        planned = ranks < self.used[lengths]
        run = np.where(planned, run, 0)
        at = self.stream[lengths] + (ranks - self.used[lengths]) * lengths
        if not len(keys):
            return self.rest + at // self.size, at % self.size
        sequence = np.where(planned, self.sequence[run] + ranks - self.rank[run], self.rest + at // self.size)
        return sequence, np.where(planned, self.offset[run], at % self.size)


def plan_packing(histogram: np.ndarray, size: int = SEQUENCE) -> Plan:
    """Plan for ``histogram[n]`` pieces of each length n from 1 to ``size``."""
    left = histogram.astype(np.int64).copy()
    runs: list[tuple[int, int, int, int]] = []  # length, rank, sequence, offset
    sequence = 0
    if left[size]:
        runs.append((size, 0, 0, 0))
        sequence, left[size] = int(left[size]), 0
    parts = combinations(left, size)
    if len(parts):
        counts = np.rint(fit_counts(parts, left[:size])).astype(np.int64)
        for i in np.argsort(-counts, kind="stable"):
            if not counts[i]:
                break
            lengths = [int(n) for n in parts[i] if n]
            uses = int(min(counts[i], *(left[n] // k for n, k in Counter(lengths).items())))
            if uses:
                offset = 0
                for n in lengths:
                    runs.append((n, int(histogram[n] - left[n]), sequence, offset))
                    left[n] -= uses
                    offset += n
                sequence += uses
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 4)
    tokens = left * np.arange(size + 1)
    first = np.searchsorted(table[:, 0], np.arange(size + 2))
    return Plan(size, first, table[:, 1], table[:, 2], table[:, 3], histogram - left, np.cumsum(tokens) - tokens, sequence)


def cut_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Stored pieces of at most ``size`` ids, each numbered within its task and length.

    A null or empty text has the end id only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            doc_ids = batch.column(0)
            for at, texts in slices(column_bytes(batch, "text")):
                encoded = [e + END_ID.to_bytes(4, "little") for e in encoder(tokenizer).encode([(t or b"").decode() for t in texts])]
                tokens = np.array([len(e) // 4 for e in encoded])
                pieces = -(-tokens // size)
                doc = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, tokens[doc] - start)
                order = np.argsort(length, kind="stable")
                firsts = np.searchsorted(length[order], length[order])
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - firsts + seen[length[order]]
                seen += np.bincount(length, minlength=size + 1)
                ids = [encoded[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
                columns = [doc_ids.take(pa.array(at + doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), pa.array(np.full(len(doc), task)), pa.array(nth), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "task", "nth", "ids"])
        pa.default_memory_pool().release_unused()  # the worker lives on

    path = scratch_path(documents.sparkSession, "token-pieces")
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = source.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, task long, nth long, ids binary")
    pieces.write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.parquet(path)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and its ids.

    Every id of every document, with the end id after each, lies in exactly
    one piece. ids are little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    pieces = cut_documents(documents, tokenizer, size)
    path = scratch_path(spark, "piece-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    counts.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))).write.parquet(path)
    counts = spark.read.parquet(path)
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # one row per length
        histogram[row["length"]] = row["pieces"]
    plan = plan_packing(histogram, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            start, length, nth, before = (batch.column(i).to_numpy() for i in (1, 2, 4, 5))
            sequence, offset = plan.place(length, nth + before)
            over = np.maximum(0, offset + length - size)  # what goes on in the next sequence
            cut = np.flatnonzero(over)
            row = np.concatenate([np.arange(len(length)), cut])
            skip = np.concatenate([np.zeros(len(length), np.int64), (length - over)[cut]])
            size_of = np.concatenate([length - over, over[cut]])
            ids = batch.column(6)
            parts = [ids[r].as_py()[4 * s : 4 * (s + n)] for r, s, n in zip(row.tolist(), skip.tolist(), size_of.tolist(), strict=True)]
            columns = [batch.column(0).take(pa.array(row)), pa.array(start[row] + skip), pa.array(size_of), batch.column(3).take(pa.array(row))]
            columns += [pa.array(np.concatenate([sequence, sequence[cut] + 1])), pa.array(np.concatenate([offset, np.zeros(len(cut), np.int64)])), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        pa.default_memory_pool().release_unused()

    offsets = counts.select(F.col("length").alias("of_length"), F.col("task").alias("of_task"), "before")
    ranked = join_by_size(pieces, offsets, (F.col("length") == F.col("of_length")) & (F.col("task") == F.col("of_task")), "inner")
    return ranked.select("doc_id", "start", "length", "doc_tokens", "nth", "before", "ids").mapInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
