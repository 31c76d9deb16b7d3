"""Token ids of a corpus in wavelet-matrix files.

A shard holds the ids of consecutive documents as one bit-plane per binary
digit, with running counts of the ones. From that single file, which takes as
many bits per token as the largest id has, a reader gets the token at any
place, the number of times a token occurs in any range, and the place of its
n-th occurrence, without unpacking the ids.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stickytop.llm.files import read_file, write_file
from stickytop.llm.token_ids import encoder
from stickytop.llm.words import column_bytes, slices
from stickytop.session import scratch_path

#: A shard is closed once it has this many tokens.
SHARD_TOKENS = 1 << 22
#: Id after each document.
END_ID = 0

_BLOCK = 512  # bits per running count
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """Rank, select and access on a sequence of non-negative integers."""

    def __init__(self, size: int, planes: np.ndarray):
        """``planes`` has a row of packed bits for each digit, highest first."""
        self.size = size
        self.planes = planes
        counts = _ONES[planes].reshape(len(planes), -1, _BLOCK // 8).sum(axis=2, dtype=np.int64)
        self._before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)
        self.zeros = size - self._before[:, -1]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(values.max(initial=0)).bit_length())
        width = -(-max(1, len(values)) // _BLOCK) * _BLOCK // 8
        planes = np.zeros((digits, width), np.uint8)
        values = values.astype(np.min_scalar_type((1 << digits) - 1))
        for row, digit in enumerate(reversed(range(digits))):
            ones = values & values.dtype.type(1 << digit) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[row, : len(packed)] = packed
            values = np.concatenate([np.compress(~ones, values), np.compress(ones, values)])
        return cls(len(values), planes)

    def _rank(self, row: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        block = at // _BLOCK
        total = self._before[row][block].copy()
        first = block * (_BLOCK // 8)
        last = at >> 3
        for k in range(_BLOCK // 8):
            byte = first + k
            inside = byte < last
            if not inside.any():
                break
            total[inside] += _ONES[self.planes[row][byte[inside]]]
        part = at & 7
        odd = part > 0
        total[odd] += _ONES[self.planes[row][last[odd]] & ((1 << part[odd]) - 1)]
        return total

    def _bits(self, row: int) -> np.ndarray:
        return np.unpackbits(self.planes[row], count=self.size, bitorder="little").view(bool)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        at = np.asarray(at, np.int64)
        value = np.zeros(len(at), np.int64)
        for row in range(len(self.planes)):
            one = (self.planes[row][at >> 3] >> (at & 7)) & 1 == 1
            ones = self._rank(row, at)
            at = np.where(one, self.zeros[row] + ones, at - ones)
            value = value << 1 | one
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences within [start, end) lie after the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for row in range(len(self.planes)):
            a, b = self._rank(row, np.array([start, end]))
            one = value >> (len(self.planes) - 1 - row) & 1
            start, end = (self.zeros[row] + a, self.zeros[row] + b) if one else (start - a, end - b)
        return int(start), int(end)

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in a range."""
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def select(self, value: int, nth: int) -> int:
        """The place of the nth occurrence, counted from 0."""
        start, end = self._range(value, 0, self.size)
        if not 0 <= nth < end - start:
            raise IndexError(f"{value} occurs {end - start} times")
        at = start + nth
        for row in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - row) & 1
            wanted = at - self.zeros[row] if one else at
            low, high = 0, self.size
            while low < high:  # the first place with more than ``wanted`` such bits up to it
                middle = (low + high) // 2
                ones = int(self._rank(row, np.array([middle + 1]))[0])
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return int(at)

    def decode(self) -> np.ndarray:
        """All values in order, undoing one plane after the other."""
        values = np.zeros(self.size, np.uint32)
        for row in reversed(range(len(self.planes))):
            ones = self._bits(row)
            above = np.empty_like(values)
            above[~ones] = values[: self.zeros[row]]
            above[ones] = values[self.zeros[row] :] | np.uint32(1 << (len(self.planes) - 1 - row))
            values = above
        return values


def pack_shard(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """File content: document ids (with nulls), their token counts, then the bit-planes."""
    out = io.BytesIO()
    matrix = WaveletMatrix.build(ids)
    known = np.array([d is not None for d in doc_ids])
    for array in (np.array([d or 0 for d in doc_ids], np.int64), known, np.array(lengths, np.int64), np.array([matrix.size]), matrix.planes):
        np.save(out, array, allow_pickle=False)
    return out.getvalue()


def open_shard(content) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, token counts and the wavelet matrix of a shard's content."""
    source = io.BytesIO(content)
    doc_ids, known, lengths, size, planes = (np.load(source, allow_pickle=False) for _ in range(5))
    return [int(d) if k else None for d, k in zip(doc_ids, known, strict=True)], lengths, WaveletMatrix(int(size[0]), planes)


def write_shards(documents: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode all documents in ascending doc_id order into shard files under ``folder``.

    Returns the list of files: part, shard (their order), path and tokens.
    Nulls in doc_id come first; equal ids are ordered by text. A null or empty
    text has the end id only.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []
        tokens = 0

        def close():
            lengths = [len(e) // 4 for e in encoded]
            path = write_file(folder, f"part-{part:06d}-{shard:04d}", pack_shard(doc_ids, lengths, np.frombuffer(b"".join(encoded), "<u4")))
            return pa.RecordBatch.from_pydict({"part": [part], "shard": [shard], "path": [path], "tokens": [tokens]})

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at, texts in slices(column_bytes(batch, "text")):
                new = [e + END_ID.to_bytes(4, "little") for e in encoder(tokenizer).encode([(t or b"").decode() for t in texts])]
                doc_ids += ids[at : at + len(texts)]
                encoded += new
                tokens += sum(map(len, new)) // 4
                if tokens >= SHARD_TOKENS:
                    yield close()
                    shard, tokens = shard + 1, 0
                    doc_ids, encoded = [], []
        if encoded:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    path = scratch_path(documents.sparkSession, "shard-list")
    ordered.mapInArrow(write, "part long, shard long, path string, tokens long").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def read_shards(shards: DataFrame) -> DataFrame:
    """One row per document from the files: doc_id, start, n_tokens and ids_crc32."""
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("tokens").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc_ids, lengths, matrix = open_shard(read_file(path))
                ids = matrix.decode().astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.select("path", "start").repartition(shards.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
