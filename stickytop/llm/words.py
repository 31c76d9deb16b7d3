"""Words, lines and word windows of many texts at once, as flat numpy arrays.

The texts of an Arrow batch are joined into one byte buffer, and every step
(finding words, hashing them, hashing windows of them) is one numpy pass over
that buffer, so that Python does no work per word. Only ASCII bytes separate
words, so working on UTF-8 bytes gives the same words as working on
characters. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: ASCII white space separates words; everything else belongs to one.
WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Only letters, digits and non-ASCII characters belong to words.
PUNCTUATION = ~np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") + list(range(128, 256)))

#: Texts are taken in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, n of each at least."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > 16 * SLICE_BYTES:  # one very long text: not worth keeping
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; equal ranges have equal hashes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES[data]
    values *= up[: len(data)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of several texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``, where text ``i`` takes the bytes
    ``text_starts[i]:text_ends[i]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: list[bytes | None], separators: np.ndarray, lower: bool) -> Words:
    """Find the words of the texts; a null text has none."""
    parts = [t or b"" for t in texts]
    joined = b"\n".join(parts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    text_ends = np.cumsum(sizes + 1) - 1
    text_starts = text_ends - sizes
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~separators[data]
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    ends = np.flatnonzero(edges == -1)
    return Words(data, text_starts, text_ends, starts, ends, np.append(np.searchsorted(starts, text_starts), len(starts)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive word hashes, texts ignored."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    return mix(total)


def windows_inside(words: Words, size: int) -> np.ndarray:
    """Word indexes at which a window of ``size`` words of one text starts."""
    ends = np.repeat(words.first[1:], words.counts)
    at = np.arange(len(ends))
    return at[at + size <= ends]


def slices(texts: Iterable[bytes | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """Runs of consecutive texts of about ``limit`` bytes, each with its first index."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        if run and size + len(text or b"") > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text or b"") + 1
    if run:
        yield start, run


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column as UTF-8 byte strings; nulls stay None."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.large_binary()).to_pylist()
