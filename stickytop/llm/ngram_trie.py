"""Language-model scores from an n-gram trie in compact files.

Word pairs of all training texts are counted and stored as a trie of two
levels. The first has every word with its count, the share of probability left
for unseen successors and a pointer to its successors; the growing sequences of
words and pointers are Elias-Fano coded. The second has the successors of each
word in order, with their discounted probabilities in 8 bits. It is by far the
larger one and stays memory-mapped; a pair is found by a search among the
successors of its first word only.

The trie is cut into files by the hash of the first word, which are built by
independent tasks. Words are known by hashes: 48 bits for the first level, 32
among the successors of one word.
"""

from __future__ import annotations

import functools
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from stickytop.llm.columns import with_text_columns
from stickytop.llm.files import read_file, write_file
from stickytop.llm.near_duplicates import _numbers, _planes
from stickytop.llm.words import WHITESPACE, column_bytes, slices, split_words
from stickytop.session import scratch_path

WORD_BITS = 48
#: Stands for the end of a text, and for what comes before its first word.
END = 1
#: Steps of the 8-bit binary logarithms.
LOG_STEP = 1 / 8
#: Bytes of text counted by each task that builds a file.
GROUP_BYTES = 16 << 20
#: Pairs merged at once while a file is built.
MERGED_PAIRS = 1 << 20


def _pairs(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second token of every pair, and its text; each text ends with END."""
    words = split_words(texts, WHITESPACE, lower=True)
    ends = words.first[1:] + np.arange(len(texts))
    tokens = np.full(len(words.starts) + len(texts), END, np.uint64)
    place = np.ones(len(tokens), bool)
    place[ends] = False
    tokens[place] = (words.hashes() >> np.uint64(64 - WORD_BITS)) | np.uint64(2)
    before = np.roll(tokens, 1)
    before[:1] = END
    return before, tokens, np.repeat(np.arange(len(texts)), words.counts + 1)


def encode_growing(values: np.ndarray) -> list[np.ndarray]:
    """Elias-Fano code of a non-decreasing sequence: low bits as they are, high parts in unary."""
    top = int(values[-1]) if len(values) else 0
    low = max(0, (top // max(1, len(values))).bit_length() - 1)
    lows = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1) if low else np.zeros((0, 0))
    ones = np.zeros(len(values) + (top >> low) + 1, bool)
    ones[(values >> np.uint64(low)).astype(np.int64) + np.arange(len(values))] = True
    return [np.array([len(values), low]), np.packbits(lows.astype(bool).ravel()), np.packbits(ones)]


def decode_growing(shape: np.ndarray, lows: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The sequence of its Elias-Fano code."""
    n, low = shape.tolist()
    values = (np.flatnonzero(np.unpackbits(ones)) - np.arange(n)).astype(np.uint64) << np.uint64(low)
    bits = np.unpackbits(lows, count=n * low).reshape(n, low)
    for k in range(low):
        values |= bits[:, k].astype(np.uint64) << np.uint64(k)
    return values


def build_trie(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> bytes:
    """File content from pairs in order, without repeats."""
    starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else np.empty(0, np.int64)
    totals = np.add.reduceat(counts, starts) if len(first) else counts
    kinds = np.diff(np.append(starts, len(first)))
    out = io.BytesIO()
    share = counts / np.repeat(totals + kinds, kinds)  # Witten-Bell: new successors are as likely as there are kinds
    logs = np.clip(np.rint(-np.log2(share) / LOG_STEP), 0, 255).astype(np.uint8) if len(first) else np.empty(0, np.uint8)
    parts = [*encode_growing(first[starts]), *encode_growing(np.append(starts, len(first)).astype(np.uint64)), totals.astype(np.uint64), second.astype(np.uint32), logs]
    for part in parts:
        np.save(out, part, allow_pickle=False)
    return out.getvalue()


class Trie:
    """One file: find words and pairs."""

    def __init__(self, content):
        arrays, at = [], 0
        view = memoryview(content)
        for _ in range(9):  # arrays stay views of the mapped file
            source = io.BytesIO(view[at : at + 256])
            version = np.lib.format.read_magic(source)
            shape, _, kind = np.lib.format.read_array_header_1_0(source) if version == (1, 0) else np.lib.format.read_array_header_2_0(source)
            count = int(np.prod(shape))
            arrays.append(np.frombuffer(view, kind, count, at + source.tell()))
            at += source.tell() + count * kind.itemsize
        self.words = decode_growing(*arrays[:3])
        self.pointers = decode_growing(*arrays[3:6]).astype(np.int64)
        self.totals, self.second, self.logs = arrays[6:]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in the first level, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, -1)

    def successors(self, place: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Discounted probability of a pair (0 if unseen) and the share left for unseen successors."""
        known = place >= 0
        low, end = self.pointers[place] * known, self.pointers[np.minimum(place + 1, len(self.words))] * known
        kinds, total = end - low, np.where(known, self.totals[place], 0) if len(self.totals) else end
        high = end.copy()
        second = (second & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.second[np.minimum(middle, len(self.second) - 1)] < second)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        at = np.minimum(low, max(0, len(self.second) - 1))
        seen = known & (low < end)
        if len(self.second):
            seen &= self.second[at] == second
            seen_share = np.where(seen, np.exp2(self.logs[at] * -LOG_STEP), 0)
        else:
            seen_share = np.zeros(len(second))
        return seen_share, np.where(known, kinds / np.maximum(1, total + kinds), 1.0)


def _part(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(16)) * np.uint64(parts) >> np.uint64(WORD_BITS - 16)).astype(np.int64)


def _merged(runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One run of pairs in order from several, the counts of equal pairs added up."""
    first, second, counts = (np.concatenate(c) for c in zip(*runs, strict=True))
    order = np.lexsort((second, first))
    first, second, counts = first[order], second[order], counts[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    return first[new], second[new], np.add.reduceat(counts, new)


def train(texts: DataFrame) -> tuple[list[str], int, int]:
    """Count all pairs of the texts; returns the trie's files, the number of tokens and of different ones."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // GROUP_BYTES))
    folder = scratch_path(spark, "ngram-trie")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in slices(column_bytes(batch, "text"), 8 << 20):
                pairs = [_pairs(small)[:2] for _, small in slices(run)]
                first, second = (np.concatenate(p) for p in zip(*pairs, strict=True))
                second = second & np.uint64(0xFFFFFFFF)
                order = np.lexsort((second, first))
                first, second = first[order], second[order]
                new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
                counts = np.diff(np.append(new, len(first))).astype(np.uint32)
                first, second = first[new], second[new].astype(np.uint32)
                cuts = np.searchsorted(_part(first, parts), np.arange(parts + 1)).tolist()
                rows = [(k, _planes(np.diff(first[a:b], prepend=np.uint64(0))), _planes(second[a:b]), _planes(counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                yield pa.RecordBatch.from_pydict(dict(zip(("part", "first", "second", "counts"), map(list, zip(*rows, strict=True)), strict=True)))

    def build(table: pa.Table) -> pa.Table:
        runs, size = [], 0
        for row in range(table.num_rows):
            first, second, counts = (table.column(k)[row].as_py() for k in (1, 2, 3))
            runs.append((np.cumsum(_numbers(first, np.uint64), dtype=np.uint64), _numbers(second, np.uint32), _numbers(counts, np.uint32).astype(np.int64)))
            size += len(runs[-1][0])
            if size > len(runs[0][0]) + MERGED_PAIRS:
                runs = [_merged(runs)]
                size = len(runs[0][0])
        first, second, counts = _merged(runs)
        part = table.column(0)[0].as_py()
        path = write_file(folder, f"part-{part:06d}", build_trie(first, second, counts))
        return pa.table({"part": [part], "path": [path], "tokens": [int(counts.sum())], "kinds": [len(np.unique(first))]})

    dealt = texts.select("text").mapInArrow(deal, "part long, first binary, second binary, counts binary")
    listed = scratch_path(spark, "trie-files")
    dealt.groupBy("part").applyInArrow(build, "part long, path string, tokens long, kinds long").write.parquet(listed)
    rows = spark.read.parquet(listed).orderBy("part").collect()  # one row per file
    paths = [""] * parts
    for row in rows:
        paths[row["part"]] = row["path"]
    return paths, sum(r["tokens"] for r in rows), sum(r["kinds"] for r in rows)


@functools.lru_cache(maxsize=4096)
def _open(path: str) -> Trie:
    return Trie(read_file(path)) if path else Trie(build_trie(np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.int64)))


def _by_file(words: np.ndarray, paths: list[str]) -> Iterator[tuple[str, np.ndarray]]:
    """The places of the words that each file holds; files without any are left out."""
    part = _part(words, len(paths))
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for at in np.split(order, starts[1:]) if len(order) else ():
        yield paths[part[at[0]]], at


def score_texts(texts: list[bytes | None], paths: list[str], tokens: int, kinds: int) -> list[np.ndarray]:
    """Tokens, known tokens, log10 probability by single words, and by the trie, of each text."""
    before, token, text = _pairs(texts)
    counts, seen, left = np.zeros(len(token)), np.zeros(len(token)), np.ones(len(token))
    for path, at in _by_file(token, paths):
        trie = _open(path)
        place = trie.find(token[at])
        counts[at] = np.where(place >= 0, trie.totals[place], 0) if len(trie.totals) else 0
    for path, at in _by_file(before, paths):
        trie = _open(path)
        if len(trie.totals):
            seen[at], left[at] = trie.successors(trie.find(before[at]), token[at])
    single = (counts + 1) / (tokens + kinds + 1)
    total = lambda values: np.bincount(text, values, len(texts))
    return [np.bincount(text, minlength=len(texts)), total(counts > 0).astype(np.int64), total(np.log10(single)), total(np.log10(np.minimum(1, seen + left * single)))]


def score_documents(documents: DataFrame, training: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add n_tokens, n_known, base_score, score and train_tokens; a null or empty text is its end alone."""
    paths, tokens, kinds = train(training)
    fields = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    scored = with_text_columns(documents, lambda texts: score_texts(texts, paths, tokens, kinds), fields, keep=keep)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
