"""Align the tokens of two tokenizers over a corpus.

The same text is encoded by a byte-level BPE (A) and by a piece model with byte
fallback (B). Both cover the same bytes, so the byte offsets at which a token of
each ends cut them into groups, and an A and a B token of one group are linked.
How many documents link a pair of ids says how well one stands for the other,
for example when embeddings move from one vocabulary to the other.

Most groups hold one token of each kind with the same bytes. An array made from
the two vocabularies gives the B id with the bytes of each A id, so these pairs
are counted by A id alone, in arrays as long as the vocabulary. Only the other
pairs are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from stickytop.llm.columns import with_text_columns
from stickytop.llm.token_ids import PieceEncoder
from stickytop.session import scratch_path

#: Encoded texts are taken in parts of about this many characters, to bound memory.
PART_CHARS = 1 << 19
#: Words that a worker remembers for each tokenizer before it starts afresh.
MAX_WORDS = 250_000
#: Documents whose pairs are looked up at once.
RATED_ROWS = 1000
#: Bits for an id in a pair of ids.
PAIR_BITS = 22
#: Pair counts sent to the tasks at once.
BLOCK_PAIRS = 4_000_000
#: Groups with more links than this are counted by distinct ids, not link by link.
MANY_LINKS = 1 << 12

_SPACE = "▁"  # how piece models write a space
_FIRST = "x"  # a token that is always cut off before a space


def _byte_letters() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte: printable ones as they are, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceModel:
    """Encodes texts to the ids of a piece model, each different word once."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("pieces with a space after another character can't be encoded word by word")
        self.fallback = {i for i in range(len(pieces)) if self._model.is_byte(i)}
        self.token_bytes = [bytes([int(p[3:5], 16)]) if i in self.fallback else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers, beginning with the space that the model adds."""
        cut = [t.split(" ") for t in texts]
        if len(self._known) > MAX_WORDS:
            self._known.clear()
        known = self._known
        new = [w for w in set().union(*cut) if w not in known]
        known.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(new, self._model.encode(new, num_threads=1), strict=True))
        # Spaces next to each other can share a piece, so such texts are encoded whole.
        return [np.array(self._model.encode(t), "<u4").tobytes() if "" in words else b"".join(map(known.__getitem__, words)) for t, words in zip(texts, cut, strict=True)]


@dataclass
class Part:
    """What a part of a text adds to its document."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    pairs: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns texts; a pair of ids is the number ``a << 22 | b``."""

    def __init__(self, path_a: str, path_b: str):
        from tokenizers import Tokenizer

        self._a, self._b = PieceEncoder(path_a, MAX_WORDS), PieceModel(path_b)
        letters, vocabulary = _byte_letters(), Tokenizer.from_file(path_a).get_vocab(with_added_tokens=True)
        bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            bytes_a[i] = bytes(map(letters.__getitem__, token)) if all(c in letters for c in token) else token.encode()
        bytes_b = self._b.token_bytes
        self.size_a, self.size_b = len(bytes_a), len(bytes_b)
        self._sizes = np.fromiter(map(len, bytes_a), np.int64), np.fromiter(map(len, bytes_b), np.int64)
        self._bytes = np.array([*bytes_a, None], object)[:-1], np.array([*bytes_b, None], object)[:-1]
        by_bytes = {t: i for i, t in enumerate(bytes_b)}
        by_bytes |= {t: i for i, t in enumerate(bytes_b) if i not in self._b.fallback}
        #: by A id: the pair with the B id of the same bytes, or -1
        self.same_pair = np.array([i << PAIR_BITS | by_bytes[t] if t in by_bytes else -1 for i, t in enumerate(bytes_a)], np.int64)
        marks = [(self.size_a, b","), (self.size_a, b"|"), (self.size_b, b","), (self.size_b, b";")]
        self._written = np.array([b"%d%s" % (i, mark) for size, mark in marks for i in range(size)], object)

    def align(self, texts: list[str]) -> list[Part | None]:
        """Align texts, None where the tokens don't give back a space and the text."""
        ids_a = [i[4:] for i in self._a.encode([f"{_FIRST} {t}" for t in texts])]
        ids_b = self._b.encode(texts)
        expected = [b" " + t.encode() for t in texts]
        good = [all(b"".join(table[np.frombuffer(i, "<u4")]) == e for table, i in zip(self._bytes, ids, strict=True)) for e, ids in zip(expected, zip(ids_a, ids_b, strict=True), strict=True)]
        parts = iter(self._align_ids([i for i, g in zip(ids_a, good, strict=True) if g], [i for i, g in zip(ids_b, good, strict=True) if g]))
        return [next(parts) if g else None for g in good]

    def _align_ids(self, ids_a: list[bytes], ids_b: list[bytes]) -> Iterator[Part]:
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (ids_a, ids_b))
        if not len(a):
            return
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        is_end = np.zeros((2, ends_a[-1] + 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]  # the last tokens of their groups
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b

        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first_b[group_a]] = a + self.size_a * last_a
        written[np.arange(len(b)) + (first_a + in_a)[group_b]] = b + 2 * self.size_a + self.size_b * last_b

        text_ends = np.cumsum([len(i) // 4 for i in ids_a]), np.cumsum([len(i) // 4 for i in ids_b])
        text_of = np.repeat(np.arange(len(ids_a)), np.diff(text_ends[0], prepend=0))[first_a]  # by group
        text, pairs, links = self._links(a, b, in_a, in_b, first_a, first_b, text_of)
        cuts = np.searchsorted(text, np.arange(len(ids_a) + 1))
        groups = np.bincount(text_of, minlength=len(ids_a))
        start_a = start_b = 0
        for i, (end_a, end_b) in enumerate(zip(*text_ends, strict=True)):
            digest = b"".join(self._written[written[start_a + start_b : end_a + end_b]])
            yield Part(end_a - start_a, end_b - start_b, groups[i], digest, pairs[cuts[i] : cuts[i + 1]], links[cuts[i] : cuts[i + 1]])
            start_a, start_b = end_a, end_b

    def _links(self, a, b, in_a, in_b, first_a, first_b, text_of) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different (text, pair) in order, with their numbers of links."""
        pairs = in_a * in_b
        few = np.flatnonzero(pairs <= MANY_LINKS)
        of = np.repeat(few, pairs[few])
        at = np.arange(len(of)) - np.repeat(np.cumsum(pairs[few]) - pairs[few], pairs[few])
        linked = a[first_a[of] + at // in_b[of]] << PAIR_BITS | b[first_b[of] + at % in_b[of]]
        keys, counts = np.unique(text_of[of] << 2 * PAIR_BITS | linked, return_counts=True)
        for g in np.flatnonzero(pairs > MANY_LINKS):
            own_a, times_a = np.unique(a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
            own_b, times_b = np.unique(b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
            keys = np.concatenate([keys, (text_of[g] << 2 * PAIR_BITS | own_a[:, None] << PAIR_BITS | own_b).ravel()])
            counts = np.concatenate([counts, (times_a[:, None] * times_b).ravel()])
        keys, counts = _add_up(keys, counts)
        return keys >> 2 * PAIR_BITS, keys & (1 << 2 * PAIR_BITS) - 1, counts


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their counts."""
    if not len(keys) or (keys[1:] > keys[:-1]).all():
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process and pair of files."""
    return Aligner(path_a, path_b)


def _parts(text: str) -> Iterator[str]:
    """A long text cut at single spaces between visible characters, where both tokenizers always cut."""
    start, at = 0, PART_CHARS
    while 0 < (at := text.find(" ", at)) < len(text) - 1:
        if text[at - 1].isspace() or text[at + 1].isspace():
            at += 1
        else:
            yield text[start:at]
            start, at = at + 1, at + 1 + PART_CHARS
    yield text[start:]


class _Totals:
    """What the parts of one text add up to."""

    def __init__(self) -> None:
        self.parts = self.n_a = self.n_b = self.n_groups = 0
        self.good = True
        self.digest = hashlib.sha256()
        self.pairs = self.links = np.empty(0, np.int64)

    def add(self, part: Part | None) -> None:
        self.good &= part is not None
        if self.good:
            self.digest.update((b";" if self.parts else b"") + part.groups[:-1])
            self.parts += 1
            self.n_a += part.n_a
            self.n_b += part.n_b
            self.n_groups += part.n_groups
            self.pairs, self.links = _add_up(np.concatenate([self.pairs, part.pairs]), np.concatenate([self.links, part.links]))

    def row(self) -> tuple:
        if not self.good or not self.parts:
            return 0, 0, 0, 0, "", *[np.empty(0, np.int64)] * 2
        return self.n_a, self.n_b, self.n_groups, self.links.sum(), self.digest.hexdigest(), self.pairs, self.links


def _align_texts(align: Aligner, texts: list[bytes | None]) -> list[_Totals]:
    totals = [_Totals() for _ in texts]
    waiting: list[tuple[_Totals, str]] = []

    def flush() -> None:
        for (total, _), part in zip(waiting, align.align([t for _, t in waiting]), strict=True):
            total.add(part)
        waiting.clear()

    chars = 0
    for total, text in zip(totals, texts, strict=True):
        for part in _parts(text.decode()) if text else ():
            waiting.append((total, part))
            chars += len(part)
            if chars >= PART_CHARS:
                flush()
                chars = 0
    flush()
    return totals


_FIELDS = [
    *(StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")),
    StructField("groups_sha256", StringType()),
    *(StructField(name, ArrayType(LongType())) for name in ("pairs", "links")),
]


def align_documents(documents: DataFrame, path_a: str, path_b: str, keep: list[str] | None = None) -> DataFrame:
    """Align every text and store a row for each: the ``keep`` columns, then

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups_sha256`` of the
    groups written as ``a1,a2|b1;a3|b2`` in decimal ids; the different linked
    ``pairs`` (``a << 22 | b``) and how many ``links`` each has.

    Texts that are null or empty, or that a tokenizer doesn't give back byte for
    byte, have zeros, an empty digest and no pairs. Repeated rows stay apart.
    """

    def compute(texts):
        columns = zip(*(t.row() for t in _align_texts(aligner(path_a, path_b), texts)), strict=True)
        return [pa.array(c, pa.list_(pa.int64()) if f.name in ("pairs", "links") else None) for c, f in zip(columns, _FIELDS, strict=True)]

    path = scratch_path(documents.sparkSession, "aligned-documents")
    with_text_columns(documents, compute, _FIELDS, keep=keep).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def count_pairs(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How many documents link each pair of ids: a_id, b_id, documents and best.

    ``best`` marks the most frequent B ids of an A id, ties included. Pairs of
    the same bytes leave a task as one sum per A id, whatever it has read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(path_a, path_b)
        same = np.zeros(align.size_a, np.int64)

        def rows(pairs, documents):
            return pa.RecordBatch.from_pydict({"a_id": pairs >> PAIR_BITS, "b_id": pairs & (1 << PAIR_BITS) - 1, "documents": documents})

        for batch in batches:
            pairs = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            a = pairs >> PAIR_BITS
            exact = align.same_pair[a] == pairs
            same += np.bincount(a[exact], minlength=align.size_a)
            yield rows(*np.unique(pairs[~exact], return_counts=True))
        seen = np.flatnonzero(same)
        yield rows(align.same_pair[seen], same[seen])

    counted = aligned.select("pairs").mapInArrow(count, "a_id long, b_id long, documents long")
    path = scratch_path(aligned.sparkSession, "pair-counts")
    counted.groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents")).write.parquet(path)
    counts = aligned.sparkSession.read.parquet(path)
    most = counts.groupBy("a_id").agg(F.max("documents").alias("most"))  # no longer than the vocabulary
    return counts.join(F.broadcast(most), "a_id").select("a_id", "b_id", "documents", (F.col("documents") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the pairs of each aligned document by n_best and count_sum.

    ``n_best`` counts the links whose pair is a best one, ``count_sum`` adds up
    the documents of every link's pair. Counts are sent to the tasks in blocks of
    at most ``BLOCK_PAIRS``; each further block takes another pass over the pairs.
    """
    spark = aligned.sparkSession
    blocks = max(1, -(-counts.count() // BLOCK_PAIRS))
    rated = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        part = counts.filter(F.pmod("a_id", F.lit(blocks)) == block)
        columns = part.select((F.shiftleft("a_id", PAIR_BITS) + F.col("b_id")).alias("pair"), "documents", "best").orderBy("pair").toArrow()
        table = spark.sparkContext.broadcast([c.to_numpy() for c in columns.columns])
        rated = rated.mapInArrow(_rating(table, rated.columns), rated.schema)
        if block < blocks - 1:
            path = scratch_path(spark, "rated-links")
            rated.write.parquet(path)
            rated = spark.read.parquet(path)
    return rated.drop("pairs", "links")


def _rating(table, names: list[str]):
    """Adds what one block of pair counts says about each document."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = table.value
        for batch in (b.slice(at, RATED_ROWS) for b in batches for at in range(0, b.num_rows, RATED_ROWS)):
            columns = dict(zip(names, batch.columns, strict=True))
            linked, links = (columns[c].flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "links"))
            ends = np.cumsum(columns["pairs"].value_lengths().to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(pairs, linked), max(0, len(pairs) - 1))
            found = links * (pairs[at] == linked) if len(pairs) else np.zeros(len(linked), np.int64)
            for name, values in (("n_best", found * best[at] if len(pairs) else found), ("count_sum", found * documents[at] if len(pairs) else found)):
                sums = np.append(0, np.cumsum(values))[np.append(0, ends)]
                columns[name] = pa.array(columns[name].to_numpy() + np.diff(sums))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return rate
