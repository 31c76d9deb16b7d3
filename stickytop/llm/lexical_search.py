"""Rank all documents for each item of a query set by the words they share.

No index of the documents is kept. The terms of all items form one Aho-Corasick
automaton, each guarded by a space at both ends so that only whole words match.
Sent to the tasks, it counts the terms straight from the texts: a first scan
finds how many documents hold each term, a second one scores the documents.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stickytop.llm.words import PUNCTUATION, column_bytes, slices

#: Documents reported for each item.
DEPTH = 20
#: Items are sent to the tasks in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
#: Documents and items scored at once.
CELLS = 1 << 21
#: A text is matched in windows of about this many bytes.
WINDOW_BYTES = 1 << 20
#: Salts of the first of two rankings, so that no task ranks all finds of an item.
SALTS = 32

_NORMAL = bytes(32 if PUNCTUATION[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))


class TermScanner:
    """Counts the terms of a block of items in texts."""

    def __init__(self, items: pa.Table):
        """``items`` has columns item_id and text; texts of one id form one item."""
        terms: dict[object, Counter] = {}
        for item, text in zip(items.column(0).to_pylist(), items.column(1).to_pylist(), strict=True):
            terms.setdefault(item, Counter()).update((text or "").encode().translate(_NORMAL).split(b" "))
        for own in terms.values():
            del own[b""]
        self.item_ids = pa.array(terms, items.schema.field(0).type)
        self.terms = sorted(set().union(*terms.values()))
        self._automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            self._automaton.add_word(f" {term.decode('latin-1')} ", i)
        self._automaton.make_automaton()
        number = {term: i for i, term in enumerate(self.terms)}
        found = sorted((number[t], item, times) for item, own in enumerate(terms.values()) for t, times in own.items())
        term, self.items, self.times = np.array(found, np.int64).reshape(-1, 3).T
        #: the items of term ``t`` are ``items[first[t]:first[t + 1]]``
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def count(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text, and (text, term, times) of each item term in it."""
        starts = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
        data = (b" " + b" ".join(t or b"" for t in texts) + b" ").translate(_NORMAL)
        space = np.frombuffer(data, np.uint8) == 32
        n_terms = np.diff(np.searchsorted(np.flatnonzero(space[:-1] & ~space[1:]), starts))
        found, start = [np.empty((0, 2), np.int64)], 0
        while self.terms and start < len(data) - 1:
            end = data.find(b" ", min(start + WINDOW_BYTES, len(data) - 1)) + 1
            matches = itertools.chain.from_iterable(self._automaton.iter(data[start:end].decode("latin-1")))  # a character for each byte
            found.append(np.fromiter(matches, np.int64).reshape(-1, 2) + (start, 0))
            start = end - 1
        ends, term = np.concatenate(found).T
        text = np.searchsorted(starts, ends, side="left") - 1
        keys, times = np.unique(text * max(1, len(self.terms)) + term, return_counts=True)
        return n_terms, *np.divmod(keys, max(1, len(self.terms))), times


def _statistics(documents: DataFrame, scanner) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each item term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(scanner.value.terms), np.int64)
        documents = length = 0
        for batch in batches:
            for _, texts in slices(column_bytes(batch, "text")):
                n_terms, _, term, _ = scanner.value.count(texts)
                documents += np.count_nonzero(n_terms)
                length += n_terms.sum()
                holding += np.bincount(term, minlength=len(holding))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.append(seen, (-2, -1)), "n": np.append(holding[seen], (documents, length))})

    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    n = {r["term"]: r["n"] for r in counted}
    return n.get(-2, 0), n.get(-1, 0), np.array([n.get(i, 0) for i in range(len(scanner.value.terms))], np.int64)


class _Best:
    """The best documents of each item that a task has seen."""

    def __init__(self, n_items: int, depth: int):
        self.depth = depth
        self.least = np.ones(n_items, np.int64)
        self.rows = np.empty((4, 0), np.int64)  # item, -score, whether the id is known, id

    def add(self, scores: np.ndarray, known: np.ndarray, ids: np.ndarray) -> None:
        text, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, [item, -scores[text, item], known[text], ids[text]]], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], np.arange(len(self.least)))
        rank = np.arange(rows.shape[1]) - first[rows[0]]
        full = rank == self.depth - 1
        self.least[rows[0][full]] = -rows[1][full]
        self.rows = rows[:, rank < self.depth]


def _score_block(documents: DataFrame, items: pa.Table, item_type: StructField, depth: int) -> DataFrame:
    scanner = documents.sparkSession.sparkContext.broadcast(TermScanner(items))
    n_documents, length, holding = _statistics(documents, scanner)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner.value
        n_items = len(scan.item_ids)
        best = _Best(n_items, depth)
        for batch in batches:
            ids, known = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for at, texts in slices(column_bytes(batch, "text")):
                n_terms, text, term, times = scan.count(texts)
                measure = 75 + 25 * n_terms * n_documents // max(1, length)
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * measure[text]))
                step = max(1, CELLS // max(1, n_items))
                for low in range(0, len(texts), step):
                    high = min(low + step, len(texts))
                    own = slice(*np.searchsorted(text, (low, high)))
                    n = np.diff(scan.first)[term[own]]
                    place = np.arange(n.sum()) + np.repeat(scan.first[term[own]] - np.cumsum(n) + n, n)
                    scores = np.zeros((high - low, n_items), np.int64)
                    np.add.at(scores.reshape(-1), np.repeat(text[own] - low, n) * n_items + scan.items[place], np.repeat(gain[own], n) * scan.times[place])
                    best.add(scores, known[at + low : at + high], ids[at + low : at + high])
        item, score, known, ids = best.rows
        yield pa.RecordBatch.from_arrays([scan.item_ids.take(pa.array(item)), pa.array(ids, mask=known == 0), pa.array(-score)], ["item_id", "doc_id", "score"])

    schema = StructType([item_type, StructField("doc_id", LongType()), StructField("score", LongType())])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, schema)


def search(documents: DataFrame, items: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The ``depth`` best documents of each item: item_id, rank, doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. A term weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))``, where ``df`` of
    ``N`` documents hold it, and gains less with each repetition and in documents
    longer than the average. Only scores above 0 are reported, equal ones by
    ascending doc_id with nulls first.

    Rows with the same item_id form one item, its repeated texts counted once; a
    null id is an id like any other. Every row of ``documents`` is a document of
    its own. Null and empty texts have no terms.
    """
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    scored = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        scored.append(_score_block(documents, own.toArrow(), items.schema["item_id"], depth))
    found = scored[0]
    for other in scored[1:]:
        found = found.unionByName(other)
    order = [F.desc("score"), F.asc("doc_id")]
    for salt in (F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)), F.lit(0)):
        found = found.withColumn("salt", salt)
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "salt").orderBy(*order))).filter(F.col("rank") <= depth)
    return found.select("item_id", "rank", "doc_id", "score")
