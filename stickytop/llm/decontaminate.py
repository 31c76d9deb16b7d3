"""Find benchmark passages in training documents.

The benchmark items, as sequences of normalised words, form one generalised
suffix automaton. A document is streamed through it while the length of the
longest match ending at each word is tracked; a match as long as a window of
an item marks its words as hit. Documents whose hit share exceeds a limit are
contaminated, and long hit spans can be cut out of the rest.

Most text can't reach a window: numpy first finds the runs of words in which
every neighbouring pair occurs in some item, and only runs as long as the
shortest window are streamed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from stickytop.llm.columns import unused_name, with_text_columns
from stickytop.llm.words import PUNCTUATION, Words, split_words, window_hashes

#: Consecutive item words that make a match; shorter items match as a whole.
WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20


class SuffixAutomaton:
    """Every run of words of every item, in a number of states linear in their length."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends: list[tuple[str, list[int]]] = []
        for name, words in items:
            if words:
                state = 0
                for word in words:
                    state = self._extend(state, word)
                ends.append((name, words))
        #: by state: length of a window that it stands for, and the items that have it
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in ends:
            size = min(window, len(words))
            state, length = 0, 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= size:
                    self.windows.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(name)
        self.shortest = min((min(window, len(w)) for _, w in ends), default=0)
        words = [np.array(w, np.uint64) for _, w in ends]
        self.vocabulary = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]))
        self.pairs = np.unique(np.concatenate([*(window_hashes(w, 2) for w in words), np.empty(0, np.uint64)]))

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the longest suffix at ``state`` continued by ``word``, cloned off if it shares one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _holder(self, state: int, size: int) -> int:
        """The state whose class contains the suffix of ``size`` words."""
        while self.link[state] >= 0 and self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest match that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def windows_ending(self, state: int, length: int) -> list[tuple[int, set[str]]]:
        """(length, items) of every window that the current match ends with."""
        found = []
        while state > 0:
            found += [(size, names) for size, names in self.windows.get(state, {}).items() if size <= length]
            state = self.link[state]
        return found

    def match(self, words: Words) -> tuple[np.ndarray, list[list[str]]]:
        """Flag of each word inside a window, and the matching items of each text."""
        n = len(words.counts)
        hit = np.zeros(len(words.starts) + 1, np.int32)
        items: list[set[str]] = [set() for _ in range(n)]
        if self.shortest and len(words.starts):
            hashes, text_of = words.hashes(), words.text_of_word()
            joined = np.zeros(len(hashes), bool)
            joined[1:] = _contains(self.pairs, window_hashes(hashes, 2)) & (text_of[1:] == text_of[:-1])
            starts = np.flatnonzero(~joined)
            ends = np.append(starts[1:], len(hashes))
            long = ends - starts >= self.shortest
            starts, ends = starts[long], ends[long]
            known = _contains(self.vocabulary, hashes[starts])
            for start, end in zip(starts[known].tolist(), ends[known].tolist(), strict=True):
                state = length = 0
                for at, word in enumerate(hashes[start:end].tolist(), start):
                    state, length = self.step(state, length, word)
                    if length >= self.shortest:
                        for size, names in self.windows_ending(state, length):
                            hit[at + 1 - size] += 1
                            hit[at + 1] -= 1
                            items[text_of[at]] |= names
        return np.cumsum(hit[:-1]) > 0, [sorted(i) for i in items]


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def build_automaton(benchmark: DataFrame, window: int = WINDOW) -> SuffixAutomaton:
    """The automaton of all items; benchmarks are small enough for the driver and every task.

    Items with a null id or without words match nothing.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), "text").filter("item_id is not null").distinct().collect()
    rows.sort(key=lambda r: (r[0], r[1] or ""))
    words = split_words([(r[1] or "").encode() for r in rows], PUNCTUATION, lower=True)
    hashes, first = words.hashes().tolist(), words.first.tolist()
    return SuffixAutomaton([(r[0], hashes[a:b]) for r, a, b in zip(rows, first, first[1:], strict=False)], window)


def match_documents(documents: DataFrame, automaton: SuffixAutomaton, keep: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Add n_words, n_hit and items (sorted ids of matching items); a null text has no words."""
    fields = [StructField(prefix + "n_words", LongType()), StructField(prefix + "n_hit", LongType()), StructField(prefix + "items", ArrayType(StringType()))]

    def compute(texts):
        words = split_words(texts, PUNCTUATION, lower=True)
        hit, items = automaton.match(words)
        n_hit = np.bincount(words.text_of_word()[hit], minlength=len(texts)).astype(np.int64)
        return words.counts, n_hit, pa.array(items, pa.list_(pa.string()))

    return with_text_columns(documents, compute, fields, keep=keep)


def contaminated(prefix: str = "") -> Column:
    """Whether the hit share of a document reaches the limit."""
    n_hit = F.col(f"{prefix}n_hit")
    return (n_hit > 0) & (HIT_SHARE * n_hit >= F.col(f"{prefix}n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that stay below the limit, unchanged."""
    prefix = unused_name(documents, "matched_")
    return match_documents(documents, build_automaton(benchmark), prefix=prefix).filter(~contaminated(prefix)).select(*documents.columns)


def cut_spans(documents: DataFrame, benchmark: DataFrame, longest: int = WINDOW) -> DataFrame:
    """Remove hit spans of at least ``longest`` words from the texts.

    A span goes with the separators up to the next word; a null text stays null.
    """
    automaton = build_automaton(benchmark)

    def compute(texts):
        words = split_words(texts, PUNCTUATION, lower=True)
        hit, _ = automaton.match(words)
        cleaned = []
        for i, text in enumerate(texts):
            a, b = words.first[i], words.first[i + 1]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b], [0]))))
            kept, at = [], 0
            for start, end in edges.reshape(-1, 2):
                if end - start >= longest:
                    kept.append(text[at : words.starts[a + start] - words.text_starts[i]])
                    at = words.starts[a + end] - words.text_starts[i] if a + end < b else len(text)
            cleaned.append(None if text is None else (b"".join(kept) + text[at:]).decode())
        return [pa.array(cleaned, pa.string())]

    return with_text_columns(documents, compute, [StructField("text", StringType())]).select(*documents.columns)
