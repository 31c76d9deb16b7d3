"""Toxicity classifier on subword vectors.

A word is the bag of its character n-grams. Their embeddings are averaged and
a linear softmax tells how likely the word is toxic; misspelt and inflected
words share n-grams, and so vectors, with the words they come from. Embeddings
and softmax are trained together from document labels alone.

A document is judged by the average over its words, which a last softmax turns
into its probability. So a text doesn't become more toxic by being long, and the
rare mistakes about single words don't add up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from stickytop.llm.columns import unused_name, with_text_columns
from stickytop.llm.words import PUNCTUATION, hash_ranges, mix, slices, split_words
from stickytop.session import scratch_path

BUCKETS = 1 << 18
DIMENSIONS = 8
SIZES = (3, 4, 5, 6)
THRESHOLD = 0.5
#: Averages below this count as this much.
LEAST_AVERAGE = 1e-6
#: Labelled documents of each class to learn from, and the most characters used of each.
MAX_TRAINING = 2000
MAX_TRAINING_CHARS = 50_000
#: Passages taken from a text longer than that.
EXCERPTS = 4


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)


def _subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte n-grams of each word, its ends marked, and the word each belongs to."""
    marked = [b"<" + w + b">" for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    word = np.repeat(np.arange(len(marked)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    buckets, owners = [], []
    for size in SIZES:
        at = np.flatnonzero(left >= size)
        buckets.append(_bucket(hash_ranges(data, at, at + size)))
        owners.append(word[at].astype(np.int32))
    ends = np.cumsum(sizes)
    buckets.append(_bucket(mix(hash_ranges(data, ends - sizes, ends))))
    owners.append(np.arange(len(marked), dtype=np.int32))
    return np.concatenate(buckets), np.concatenate(owners)


def _document_words(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Different words of all texts, and the pairs (text, word) in which they occur."""
    found = split_words(texts, PUNCTUATION, lower=True)
    _, firsts, word = np.unique(found.hashes(), return_index=True, return_inverse=True)
    data = found.data.tobytes()
    words = [data[a:b] for a, b in zip(found.starts[firsts].tolist(), found.ends[firsts].tolist(), strict=True)]
    pairs = np.unique(found.text_of_word() * max(1, len(words)) + word)
    return words, pairs // max(1, len(words)), pairs % max(1, len(words))


@dataclass
class ToxicityModel:
    """``weights`` is the product of each bucket's embedding with the softmax.

    ``slope`` and ``middle`` make a document's probability from the logarithm of
    its words' average.
    """

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = -5.0

    def average(self, texts: list[bytes | None]) -> np.ndarray:
        """How toxic the different words of each text are on average; 0 without words."""
        words, text, word = _document_words(texts)
        if not words:
            return np.zeros(len(texts))
        buckets, owner = _subwords(words)
        logit = np.bincount(owner, self.weights[buckets], len(words)) / np.bincount(owner, minlength=len(words)) + self.bias
        return np.bincount(text, np.logaddexp(0, logit)[word], len(texts)) / np.maximum(1, np.bincount(text, minlength=len(texts)))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get 0."""
        average = self.average(texts)
        logit = self.slope * (np.log(np.maximum(average, LEAST_AVERAGE)) - self.middle)
        return np.where(average > 0, 1 / (1 + np.exp(-np.clip(logit, -50, 50))), 0)

    def fit_average(self, texts: list[bytes], labels: np.ndarray, steps: int = 30) -> None:
        """Fit ``slope`` and ``middle`` to the labels by Newton's method."""
        average = np.concatenate([self.average(run) for _, run in slices(texts)])
        x = np.stack([np.log(np.maximum(average, LEAST_AVERAGE)) - self.middle, np.ones(len(texts))])
        weights = np.array([1.0, 0.0])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(weights @ x, -50, 50)))
            change = x @ (p - labels) + 1e-3 * weights
            weights -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), change)
        if weights[0] > 0:
            self.slope, self.middle = float(weights[0]), float(self.middle - weights[1] / weights[0])


def _ranges(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places first[c]:first[c + 1] of each chosen c, and which of the chosen each belongs to."""
    sizes = first[chosen + 1] - first[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[chosen][owner], owner


def _training_words(texts: list[bytes | None]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of different words, the pairs (text, word) in order of texts, and each word's subwords

    as ``buckets[first[w]:first[w + 1]]``. Texts are taken a run at a time, so that
    only the subwords of each different word stay in memory.
    """
    known: dict[bytes, int] = {}
    pairs, buckets, sizes = [np.empty((2, 0), np.int64)], [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
    for at, run in slices(texts):
        words, text, word = _document_words(run)
        before = len(known)
        number = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
        pairs.append(np.stack([text + at, number[word]]) if words else pairs[0])
        new = [w for w, k in zip(words, number.tolist(), strict=True) if k >= before]
        if new:
            found, owner = _subwords(new)
            buckets.append(found[np.argsort(owner, kind="stable")])
            sizes.append(np.bincount(owner, minlength=len(new)))
    text, word = np.concatenate(pairs, axis=1)
    return len(known), text, word, np.concatenate(buckets), np.cumsum(np.concatenate(sizes))


def train(texts: list[bytes | None], labels: np.ndarray, steps: int = 700, batch: int = 48, rate: float = 0.15, seed: int = 0) -> ToxicityModel:
    """Fit embeddings and softmax together, with a step size for each weight (Adagrad)."""
    words, text, word, buckets, of_word = _training_words(texts)
    if not words or len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -20.0)
    of_text = np.searchsorted(text, np.arange(len(texts) + 1))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, DIMENSIONS), -7.0
    squares, softmax_squares, bias_squares = np.full(BUCKETS, 1e-8), np.full(DIMENSIONS, 1e-8), 1e-8
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for at in range(0, steps * batch, batch):
        rows = order[at : at + batch]
        pair, row = _ranges(of_text, rows)
        present, which = np.unique(word[pair], return_inverse=True)
        place, owner = _ranges(of_word, present)
        used, local = np.unique(buckets[place], return_inverse=True)
        share = 1 / np.bincount(owner)
        vectors = embedding[used]
        logit = np.bincount(owner, (vectors @ softmax)[local]) * share + bias
        total = np.maximum(np.bincount(row, np.logaddexp(0, logit)[which], len(rows)), 1e-9)
        # Loss: total for a clean text, -log(1 - exp(-total)) for a toxic one.
        slope = np.where(labels[rows] == 1, -1 / np.expm1(np.minimum(total, 50)), 1)
        slope = np.clip(slope, -50, 50) / len(rows)
        by_word = np.bincount(which, slope[row], len(present)) / (1 + np.exp(-logit))
        by_bucket = np.bincount(local, (by_word * share)[owner], len(used))
        by_softmax, by_bias = vectors.T @ by_bucket, by_word.sum()
        squares[used] += by_bucket**2 * (softmax @ softmax) / DIMENSIONS
        softmax_squares += by_softmax**2
        bias_squares += by_bias**2
        embedding[used] -= rate * np.outer(by_bucket / np.sqrt(squares[used]), softmax)
        softmax -= rate * by_softmax / np.sqrt(softmax_squares)
        bias -= rate * by_bias / np.sqrt(bias_squares)
    seen = np.zeros(BUCKETS, bool)
    seen[buckets] = True
    model = ToxicityModel(np.where(seen, embedding @ softmax, 0).astype(np.float32), float(bias))
    model.fit_average(texts, labels)
    return model


def _excerpt(longest: int) -> Column:
    """The text, or passages from all over a longer one with ``longest`` characters together."""
    size, part = F.length("text"), longest // EXCERPTS
    room = F.floor(size / EXCERPTS) - part + 1
    starts = [F.floor(size / EXCERPTS) * k + F.pmod(F.xxhash64("doc_id", F.lit(k)), room) + 1 for k in range(EXCERPTS)]
    pieces = [F.substring("text", start.cast("int"), F.lit(part)) for start in starts]
    return F.when(size <= longest, F.col("text")).otherwise(F.concat_ws("\n", *pieces))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, each: int, longest: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of up to ``each`` documents per class, chosen by a hash of their id from all that have a text.

    Of texts over ``longest`` characters, passages of that length together are taken.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).distinct()
    full = documents.filter(F.length("text") > 0)
    path = scratch_path(documents.sparkSession, "labelled-ids")
    known.join(full.select("doc_id"), "doc_id", "left_semi").write.parquet(path)
    usable = documents.sparkSession.read.parquet(path)
    order = F.xxhash64("doc_id")
    none, some = (usable.filter(F.col("label") == k).orderBy(order, "doc_id").limit(each) for k in (0, 1))
    texts = full.join(F.broadcast(none.union(some)), "doc_id").select("doc_id", "label", _excerpt(longest).alias("text"))
    # One text for each id, so that the rows are bounded by twice ``each``.
    rows = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy("label", order, "doc_id").collect()
    return [r["text"].encode() for r in rows], np.array([r["label"] for r in rows], np.int64)


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of labelled documents (doc_id, toxic)."""
    return train(*labelled_sample(documents, labels, "toxic", MAX_TRAINING, MAX_TRAINING_CHARS))


def score_documents(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic."""
    return with_text_columns(documents, lambda texts: [model.score(texts)], [StructField(name, DoubleType())], keep=keep)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not judged toxic, unchanged."""
    name = unused_name(documents, "toxicity")
    return score_documents(documents, model, name=name).filter(F.col(name) < THRESHOLD).select(*documents.columns)
