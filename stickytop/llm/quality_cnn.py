"""Quality classifier: a small convolutional network on bytes, in numpy.

Each filter responds to a few bytes in a row. Its strongest response is taken
in overlapping chunks that cover the whole text; the mean, highest and lowest
of these over the chunks go through one hidden layer to a probability. Texts
of any length are thus judged as a whole, in constant memory per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from stickytop.llm.columns import with_text_columns
from stickytop.llm.toxicity import labelled_sample

FILTERS = 16
WIDTH = 6
#: Chunks are two steps long and start at every step.
STEP = 128
HIDDEN = 16
THRESHOLD = 0.7
#: Labelled documents of each class to learn from, and the most characters used of each.
MAX_TRAINING = 1500
MAX_TRAINING_CHARS = 3000


def _pad(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts, each filled with WIDTH zeros or more to whole steps (two at least), and its steps."""
    steps = np.array([max(2, -(-(len(t or b"") + WIDTH) // STEP)) for t in texts])
    return np.frombuffer(b"".join((t or b"").ljust(n * STEP, b"\0") for t, n in zip(texts, steps.tolist(), strict=True)) + bytes(WIDTH), np.uint8), steps


@dataclass
class ByteNetwork:
    """Weights: byte responses by place in the filter, then the two layers."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, rng: np.random.Generator) -> ByteNetwork:
        shapes = ((WIDTH, 256, FILTERS), (3 * FILTERS, HIDDEN))
        filters, hidden = (rng.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.4, 0.15), shapes, strict=True))
        return cls(filters, hidden, np.zeros(HIDDEN, np.float32), rng.normal(0, 0.3, HIDDEN).astype(np.float32), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def tables(self) -> list[np.ndarray]:
        """Responses to each pair of neighbouring bytes, for each two places of a filter."""
        return [(self.filters[k][:, None] + self.filters[k + 1][None]).reshape(65536, FILTERS) for k in range(0, WIDTH, 2)]

    def respond(self, data: np.ndarray, tables: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
        """Response of every filter at every byte; none where a filter would reach past the end of a text."""
        pairs = data[:-1].astype(np.int32) << 8 | data[1:]
        n = len(data) - WIDTH
        total = tables[0][pairs[:n]]
        for k, table in enumerate(tables[1:], 1):
            total += table[pairs[2 * k : 2 * k + n]]
        total[(ends[:, None] - np.arange(1, WIDTH)).ravel()] = -np.inf
        return total

    def pool(self, steps: np.ndarray, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of each text from the strongest responses of each step; also the chunk values and the texts' first chunks."""
        last = np.cumsum(steps) - 1
        inside = np.ones(len(strongest), bool)
        inside[last] = False
        chunks = np.maximum(strongest, np.roll(strongest, -1, axis=0))[inside]
        first = np.cumsum(steps - 1) - (steps - 1)
        mean = np.add.reduceat(chunks, first) / (steps - 1)[:, None]
        return np.concatenate([mean, np.maximum.reduceat(chunks, first), np.minimum.reduceat(chunks, first)], axis=1), chunks, first

    def head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        layer = np.maximum(0, features @ self.hidden + self.hidden_bias)
        return layer, 1 / (1 + np.exp(-(layer @ self.out + self.out_bias).astype(np.float64)))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of good quality for each text; null counts as empty."""
        data, steps = _pad(texts)
        size, tables, ends = 256 * STEP, self.tables(), np.cumsum(steps) * STEP
        strongest = []
        for at in range(0, len(data) - WIDTH, size):
            inside = ends[(ends > at) & (ends <= at + size)] - at
            strongest.append(self.respond(data[at : at + size + WIDTH], tables, inside).reshape(-1, STEP, FILTERS).max(axis=1))
        return self.head(self.pool(steps, np.concatenate(strongest))[0])[1]


def train(texts: list[bytes], labels: np.ndarray, least_steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit all weights together by Adam, in at least 12 passes over the texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.start(rng)
    if len(set(labels.tolist())) < 2:
        return network
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    step = 0
    epochs = max(12, -(-least_steps * batch // len(texts)))
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            data, steps = _pad([texts[i] for i in rows])
            responses = network.respond(data, network.tables(), np.cumsum(steps) * STEP).reshape(-1, STEP, FILTERS)
            where = responses.argmax(axis=1)
            strongest = np.take_along_axis(responses, where[:, None], axis=1)[:, 0]
            features, chunks, first = network.pool(steps, strongest)
            layer, probability = network.head(features)

            error = ((probability - labels[rows]) / len(rows)).astype(np.float32)
            by_layer = np.outer(error, network.out) * (layer > 0)
            by_mean, by_max, by_min = np.split(by_layer @ network.hidden.T, 3, axis=1)
            text = np.repeat(np.arange(len(rows)), steps - 1)
            highest, lowest = features[:, FILTERS : 2 * FILTERS][text], features[:, 2 * FILTERS :][text]
            by_chunk = by_mean[text] / (steps - 1)[text][:, None] + by_max[text] * (chunks == highest) + by_min[text] * (chunks == lowest)
            # Back to the step, then to the bytes, that gave the strongest response.
            left = np.arange(len(text)) + text
            source = np.where(strongest[left] >= strongest[left + 1], left[:, None], left[:, None] + 1)
            column = np.broadcast_to(np.arange(FILTERS), source.shape)
            place = source * STEP + where[source, column]
            by_filter = np.stack(
                [np.bincount((data[place + k].astype(np.int64) * FILTERS + column).ravel(), by_chunk.ravel(), 256 * FILTERS).reshape(256, FILTERS) for k in range(WIDTH)]
            )
            gradients = [by_filter, features.T @ by_layer, by_layer.sum(axis=0), layer.T @ error, error.sum(keepdims=True)]
            step += 1
            pace = rate * (1 - epoch / epochs)
            for parameter, gradient, (mean, square) in zip(network.parameters(), gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                parameter -= (pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network


def fit(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train on a bounded sample of labelled documents (doc_id, quality)."""
    return train(*labelled_sample(documents, labels, "quality", MAX_TRAINING, MAX_TRAINING_CHARS))


def score_documents(documents: DataFrame, network: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that each whole text is of good quality."""
    return with_text_columns(documents, lambda texts: [network.score(texts)], [StructField("score", DoubleType())], keep=keep)
