"""Ranked documents against a plain score of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from stickytop.llm import lexical_search
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, document_rows, random_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [("q1", "Acé1 b2 B2 and unseen"), ("q1", "A3"), ("q1", "A3"), ("q2", None), ("q3", "?!"), (None, "word same LINE"), ("漢", "漢字 c d")]


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(documents: list[tuple], items: list[tuple], depth: int) -> set[tuple]:
    counts = [(row[0], Counter(terms(row[1]))) for row in documents]
    n_documents = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    queries: dict[str | None, Counter] = {}
    for item, text in set(items):
        queries.setdefault(item, Counter()).update(terms(text))
    rows = set()
    for item, own in queries.items():
        scored = []
        for doc_id, tf in counts:
            m = 75 + 25 * sum(tf.values()) * n_documents // length
            score = sum(n * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t, n in own.items() if tf[t])
            if score:
                scored.append((-score, doc_id is not None, doc_id))
        rows |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:depth], 1)}
    return rows


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    rows = document_rows(ODD_TEXTS + random_texts(11, 150, vocabulary=20) + ["a3 b2"] * 30)
    return [*rows, rows[12], (None, "A3 b2", "en", "s", 5)]


def test_ranks_match_plain_scores(spark, documents, monkeypatch):
    table, items = spark.createDataFrame(documents, DOCUMENT_SCHEMA).repartition(4), spark.createDataFrame(ITEMS, "item_id string, text string")
    wanted = expected(documents, ITEMS, 20)
    assert len([r for r in wanted if r[0] == "q1"]) == 20
    assert {tuple(r) for r in lexical_search.search(table, items).collect()} == wanted
    # The same with items in several blocks and texts in small windows.
    for name, value in {"BLOCK_BYTES": 16, "WINDOW_BYTES": 40, "CELLS": 8}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert {tuple(r) for r in lexical_search.search(table, items).collect()} == wanted


def test_empty_tables(spark, documents):
    table, items = spark.createDataFrame(documents, DOCUMENT_SCHEMA), spark.createDataFrame(ITEMS, "item_id string, text string")
    assert lexical_search.search(table.limit(0), items).collect() == []
    assert lexical_search.search(table, items.limit(0)).collect() == []


def test_terms_match_as_whole_words():
    import pyarrow as pa

    scanner = lexical_search.TermScanner(pa.table({"item_id": [1], "text": ["art Start tarts"]}))
    n_terms, text, term, times = scanner.count([b"start art,ART smart", None, b"tarts"])
    assert n_terms.tolist() == [4, 0, 1]
    assert [(t, scanner.terms[k], n) for t, k, n in zip(text.tolist(), term.tolist(), times.tolist(), strict=True)] == [(0, b"art", 2), (0, b"start", 1), (2, b"tarts", 1)]
