"""Counts and probabilities of the trie against a plain count."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from stickytop.llm import ngram_trie
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, document_rows, random_texts


@pytest.mark.parametrize("values", [[], [0], [3, 3, 9, 1 << 47], list(range(0, 900, 7))])
def test_growing_sequences_round_trip(values):
    values = np.array(values, np.uint64)
    assert np.array_equal(ngram_trie.decode_growing(*ngram_trie.encode_growing(values)), values)


def test_scores_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(ngram_trie, "GROUP_BYTES", 5000)
    texts = ODD_TEXTS + random_texts(8, 60)
    split = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    single = Counter(w for s in split[:40] for w in s)
    pairs = Counter(p for s in split[:40] for p in zip([None, *s], s, strict=False))
    kinds = Counter(a for a, _ in pairs)
    total = sum(single.values())
    documents = spark.createDataFrame(document_rows(texts), DOCUMENT_SCHEMA)
    got = ngram_trie.score_documents(documents, documents.filter("doc_id < 40")).collect()
    assert len(got) == len(texts)
    for row in got:
        words = split[row.doc_id]
        base = [(single[w] + 1) / (total + len(single) + 1) for w in words]
        pair = [(pairs[a, b] + kinds[a] * p) / (single[a] + kinds[a]) if a in single else p for a, b, p in zip([None, *words], words, base, strict=False)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in single for w in words), total)
        assert row.base_score == pytest.approx(sum(map(math.log10, base)))
        assert row.score == pytest.approx(sum(map(math.log10, pair)), abs=0.03 * len(words))


def test_empty_tables(spark):
    documents = spark.createDataFrame(document_rows(["a b", None]), DOCUMENT_SCHEMA)
    scored = ngram_trie.score_documents(documents, documents.limit(0)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.score) for r in scored] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert ngram_trie.score_documents(documents.limit(0), documents).collect() == []
