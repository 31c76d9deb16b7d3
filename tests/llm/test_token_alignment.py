"""Aligned tokens against a plain version that goes through whole texts token by token."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stickytop.llm import token_alignment
from stickytop.llm.token_ids import tokenizer_path
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, document_rows, random_texts

TEXTS = ODD_TEXTS + random_texts(7, 40) + [" lead", "tail ", "a  b \n c\n\n d", "<|endoftext|> </s> <0x41>", "x▁y", " " * 300, "naïve façade — 12,345.67", "same text here", "same text here"]


def encode_whole(texts: list[str | None]) -> list[list[tuple[tuple[int, ...], tuple[int, ...]]]]:
    """The groups of each text."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    letters = token_alignment._byte_letters()
    result = []
    for text in texts:
        a = tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            left, right, at_a, at_b = [], [], 0, 0
            while a or b:
                if at_a <= at_b:
                    left.append(a.pop(0))
                    at_a += len(bytes_a.pop(0))
                else:
                    right.append(b.pop(0))
                    at_b += len(bytes_b.pop(0))
                if at_a == at_b:
                    groups.append((tuple(left), tuple(right)))
                    left, right = [], []
        result.append(groups)
    return result


def expected_rows(texts: list[str | None]) -> list[tuple]:
    documents = encode_whole(texts)
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in documents]
    counts = Counter(pair for own in links for pair in own)
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    rows = []
    for groups, own in zip(documents, links, strict=True):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        n_best = sum(n for (a, b), n in own.items() if counts[a, b] == best[a])
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(own.values()), n_best, sum(n * counts[p] for p, n in own.items()), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tokenizer_path(), tokenizer_path("piece_bpe_32k.model")


def rows(documents, paths) -> dict[int, tuple]:
    aligned = token_alignment.align_documents(documents, *paths, keep=["doc_id"])
    rated = token_alignment.rate_links(aligned, token_alignment.count_pairs(aligned, *paths))
    return {r[0]: r[1:] for r in rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}


@pytest.mark.parametrize("block_pairs", [token_alignment.BLOCK_PAIRS, 700])
def test_alignment_matches_plain_version(spark, paths, monkeypatch, block_pairs):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block_pairs)
    got = rows(spark.createDataFrame(document_rows(TEXTS), DOCUMENT_SCHEMA).repartition(3), paths)
    assert [got[i] for i in range(len(TEXTS))] == expected_rows(TEXTS)


def test_long_texts_are_aligned_in_parts(paths, monkeypatch):
    whole = token_alignment._align_texts(token_alignment.aligner(*paths), [t and t.encode() for t in TEXTS])
    monkeypatch.setattr(token_alignment, "PART_CHARS", 50)
    parts = token_alignment._align_texts(token_alignment.aligner(*paths), [t and t.encode() for t in TEXTS])
    assert max(p.parts for p in parts) > 5
    for a, b in zip(whole, parts, strict=True):
        assert [x.tolist() if hasattr(x, "tolist") else x for x in a.row()] == [x.tolist() if hasattr(x, "tolist") else x for x in b.row()]


def test_large_groups_are_counted_by_distinct_ids(paths, monkeypatch):
    align = token_alignment.aligner(*paths)
    whole = align.align(["  漢字字漢 aaaaaaa", "12345678901234567890"])
    monkeypatch.setattr(token_alignment, "MANY_LINKS", 0)
    for a, b in zip(whole, align.align(["  漢字字漢 aaaaaaa", "12345678901234567890"]), strict=True):
        assert a.pairs.tolist() == b.pairs.tolist() and a.links.tolist() == b.links.tolist()


def test_repeated_rows_null_ids_and_empty_tables(spark, paths):
    table = spark.createDataFrame([(None, "one text"), (None, "one text"), (4, None)], "doc_id long, text string")
    aligned = token_alignment.align_documents(table, *paths)
    assert aligned.columns[:2] == ["doc_id", "text"]
    counts = token_alignment.count_pairs(aligned, *paths).collect()
    assert counts and all(r.documents == 2 and r.best for r in counts)
    assert rows(table.limit(0), paths) == {}
