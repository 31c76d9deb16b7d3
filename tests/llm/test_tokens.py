"""Token ids, wavelet-matrix shards and packing, by exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stickytop.llm import packing, wavelet
from stickytop.llm.token_ids import PieceEncoder, tokenizer_path
from stickytop.session import scratch_path
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, document_rows, random_texts

TEXTS = ODD_TEXTS + random_texts(3, 40) + [" lead", "  two", "tail ", "a  b \n c\n\n d", "it's 'so' <|endoftext|> !!", "  x\x1c y", "long " * 3000]


@pytest.fixture(scope="module")
def expected() -> list[np.ndarray]:
    """Ids of each whole text, with the end id."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in TEXTS]


def test_pieces_give_the_ids_of_whole_texts(expected):
    encoder = PieceEncoder(tokenizer_path())
    for _ in range(2):  # the second time from memory
        got = encoder.encode([t or "" for t in TEXTS])
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [e[:-1].tolist() for e in expected]


def test_known_words_are_not_encoded_again_beside_other_signs(monkeypatch):
    encoder = PieceEncoder(tokenizer_path())
    encoder.encode(["a word, a\nWord. (Here) is\n1 word"])
    monkeypatch.setattr(encoder, "_ids", lambda texts: pytest.fail(f"encoded again: {texts}") if texts else [])
    text = "a word.\nWord, a is\nHere) word,\n1"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == Tokenizer.from_file(tokenizer_path()).encode(text).ids


def test_frequent_pieces_stay_in_a_bounded_memory(monkeypatch):
    encoder = PieceEncoder(tokenizer_path(), max_pieces=100)
    learned = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.extend(pieces), learn(pieces)))
    for i in range(60):
        encoder.encode([" often" + "".join(f" {'q' * i}{k}" for k in "abcde")])
        assert len(encoder._known) + len(encoder._older) <= 100 + 12
    assert learned.count(b" often") == 1 and len(learned) > 200


def test_cuts_next_to_any_kind_of_character():
    # Made-up texts of characters that the tokenizer treats differently.
    signs = [*"abzé×÷жя中。 \n\t\r'sdt.,(19_\x1c\x00", "\u00a0", "\u0085", "\u3000", "\u2003", "\u0301", "\u0250", "½", "“", "'ll", " ", " ", "\n"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(signs, k=rng.choice([1, 2, 3, 5, 9, 40]))) for _ in range(20_000)]
    whole = Tokenizer.from_file(tokenizer_path()).encode_batch(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in PieceEncoder(tokenizer_path()).encode(texts)] == [e.ids for e in whole]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(np.random.default_rng(0).integers(0, 700, 3000))])
def test_wavelet_matrix(values):
    values = np.array(values, np.uint32)
    matrix = wavelet.WaveletMatrix.build(values)
    assert np.array_equal(matrix.decode(), values)
    assert np.array_equal(matrix.access(np.arange(len(values))), values)
    for value in {0, 5, 699, 70000, *values[:20].tolist()}:
        places = np.flatnonzero(values == value)
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 1, len(values) // 2) == ((places >= 1) & (places < len(values) // 2)).sum() or len(values) < 3
        assert [matrix.select(value, k) for k in range(min(3, len(places)))] == places[:3].tolist()
        with pytest.raises(IndexError):
            matrix.select(value, len(places))


def test_shards_round_trip(spark, expected, monkeypatch):
    rows = document_rows(TEXTS)
    table = spark.createDataFrame([*rows, rows[9], (None, "no id", "en", "s", 1)], DOCUMENT_SCHEMA).repartition(5)
    got = wavelet.read_shards(wavelet.write_shards(table, tokenizer_path(), scratch_path(spark, "shards"))).collect()
    got.sort(key=lambda r: r.start)
    assert got[0].doc_id is None
    assert [r.doc_id for r in got[1:]] == sorted([*range(len(TEXTS)), 9])
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:], strict=False))
    assert all((r.n_tokens, r.ids_crc32) == (len(expected[r.doc_id]), zlib.crc32(expected[r.doc_id])) for r in got[1:])


def test_every_id_is_packed_once(spark, expected):
    table = spark.createDataFrame(document_rows(TEXTS), DOCUMENT_SCHEMA).repartition(3)
    pieces = packing.pack_documents(table, tokenizer_path(), size=64).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0 and p.doc_tokens == len(expected[p.doc_id])
        assert np.array_equal(ids, expected[p.doc_id][p.start : p.start + p.length])
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, expected))
    short = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        short += sum(n for _, n in parts) < 64
    assert short <= 1


def test_plan_uses_combinations_that_fill_sequences():
    histogram = np.zeros(65, np.int64)
    histogram[[20, 44, 10, 64]] = 1000, 600, 5, 3
    plan = packing.plan_packing(histogram, 64)
    assert plan.used[44] >= 590 and plan.used[64] == 3
    hot = np.zeros(65, np.int64)
    hot[40] = 9
    sequence, offset = packing.plan_packing(hot, 64).place(np.full(9, 40), np.arange(9))
    assert (sequence * 64 + offset).tolist() == [40 * i for i in range(9)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert packing.pack_documents(empty, tokenizer_path()).collect() == []
    assert wavelet.read_shards(wavelet.write_shards(empty, tokenizer_path(), scratch_path(spark, "none"))).collect() == []


def test_odd_mixtures_have_the_ids_of_whole_texts():
    """Made-up mixtures of letters, marks, signs and white space, where pieces may be cut wrongly."""
    parts = ["a", "B", "é", "ß", "'s", "'", "'ll", ".", " ", "  ", "\n", "\t", "1", "²", "漢", "ɐ", "ʰ", "_", "🙂", " w", "the", "́", "`", "{", "["]
    rng = random.Random(5)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(5000)]
    whole = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in PieceEncoder(tokenizer_path()).encode(texts)] == [e.ids for e in whole]
