"""Text statistics against a plain count, and learned limits."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from stickytop.llm import quality_rules
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, document_rows, random_texts


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    find = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find(text)
    lines = [line for line in text.split("\n") if find(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines)


def test_statistics_match_a_plain_count():
    texts = ODD_TEXTS + random_texts(1, 60, vocabulary=3) + random_texts(2, 60)
    got = np.stack(quality_rules.text_statistics([None if t is None else t.encode() for t in texts]), axis=1)
    assert [tuple(r) for r in got.tolist()] == [plain_statistics(t) for t in texts]


def test_outliers_of_a_group_are_refused(spark):
    clean = [" ".join(f"wo{(i * 7 + k * k) % 997}" for k in range(60)) for i in range(300)]
    noisy = [" ".join(w + "###" for w in t.split()) for t in clean[:5]]
    rows = document_rows(clean + noisy + [None, "", "short text"])
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumnRenamed("n_chars", "n_words")
    kept = quality_rules.keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(300))
    report = {r.doc_id: r for r in quality_rules.quality_report(documents).collect()}
    assert len(report) == len(rows)
    assert [report[i].kept for i in (0, 300, 305, 307)] == [True, False, False, False]
    assert [report[i].base_failed for i in (0, 300, 305, 307)] == [False, False, True, True]


def test_texts_of_repeated_lines_are_refused(spark):
    line = lambda i, k: " ".join(f"w{(i * 31 + k * 7 + j * j) % 997}" for j in range(7))
    clean = ["\n".join(line(i, k) for k in range(9)) for i in range(300)]
    # Six of nine lines are copies, in an order that repeats no eight words.
    repeating = "\n".join(line(5, k) for k in (0, 0, 1, 0, 2, 1, 1, 2, 2))
    report = quality_rules.quality_report(spark.createDataFrame(document_rows([*clean, repeating]), DOCUMENT_SCHEMA)).collect()
    assert {r.doc_id for r in report if not r.kept and not r.base_failed} == {300}


def test_rare_languages_are_judged_by_all_documents(spark):
    clean = [" ".join(f"wo{(i * 7 + k * k) % 997}" for k in range(60)) for i in range(300)]
    noisy = " ".join(w + "###" for w in clean[0].split())
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(clean)]
    rows += [(300, noisy, "xx", "web", 0), (301, clean[1], "xy", "web", 0), (302, noisy, None, None, 0), (303, clean[2], None, "web", 0)]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(300), 301, 303]


def test_limits_move_gradually_with_the_size_of_a_group(spark):
    """Statistics made up for the test: a small source with more symbols than the others."""
    row = lambda source, symbols: ("en", source, 100, 500, symbols, 0, 0, 5)
    schema = "lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
    limits = []
    for n in (1, 100, 199, 200, 201, 2000):
        table = spark.createDataFrame([row("web", 1)] * 3000 + [row("math", 60)] * n, schema)
        limits.append(next(r.max_symbol_share for r in quality_rules.learn_thresholds(table).collect() if r.source == "math"))
    assert limits == sorted(limits) and limits[0] < 0.25 and limits[-1] > 0.7
    assert limits[4] - limits[2] < 0.01


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert quality_rules.quality_report(empty).collect() == []
    assert quality_rules.keep_good_documents(empty).collect() == []
