"""Benchmark matching against a search for every window."""

from __future__ import annotations

import re

from stickytop.llm import decontaminate
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, document_rows, random_texts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_match(text: str | None, items: dict[str, str | None]) -> tuple[int, int, list[str]]:
    words, hit, found = plain_words(text), set(), set()
    for name, item in items.items():
        item_words = plain_words(item)
        size = min(13, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return len(words), len(hit), sorted(found)


def test_matches_a_search_for_every_window(spark):
    pool = random_texts(5, 12, vocabulary=8, longest=60)
    items = {str(i): t for i, t in enumerate(pool)} | {"short": "B1 once more", "one": "Zebra", "none": "...", "null": None, "again": pool[0]}
    texts = ODD_TEXTS + random_texts(6, 80, vocabulary=8) + [f"intro {t} B1, ONCE more zebra" for t in pool]
    benchmark = spark.createDataFrame([(k, v) for k, v in items.items()] + [(None, pool[1])], "item_id string, text string")
    documents = spark.createDataFrame(document_rows(texts), DOCUMENT_SCHEMA)
    got = decontaminate.match_documents(documents, decontaminate.build_automaton(benchmark), keep=["doc_id"]).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: plain_match(t, items) for i, t in enumerate(texts)}


def test_contaminated_documents_go_and_others_stay_unchanged(spark):
    passage = " ".join(f"item{i}" for i in range(20))
    texts = [passage, "clean text", None, "filler " * 800 + passage, ""]
    documents = spark.createDataFrame(document_rows(texts), DOCUMENT_SCHEMA).withColumnRenamed("lang", "matched_")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(i, t) for i, t in enumerate(texts) if i]
    cut = {r.doc_id: r.text for r in decontaminate.cut_spans(documents, benchmark).collect()}
    assert cut == {0: "", 1: "clean text", 2: None, 3: "filler " * 800, 4: ""}


def test_empty_tables(spark):
    documents = spark.createDataFrame(document_rows(["a b"]), DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.drop_contaminated(documents, benchmark).count() == 1
    assert decontaminate.drop_contaminated(documents.limit(0), benchmark).count() == 0
