"""License phrases against a plain search, and notices with changed words."""

from __future__ import annotations

from stickytop.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, document_rows
from tests.llm.test_decontaminate import plain_words


def plain_scan(text: str | None) -> tuple:
    words = plain_words(text)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_match_a_plain_search(spark):
    texts = ODD_TEXTS + [
        "mit license MIT-License, Apache\nLicense; cc by by cc by",
        "gnu general public gnu general public license license",
        "gnu general license public",
        "Apache 漢 License",
        "apache license " * 50,
    ]
    rows = document_rows(texts) + [(0, "MIT license", "en", "s", 1), (0, "MIT license", "en", "s", 1), (None, "cc by", "en", "s", 1)]
    got = scan_licenses(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    assert sorted(map(repr, ((r[0], *r[1:6]) for r in got))) == sorted(map(repr, ((r[0], *plain_scan(r[1])) for r in rows)))
    assert all((r.score == 0) == (r.n_words < 2 or not r.labels) or 0 < r.score < 1 for r in got)


def test_notices_with_words_added_or_left_out(spark):
    notice = next(t for t, label in NOTICES.items() if label == "bsd").split()
    changed = notice[:6] + ["really"] + notice[6:12] + notice[13:]
    texts = [" ".join(notice), "intro " + " ".join(changed), " ".join(notice[:8]), " ".join(notice[::-1])]
    got = scan_licenses(spark.createDataFrame(document_rows(texts), DOCUMENT_SCHEMA)).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["bsd", "bsd", "", ""]
    assert all(r.n_base == 0 and r.first_word is None for r in got)


def test_versions_must_match_and_repeats_count_once(spark):
    texts = {
        "2.0 " * 6: "",
        "4.0 " * 5: "",
        "GNU General Public License version 2": "gpl",
        "GNU General Public License, version 3": "gpl,gpl-3.0",
        "GNU General Public License v3": "gpl,gpl-3.0",
        "Licensed under the Apache License, Version 1.1": "apache",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under CC BY-NC 3.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
    }
    got = scan_licenses(spark.createDataFrame(document_rows(list(texts)), DOCUMENT_SCHEMA)).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(texts.values())


def test_templates_longer_than_a_page(spark):
    # A made-up license of 500 words whose version stands near its end.
    words = [a + b + c for a in ("grant", "term", "party", "work", "use") for b in "abcdefghij" for c in "klmnopqrst"]
    words[450] = "version2"
    text = " ".join(words)
    other_version = text.replace("version2", "version3")
    edited = " ".join(w for i, w in enumerate(words) if i % 50 != 7)
    texts = [text, f"before {edited} after", other_version, " ".join(words[:300]), " ".join(words[::-1])]
    documents = spark.createDataFrame(document_rows(texts), DOCUMENT_SCHEMA)
    got = scan_licenses(documents, notices={text: "long"}).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["long", "long", "", "", ""]
    exact = scan_licenses(documents, phrases={text: "long"}, notices={}).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word) for r in exact] == [(1, 0)] + [(0, None)] * 4


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
