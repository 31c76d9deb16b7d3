"""Rebuilt indexes: repeated loads, wrong months, documents set aside and stops halfway."""

from __future__ import annotations

import pytest

from stickytop.plans import index_rebuild
from stickytop.plans.index_rebuild import RebuiltIndexes
from stickytop.session import scratch_path

SCHEMA = "index_name string, doc_type string, doc_id string, source string"
# Made-up documents: two loads of one row, one with other spacing in the wrong month, then unusable ones.
BODY = '{"appId":"1","content":"a b","count":5,"lastTimestamp":1746208800,"insertTimestamp":1746208800,"mark":0}'
DOCS = [
    ("metric-202505", "metric", "b", BODY),
    ("metric-202504", "metric", "a", BODY.replace(",", " , ")),
    ("metric-202505", "other", "c", BODY),
    ("metric-202505", "metric", "d", BODY.replace('"a b"', "null")),
    ("metric-202505", "metric", "e", BODY.replace('"lastTimestamp":1746208800', '"lastTimestamp":17462088000')),
    ("metric-202505", "metric", "f", "not json"),
    ("metric-202505", "metric", "g", None),
]


def test_rebuild_keeps_one_document_per_row(spark):
    indexes = RebuiltIndexes(spark, scratch_path(spark, "rebuilt"))
    assert indexes.documents().collect() == []
    indexes.rebuild(spark.createDataFrame(DOCS, SCHEMA))
    first = sorted(tuple(r) for r in indexes.documents().collect())
    assert first == [("metric", "a", BODY, 2, "metric-202505"), ("other", "c", BODY, 1, "metric-202505")]
    assert sorted(map(tuple, indexes.unusable().collect())) == sorted(DOCS[3:])

    indexes.rebuild(indexes.documents())
    assert sorted(tuple(r)[:3] for r in indexes.documents().collect()) == [r[:3] for r in first]
    assert indexes.unusable().collect() == []


def test_a_rebuild_that_stops_changes_nothing(spark, monkeypatch):
    indexes = RebuiltIndexes(spark, scratch_path(spark, "rebuilt"))
    indexes.rebuild(spark.createDataFrame(DOCS, SCHEMA))
    before = sorted(map(tuple, indexes.documents().collect()))

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(index_rebuild, "merged_documents", stop)
    with pytest.raises(InterruptedError):
        indexes.rebuild(spark.createDataFrame(DOCS[:1], SCHEMA))
    assert sorted(map(tuple, indexes.documents().collect())) == before
