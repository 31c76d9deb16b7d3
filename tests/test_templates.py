"""Name templates on made-up names with planted ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from stickytop.jobs.analytics import metric_name_templates_job
from stickytop.jobs.hourly import raw_rows
from stickytop.operators.templates import template_totals

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "na", "po") for b in ("ra", "se", "ti", "vo", "zu")]


def test_planted_ids_become_one_template(spark):
    names = {f"Uri/user/{w}/profile": "Uri/user/*/profile" for w in WORDS}
    names |= {f"Uri/user/{i}/orders?page={i}&sort={w}": "Uri/user/*/orders?page=*&sort=*" for i, w in enumerate(WORDS)}
    names |= {f"Db/{kind}/{w}/{op}": f"Db/{kind}/*/{op}" for kind in ("redis", "oracle") for w in WORDS for op in ("get", "set")}
    # A common value among many stays a word: a third of the names hold it.
    names |= {f"Java/{w}/run": "Java/*/run" for w in WORDS} | {f"Java/main/{i * 'x'}/run": "Java/main/*/run" for i in range(20)}
    names |= {"": "", "plain": "plain", "a/b/c/d/e/f/g/h/i/j": "a/b/c/d/e/f/g/h/i/j"}
    rows = spark.createDataFrame([(n, c) for n in names for c in (5, -2)], "content string, cnt long")
    expected: dict[str, list[int]] = {}
    for template in names.values():
        entry = expected.setdefault(template, [0, 0, 0])
        for i, more in enumerate((1, 2, 3)):
            entry[i] += more
    assert {r.template: [r.names, r.lines, r.total] for r in template_totals(rows).collect()} == expected


def test_templates_hold_the_whole_volume(spark, small_tables):
    got = metric_name_templates_job(spark, small_tables).agg(F.sum("names"), F.sum("lines"), F.sum("total"), F.count("*")).first()
    rows = raw_rows(spark, small_tables).agg(F.countDistinct("content"), F.count("*"), F.sum("cnt")).first()
    assert got[:3] == rows[:] and got[3] < rows[0] / 2


def test_no_rows(spark):
    assert template_totals(spark.createDataFrame([], "content string, cnt long")).collect() == []
