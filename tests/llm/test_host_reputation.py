"""URL splitting, rule order and shrinkage of host reputations."""

from __future__ import annotations

from stickytop.llm.host_reputation import Rule, host_reputations, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]

#: url: (host, path, rule, verdict)
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no-scheme.com/en/": ("", "", None, "allow"),
    "http://Example.COM/en/a?b#c": ("example.com", "/en/a", "example.com/en/", "block"),
    "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://a.www.example.com/en/x": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "x://b.net/es/://c.com/": ("b.net", "/es/://c.com/", "net/es/", "block"),
    "http://b.net:80/es/": ("b.net:80", "/es/", None, "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(CASES)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([], "page_id long, bad int")
    got = judge_urls(pages, outcomes, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(CASES.values())


def test_bad_hosts_are_blocked_and_thin_evidence_is_not(spark):
    hosts = {"bad.spam.org": (60, 60), "new.spam.org": (0, 0), "good.fine.org": (60, 1), "rare.fine.org": (1, 1), "other.org": (80, 4)}
    pages, outcomes = [], []
    for host, (n, bad) in hosts.items():
        for i in range(max(n, 1)):
            pages.append((len(pages), f"http://{host}/{i}"))
            if n:
                outcomes.append((len(pages) - 1, int(i < bad)))
    pages = spark.createDataFrame(pages + [(None, "http://good.fine.org/")], "page_id long, url string")
    judged = judge_urls(pages, spark.createDataFrame(outcomes, "page_id long, bad int"), [])
    verdicts = {r.host: r.verdict for r in judged.select("host", "verdict").distinct().collect()}
    assert judged.count() == pages.count()
    assert verdicts["bad.spam.org"] == "block"
    assert {h for h, v in verdicts.items() if v == "block"} <= {"bad.spam.org", "new.spam.org"}


def test_estimates_shrink_towards_the_domain(spark):
    rows = [("a.x.org", 1)] * 40 + [("b.x.org", 1)] + [("c.y.org", 0)] * 40 + [("d.y.org", 1)] + [("e.y.org", None)]
    means = {r.host: r["mean"] for r in host_reputations(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert means["a.x.org"] > means["b.x.org"] - 0.2 > means["d.y.org"] - 0.2
    assert means["c.y.org"] < means["e.y.org"] < means["d.y.org"]


def test_sites_under_a_public_suffix_are_apart(spark):
    """One bad site has many subdomains with few labelled pages each, among many good sites."""
    rows = [(f"s{i}.bad.co.uk", 1) for i in range(60) for _ in range(2)] + [(f"www.good{i}.co.uk", 0) for i in range(60) for _ in range(20)]
    found = {r.host: r for r in host_reputations(spark.createDataFrame([*rows, ("new.bad.co.uk:8080", None)], "host string, bad int")).collect()}
    assert found["s1.bad.co.uk"].lower > 0.5 and found["new.bad.co.uk:8080"]["mean"] > 0.9
    assert found["www.good1.co.uk"]["mean"] < 0.1
