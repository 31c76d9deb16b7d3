"""URL filter from host reputations and explicit rules.

Labelled page outcomes are counted per host, registered domain and public
suffix. The share of bad pages of each is a beta-binomial estimate shrunk
towards the level above it: a host with few labelled pages is judged mostly by
its domain, and a domain by its suffix. How strongly to shrink is estimated
from the counts themselves. A host is blocked when even the lower bound of its
posterior exceeds the limit, so that thin evidence never blocks.

Explicit rules for a host and path prefix come before reputations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stickytop.session import scratch_path

#: Block a host when its share of bad pages exceeds this with near certainty.
MAX_BAD_SHARE = 0.5
#: Standard deviations from the posterior mean to its lower bound.
BOUND = 2.0

#: Second labels under which countries register domains.
_COUNTRY_SUFFIXES = {
    "ar": "com edu gob gov net org",
    "at": "ac co gv or",
    "au": "asn com edu gov id net org",
    "bd": "ac com edu gov net org",
    "br": "art blog com edu eco gov ind jus leg mil net org tv",
    "cn": "ac com edu gov net org",
    "co": "com edu gov net org",
    "eg": "com edu gov net org",
    "es": "com edu gob nom org",
    "gr": "com edu gov net org",
    "hk": "com edu gov idv net org",
    "id": "ac co desa go my or sch web",
    "il": "ac co gov k12 muni net org",
    "in": "ac co edu firm gen gov ind net nic org res",
    "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go ne or sc",
    "kr": "ac co go ne or pe re",
    "mx": "com edu gob net org",
    "my": "com edu gov net org",
    "ng": "com edu gov net org",
    "nz": "ac co geek gen govt iwi kiwi maori net org school",
    "pe": "com edu gob net org",
    "ph": "com edu gov net org",
    "pk": "com edu gov net org",
    "pl": "com edu gov info net org waw",
    "pt": "com edu gov org",
    "sa": "com edu gov net org",
    "sg": "com edu gov net org",
    "th": "ac co go in or",
    "tr": "bel com edu gen gov k12 net org web",
    "tw": "com edu gov idv net org",
    "ua": "com edu gov in kiev net org",
    "uk": "ac co gov ltd me net nhs org plc police sch",
    "ve": "co com edu gob net org",
    "vn": "ac com edu gov net org",
    "za": "ac co gov net org web",
}
#: Public suffixes of two labels: those of countries, and hosting services whose customers get a subdomain each.
PUBLIC_SUFFIXES = [f"{second}.{country}" for country, seconds in _COUNTRY_SUFFIXES.items() for second in seconds.split()] + [
    "appspot.com",
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "vercel.app",
    "web.app",
    "wordpress.com",
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a url without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def _first_rule(rules: Sequence[Rule], host: Column, path: Column, value: str) -> Column:
    """The value of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(getattr(rule, value))).otherwise(chosen)
    return chosen


def _strength(groups: DataFrame) -> float:
    """Pages that the prior counts for, by the method of moments.

    Groups whose bad shares scatter no more than chance explains get a strong
    prior; the wider they scatter, the weaker it is.
    """
    prior = F.greatest(F.lit(1e-6), F.least(F.col("prior"), F.lit(1 - 1e-6)))
    row = (
        groups.filter("n > 0")
        .agg(
            F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - prior, 2) / (prior * (1 - prior))).alias("scatter"),
            F.count(F.lit(1)).alias("groups"),
            F.sum(F.col("n") - 1).alias("extra"),
        )
        .first()
    )
    if not row["extra"]:
        return 10.0
    correlation = min(0.99, max(1e-4, (row["scatter"] - row["groups"]) / row["extra"]))
    return 1 / correlation - 1


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """host, n and the posterior mean and lower bound of its share of bad pages.

    ``outcomes`` has host and bad (1 or 0, null for an unlabelled page). Hosts
    without labelled pages get the estimate of their domain. The suffix is the
    one of PUBLIC_SUFFIXES that a host ends with, else its last label, and the
    registered domain has one label more. Ports belong to neither.
    """
    spark = outcomes.sparkSession
    path = scratch_path(spark, "host-outcomes")
    name = F.regexp_replace("host", ":[0-9]*$", "")
    last = lambda labels: F.substring_index(name, ".", -labels)
    suffixes = spark.createDataFrame([(s,) for s in PUBLIC_SUFFIXES], "public string")
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    known = F.col("public").isNotNull()
    counts.join(F.broadcast(suffixes), last(2) == F.col("public"), "left").withColumns(
        {"domain": F.when(known, last(3)).otherwise(last(2)), "suffix": F.when(known, F.col("public")).otherwise(last(1))}
    ).drop("public").write.parquet(path)
    hosts = spark.read.parquet(path)
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    above = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)

    parents: DataFrame | None = None
    for level in ("suffix", "domain", "host"):
        keys = {"suffix": ["suffix"], "domain": ["domain", "suffix"], "host": ["host", "domain"]}[level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("prior", F.lit(above)) if parents is None else groups.join(parents, keys[1])
        k = _strength(groups)
        a = F.col("bad") + k * F.col("prior")
        size = F.col("n") + F.lit(k)
        mean = a / size
        groups = groups.select(*keys[:1], "n", mean.alias("mean"), (mean - BOUND * F.sqrt(mean * (1 - mean) / (size + 1))).alias("lower"))
        parents = groups.select(level, F.col("mean").alias("prior"))
    return groups


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict ("allow" or "block") of every page.

    ``outcomes`` has page_id and bad. A repeated page_id counts once per page
    and outcome; pages with a null id are judged too.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    reputations = host_reputations(split.join(outcomes.select("page_id", "bad"), "page_id", "left").select("host", "bad"))
    blocked = reputations.filter(F.col("lower") > MAX_BAD_SHARE).select("host", F.lit("block").alias("reputation"))
    host, path = F.col("host"), F.col("path")
    return split.join(blocked, "host", "left").select(
        "page_id",
        "host",
        "path",
        _first_rule(rules, host, path, "text").alias("rule"),
        F.coalesce(_first_rule(rules, host, path, "verdict"), "reputation", F.lit("allow")).alias("verdict"),
    )
