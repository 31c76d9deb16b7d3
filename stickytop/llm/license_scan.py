"""Find license phrases and notices in texts by diagonal voting.

Every pair of neighbouring words of a text is joined with the same pairs of
the templates. Pairs that lie at the same distance from their place in a
template are on one diagonal; a phrase stands in the text where its diagonal
has a vote for every pair. Long notices may have words added or left out,
which moves the rest to a neighbouring diagonal, so neighbouring diagonals are
merged into spans. Each place of the template counts once in a span, however
often its words are repeated there, and every pair with a version number must
be found: other versions are other licenses.

Only DataFrame functions are used; the templates are a small fixed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that must stand word for word, with the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of common notices, recognised also when some words differ.
NOTICES = {
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license v3": "gpl-3.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}

#: Share of a notice's word pairs that must be found.
MIN_SHARE = 0.8
#: Diagonals at most this far apart belong to one occurrence of a notice.
MAX_SHIFT = 3

_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Places of a template are kept as bits of whole numbers, this many in each.
_BITS = 64


def _template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Each pair of neighbouring template words with its place, the template's length in pairs and how many of them hold numbers."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            words = text.split()
            pairs = list(enumerate(zip(words, words[1:], strict=False)))
            numbered = [any(c.isdigit() for c in "".join(pair)) for _, pair in pairs]
            rows += [(text, exact, label, len(pairs), sum(numbered), i, numbered[i], a, b) for i, (a, b) in pairs]
    table = spark.createDataFrame(rows, "text string, exact boolean, label string, pairs int, numbers int, place int, numbered boolean, one string, two string")
    template = F.xxhash64("exact", "text").alias("template")
    return table.select(template, "exact", "label", "pairs", "numbers", "place", "numbered", F.xxhash64("one", "two").alias("pair"))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: word and occurrence counts, labels and score.

    ``phrases`` and ``notices`` map templates of any length, in lower-case words
    with single spaces, to their labels. n_base counts the places of phrases,
    first_word and last_word are the smallest and largest of them, base_labels
    their labels; labels has those of notices too. score is the largest share of
    a template found. Null and empty texts have no words, no labels and score 0.
    Repeated rows and repeated or null ids are kept apart.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORDS), F.lit(0))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
    # A pair for each word but the last; every text keeps its row for place 0.
    places = texts.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(F.col("words").alias("one"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("two"))).alias("at", "both"),
    ).select("row", "doc_id", "n_words", F.coalesce("at", F.lit(0)).alias("at"), F.xxhash64("both.one", "both.two").alias("pair"))
    votes = places.join(F.broadcast(_template_pairs(documents.sparkSession, phrases, notices)), "pair", "left").filter("template is not null or at = 0")

    template = ["row", "doc_id", "n_words", "template", "exact", "label", "pairs", "numbers"]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % _BITS)
    found_bits = [F.bit_or(bit).alias("places"), F.bit_or(F.when(F.col("numbered"), bit).otherwise(F.lit(0).cast("long"))).alias("versions")]
    diagonals = votes.groupBy(*template, (F.col("at") - F.col("place")).alias("start"), F.floor(F.col("place") / _BITS).alias("block")).agg(*found_bits)
    ordered = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("start") - F.lag("start").over(ordered) > F.when(F.col("exact"), 0).otherwise(MAX_SHIFT)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(ordered))
    blocks = merged.groupBy(*template, "span", "block").agg(F.bit_or("places").alias("places"), F.bit_or("versions").alias("versions"), F.min("start").alias("start"))
    spans = blocks.groupBy(*template, "span").agg(
        (F.sum(F.bit_count("places")) / F.col("pairs")).alias("share"), F.sum(F.bit_count("versions")).alias("versions"), F.min("start").alias("start")
    )
    base = F.col("exact") & (F.col("share") >= 1)
    found = base | (~F.col("exact") & (F.col("share") >= MIN_SHARE) & (F.col("versions") == F.col("numbers")))
    joined = lambda flag: F.array_join(F.array_sort(F.collect_set(F.when(flag, F.col("label")))), ",")
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            joined(base).alias("base_labels"),
            joined(found).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
