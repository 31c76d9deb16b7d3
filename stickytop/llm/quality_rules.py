"""Quality rules with thresholds learned per language and source.

Fixed rules refuse texts that are too short or repeat themselves. The other
limits adapt: a mergeable quantile sketch of each measure is kept for every
language and source, and a document is refused when a measure lies far above
the upper quartile of its own group. Groups too small to judge by borrow the
sketch merged over their language, or over everything.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from stickytop.llm.columns import join_by_size, unused_name, with_text_columns
from stickytop.llm.words import WHITESPACE, hash_ranges, mix, split_words, window_hashes, windows_inside
from stickytop.session import scratch_path

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

#: A measure is refused beyond the upper quartile plus this many spreads.
SPREADS = 4.0
#: A group's limit counts as its number of documents, that of its language as this many more;
#: a language's limit is mixed with that of all documents in the same way.
PRIOR = 200
#: Measures with the least spread assumed for each, so that groups in which
#: nearly all documents agree don't refuse small differences.
MEASURES = {"symbol_share": 0.05, "word_length": 0.35, "dup_line_share": 0.05}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")]
#: Columns of the report: all but the number of lines with a word.
REPORTED = [f.name for f in STATISTICS[:-1]]


def _sum_between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


def text_statistics(texts: list[bytes | None]) -> list[np.ndarray]:
    """The columns of STATISTICS for each text; a null or empty text has zeros."""
    words = split_words(texts, WHITESPACE, lower=False)
    n = len(texts)
    data = words.data
    in_word = ~WHITESPACE[data]
    word_chars = _sum_between(in_word & ((data & 0xC0) != 0x80), words.text_starts, words.text_ends)
    n_symbols = _sum_between(_SYMBOLS[data], words.text_starts, words.text_ends)

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.append(0, line_ends[:-1] + 1)
    full = np.diff(np.searchsorted(words.starts, np.append(line_starts, len(data)))) > 0
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = np.searchsorted(words.text_ends, line_ends)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    _, firsts = np.unique(hash_ranges(data, line_starts, line_ends) ^ salt[line_text], return_index=True)
    n_lines = np.bincount(line_text, minlength=n)
    n_dup_lines = n_lines - np.bincount(line_text[firsts], minlength=n)

    at = windows_inside(words, WINDOW)
    text_of = words.text_of_word()
    windows = window_hashes(words.hashes(), WINDOW)[at] ^ salt[text_of[at]]
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    n_repeat = np.zeros(n, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
        repeated = at[twice[place] == windows]
        steps = np.zeros(len(text_of) + 1, np.int32)
        steps[repeated] += 1
        np.subtract.at(steps, repeated + WINDOW, 1)
        n_repeat = np.bincount(text_of[np.cumsum(steps[:-1]) > 0], minlength=n)
    return [words.counts, word_chars, n_symbols, n_dup_lines, n_repeat.astype(np.int64), n_lines]


def base_failed(prefix: str = "") -> Column:
    """Whether a document fails the fixed rules."""
    words, repeat = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * words)


def _measures(prefix: str = "") -> dict[str, Column]:
    words = F.greatest(F.col(f"{prefix}n_words"), F.lit(1))
    return {
        "symbol_share": F.col(f"{prefix}n_symbols") / words,
        "word_length": F.col(f"{prefix}word_chars") / words,
        "dup_line_share": F.col(f"{prefix}n_dup_lines") / F.greatest(F.col(f"{prefix}n_lines"), F.lit(1)),
    }


def learn_thresholds(statistics: DataFrame) -> DataFrame:
    """Upper limit of each measure per (lang, source), from all documents that pass the fixed rules.

    Nulls in lang or source form groups of their own. One sketch per group and
    measure is merged from the partial sketches of every task, then upwards.
    """
    spark: SparkSession = statistics.sparkSession
    passed = statistics.filter(~base_failed())
    measures = _measures()
    path = scratch_path(spark, "quality-sketches")
    passed.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(name) for name, m in measures.items())
    ).write.parquet(path)
    groups = spark.read.parquet(path)

    def merged(by: list[str], tag: str) -> DataFrame:
        sketches = [F.kll_merge_agg_double(name).alias(f"{tag}_{name}") for name in measures]
        return groups.groupBy(*(F.col(b).alias(f"{tag}_{b}") for b in by)).agg(F.sum("n").alias(f"{tag}_n"), *sketches)

    per_lang = merged(["lang"], "wide")
    chosen = groups.join(per_lang, F.col("lang").eqNullSafe(F.col("wide_lang"))).crossJoin(F.broadcast(merged([], "all")))

    def limit(name: str, least: float) -> Column:
        mixed = None
        for tag in ("all_", "wide_", ""):
            low, high = (F.kll_sketch_get_quantile_double(F.col(tag + name), F.lit(q)) for q in (0.25, 0.75))
            own, n = high + SPREADS * F.greatest(high - low, F.lit(least)), F.col(f"{tag}n")
            mixed = own if mixed is None else (n * own + PRIOR * mixed) / (n + PRIOR)
        return mixed

    out = scratch_path(spark, "quality-thresholds")
    chosen.select("lang", "source", *(limit(n, least).alias(f"max_{n}") for n, least in MEASURES.items())).write.parquet(out)
    return spark.read.parquet(out)


def judge(statistics: DataFrame, thresholds: DataFrame, prefix: str = "", verdict: str = "kept") -> DataFrame:
    """Add the verdict: false if a fixed rule or a learned limit refuses the document."""
    limits = thresholds.select(*(F.col(c).alias(f"limit_{c}") for c in thresholds.columns))
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    within = F.lit(True)
    for name, measure in _measures(prefix).items():
        within = within & F.coalesce(measure <= F.col(f"limit_max_{name}"), F.lit(True))
    joined = join_by_size(statistics, limits, same, "left")
    return joined.withColumn(verdict, ~base_failed(prefix) & within).drop(*limits.columns)


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the STATISTICS of every whole text, stored once."""
    path = scratch_path(documents.sparkSession, "text-statistics")
    with_text_columns(documents, text_statistics, STATISTICS, keep=["doc_id", "lang", "source"]).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document with its statistics, base_failed and kept."""
    statistics = document_statistics(documents)
    judged = judge(statistics, learn_thresholds(statistics))
    return judged.select("doc_id", *REPORTED, base_failed().alias("base_failed"), "kept")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were.

    Texts are measured a second time instead of being stored or shuffled.
    """
    thresholds = learn_thresholds(document_statistics(documents))
    prefix = unused_name(documents, "measured_")
    fields = [StructField(prefix + f.name, f.dataType) for f in STATISTICS]
    verdict = unused_name(documents, "verdict")
    judged = judge(with_text_columns(documents, text_statistics, fields), thresholds, prefix, verdict)
    return judged.filter(F.col(verdict)).select(*documents.columns)
