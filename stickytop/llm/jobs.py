"""The operations applied to whole tables: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stickytop.llm import decontaminate, host_reputation, lexical_search, license_scan, near_duplicates, ngram_trie, packing, quality_cnn, quality_rules, token_alignment, toxicity, warc, wavelet
from stickytop.llm.host_reputation import Rule
from stickytop.llm.token_ids import tokenizer_path
from stickytop.session import scratch_path

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page; a page labelled as of low quality counts as bad."""
    outcomes = read(spark, tables, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return host_reputation.judge_urls(read(spark, tables, "pages"), outcomes, URL_RULES)


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, and how much of each is hit."""
    automaton = decontaminate.build_automaton(read(spark, tables, "benchmark"))
    matched = decontaminate.match_documents(read(spark, tables, "documents"), automaton, keep=["doc_id"])
    return matched.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def quality_rule_report(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(read(spark, tables, "documents"))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read(spark, tables, "documents"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences, with a checksum in place of the ids."""
    packed = packing.pack_documents(read(spark, tables, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to wavelet-matrix shards, and what the shards hold of each."""
    shards = wavelet.write_shards(read(spark, tables, "documents"), tokenizer_path(), scratch_path(spark, "token-shards"))
    return wavelet.read_shards(shards)


def _held_out(folds: int, fold: int) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of good quality of every document, learned from three quarters of the labels."""
    documents, held_out = read(spark, tables, "documents"), _held_out(4, 2)
    network = quality_cnn.fit(documents, read(spark, tables, "labels").filter(~held_out))
    scored = quality_cnn.score_documents(documents, network, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_cnn.THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that every document is toxic, learned from four fifths of the labels."""
    documents, held_out = read(spark, tables, "documents"), _held_out(5, 0)
    model = toxicity.fit(documents, read(spark, tables, "labels").filter(~held_out))
    scored = toxicity.score_documents(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 85 percent of their four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, tables, "documents"), size=4, percent=85)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    documents, held_out = read(spark, tables, "documents"), _held_out(7, 2)
    scored = ngram_trie.score_documents(documents, documents.filter(~held_out), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment_report(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligned = token_alignment.align_documents(read(spark, tables, "documents"), *paths, keep=["doc_id"])
    rated = token_alignment.rate_links(aligned, token_alignment.count_pairs(aligned, *paths))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that share most words with each benchmark item."""
    return lexical_search.search(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to archives that store each payload once, as read back from them."""
    archives = warc.write_archives(read(spark, tables, "pages"), scratch_path(spark, "web-archives"))
    records = warc.read_headers(warc.deduplicate(archives, scratch_path(spark, "deduplicated-web-archives")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
