"""Prepare a training corpus: filter, deduplicate, decontaminate and pack documents.

Each stage works on the documents that the one before it kept, written as
Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stickytop.llm import decontaminate, near_duplicates, packing, quality_rules, toxicity
from stickytop.llm.jobs import read
from stickytop.llm.token_ids import tokenizer_path
from stickytop.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.fit(read(spark, tables, "documents"), read(spark, tables, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
