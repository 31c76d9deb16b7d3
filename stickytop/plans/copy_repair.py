"""Checking a copied document collection against its source, and repairing the copy.

Copies have ids of their own, so only bodies can be compared. Both sides are first
reduced to sums over buckets of bodies, which don't depend on order. Bodies are
looked at one by one only in buckets whose sums differ, so the check of a good
copy shuffles a few numbers, however large the collections are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stickytop.operators.documents import new_id
from stickytop.session import scratch_path
from stickytop.sinks.documents import BATCH, STORE_COLUMNS, read_store, write_documents

#: Buckets whose sums are compared, for each index and type.
BUCKETS = 1 << 16
#: A copy is stored in this many batches by body, so that a repair rewrites only those it changes.
BATCHES = 16

_BODY = ["index_name", "doc_type", "source"]


def body_batch() -> Column:
    """The batch of a copied document."""
    return F.concat(F.lit("bodies-"), F.pmod(F.xxhash64("source"), F.lit(BATCHES)).cast("string"))


def copy_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Bodies that an index and type hold a different number of times on the two sides.

    Returns ``index_name, doc_type, source, source_docs, copy_docs``. Both inputs
    need the same index names; bodies are compared byte for byte.
    """
    bucket = F.pmod(F.xxhash64(F.lit("bucket"), F.col("source")), F.lit(BUCKETS)).alias("bucket")
    sides = [df.select(*_BODY, bucket, F.lit(sign).alias("sign")) for df, sign in ((source, 1), (copy, -1))]
    both = sides[0].unionByName(sides[1])
    # Equal multisets of bodies add up to zero; others do so with a chance of about 2**-64.
    digest = F.sum(F.col("sign") * F.xxhash64("source").cast("decimal(20,0)"))
    differing = both.groupBy("index_name", "doc_type", "bucket").agg(F.sum("sign").alias("docs"), digest.alias("digest")).where("docs <> 0 or digest <> 0")
    suspects = both.join(differing.drop("docs", "digest"), ["index_name", "doc_type", "bucket"], "left_semi")
    count = lambda sign, name: F.count_if(F.col("sign") == sign).alias(name)
    return suspects.groupBy(*_BODY).agg(count(1, "source_docs"), count(-1, "copy_docs")).where("source_docs <> copy_docs")


def repair_copy(spark: SparkSession, store: str, differences: DataFrame) -> None:
    """Add what the copy lacks and remove what it has too much, as ``differences`` say.

    The copy must be stored by ``body_batch``. Documents that stay keep their ids,
    and batches without differences aren't written.
    """
    found = _stored(differences.withColumn(BATCH, body_batch()), "copy-differences")
    batches = sorted(r[0] for r in found.select(BATCH).distinct().collect())
    docs = read_store(spark, store).withColumn(BATCH, body_batch()).where(F.col(BATCH).isin(batches))
    lacking = found.where("source_docs > copy_docs").withColumn("n", F.explode(F.sequence("copy_docs", F.col("source_docs") - 1)))
    surplus = found.where("copy_docs > source_docs").select(*_BODY, "source_docs")
    place = F.row_number().over(Window.partitionBy(*_BODY).orderBy("doc_id"))
    partly = docs.join(surplus, _BODY).withColumn("place", place).where("place <= source_docs")
    columns = [*STORE_COLUMNS, BATCH]
    repaired = docs.join(surplus, _BODY, "left_anti").select(*columns).unionByName(partly.select(*columns))
    repaired = _stored(repaired.unionByName(lacking.withColumn("doc_id", new_id()).select(*columns)), "repaired-copy")
    for batch in batches:
        write_documents(repaired.where(F.col(BATCH) == batch), store, batch=batch)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
