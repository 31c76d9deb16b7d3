"""Templates of metric names that differ only in variable parts.

Names such as ``Uri/user/8123/profile`` carry ids, so that each has little
volume of its own. Templates are mined from the names themselves, part by part:
where names that agree so far go on with many different values, the values are
ids and become ``*``, unless one is common enough to be a word of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stickytop.session import scratch_path

#: Names are cut at slashes into at most this many parts; the last holds the rest.
MAX_PARTS = 8
#: Up to this many different values, a part is no variable.
FEW_VALUES = 12
#: Among more values, those in at least one of this many names stay.
COMMON = 10


def name_shape(name: Column | str) -> Column:
    """The name without what is variable by its form: digits, and the values of a query string."""
    name = F.col(name) if isinstance(name, str) else name
    path, query = F.regexp_extract(name, r"(?s)\A([^?]*)", 1), F.regexp_extract(name, r"(?s)\A[^?]*(\?.*)\z", 1)
    return F.concat(F.regexp_replace(path, "[0-9]+", "*"), F.regexp_replace(query, "=[^&]*", "=*"))


def name_templates(totals: DataFrame) -> DataFrame:
    """``content, template`` for every different name in ``totals``.

    Whether a part is variable is decided among the names that have the same
    number of parts and the same template up to it. Each part takes one pass over
    the different shapes; a pass keeps the few values that stay for each beginning.
    """
    names = totals.select("content").distinct().withColumn("shape", name_shape("content"))
    parts = F.split("shape", "/", MAX_PARTS)
    shapes = names.groupBy("shape").agg(F.count(F.lit(1)).alias("names")).withColumn("parts", parts)
    shapes = shapes.withColumn("template", F.size("parts").cast("string"))
    for i in range(MAX_PARTS):
        shapes = _stored(shapes.withColumn("part", F.get("parts", F.lit(i))), "name-shapes")
        values = shapes.where("part is not null").groupBy("template", "part").agg(F.sum("names").alias("names"))
        begun = values.groupBy("template").agg(F.count(F.lit(1)).alias("different"), F.sum("names").alias("all"))
        stays = (F.col("different") <= FEW_VALUES) | (F.col("names") * COMMON >= F.col("all"))
        words = values.join(begun, "template").where(stays).select("template", "part", F.lit(True).alias("stays"))
        shapes = shapes.join(words, ["template", "part"], "left").withColumn(
            "template", F.when(F.col("part").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.when(F.col("stays"), F.col("part")).otherwise(F.lit("*"))))
        ).select("shape", "names", "parts", "template")
    return names.join(shapes.select("shape", F.regexp_replace("template", r"\A\d+/", "").alias("template")), "shape").select("content", "template")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Each pass reads its shapes twice; storing them keeps the plan short."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def template_totals(rows: DataFrame) -> DataFrame:
    """Volume per template of valid raw rows: ``template, names, lines, total``."""
    totals = _stored(rows.groupBy("content").agg(F.count(F.lit(1)).alias("lines"), F.sum("cnt").alias("total")), "name-totals")
    return totals.join(name_templates(totals), "content").groupBy("template").agg(
        F.count(F.lit(1)).alias("names"), F.sum("lines").alias("lines"), F.sum("total").alias("total")
    )
