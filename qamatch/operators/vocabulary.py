"""Follow how the vocabulary of each tag grows, from small summaries that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qamatch.functions.text import terms

SKETCH_BITS = 14
"""Binary logarithm of a sketch's size; 14 gives a standard error of about 0.8%."""
SUMMARY = "tag string, month string, n_rows long, sketch binary"


def add_texts(rows: DataFrame, store_dir: str) -> None:
    """Summarise ``tag, date, text`` rows by tag and month and append the summaries to the store.

    Only the given texts are read.  Rows without a date are left out; null and empty
    texts count as rows without terms.  A month may come in several loads.
    """
    dated = rows.where(F.col("date").isNotNull()).select("tag", F.date_format("date", "yyyy-MM").alias("month"), F.posexplode_outer(terms("text")).alias("at", "term"))
    first = (F.coalesce("at", F.lit(0)) == 0).cast("long")
    summaries = dated.groupBy("tag", "month").agg(F.sum(first).alias("n_rows"), F.hll_sketch_agg("term", F.lit(SKETCH_BITS)).alias("sketch"))
    summaries.write.mode("append").parquet(store_dir)


def growth(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per tag and month: ``n_rows`` of the month, and ``n_terms``, the estimated number of different terms so far."""
    months = spark.read.schema(SUMMARY).parquet(store_dir).groupBy("tag", "month")
    months = months.agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("tag").orderBy("month"))
    return months.select("tag", "month", "n_rows", F.hll_sketch_estimate(so_far).alias("n_terms"))
