"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``: the rows that the stage before it left,
and the folder whose ``labels`` table the filters learn from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch.llm import line_dedup, mixing, ngram_join, packing, toxicity
from qamatch.llm.queries import MOST_TOXIC, learnable_labels
from qamatch.llm.scratch import store
from qamatch.session import join_path


def _aside(docs: DataFrame, name: str) -> DataFrame:
    """Rename a column of the documents whose name a stage uses for its own result."""
    return docs.withColumnRenamed(name, f"_documents_{name}")


def _back(docs: DataFrame, name: str) -> DataFrame:
    return docs.drop(name).withColumnRenamed(f"_documents_{name}", name)


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the limit."""
    scored = toxicity.score_toxicity(_aside(docs, "toxicity"), learnable_labels(spark, root, "toxic"))
    return _back(scored.where(F.col("toxicity") < MOST_TOXIC), "toxicity").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out blocks of lines that stand in an earlier document; every document stays."""
    left = _back(line_dedup.drop_repeated_lines(_aside(docs, "removed")), "removed")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id, one without an id only if no other is there.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    rows = store(_aside(docs, "_row").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = ngram_join.join_similar(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row"))
    firsts = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return _back(rows.join(firsts, "_row", "left_semi"), "_row").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights; repeated rows count as one document."""
    key = F.xxhash64("doc_id", "source", "text")
    sized = docs.groupBy(key.alias("doc_id")).agg(F.first("source").alias("source"), F.sum(mixing.word_count()).alias("size"))
    copies = mixing.mix_sources(sized).where("copies > 0").select(F.col("doc_id").alias("key"), F.sequence(F.lit(1), "copies").alias("copies"))
    taken = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc")).join(copies, "key")
    return taken.select("doc", F.explode("copies")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place each piece of each tokenised document, with its token ids, in a training sequence."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``; each stage's rows are stored."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
