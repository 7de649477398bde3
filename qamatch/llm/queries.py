"""Corpus preparation over the tables of one folder: each job takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch.llm import (
    embedding_dedup,
    fingerprints,
    html_text,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality,
    sharding,
    substring_dedup,
    toxicity,
)
from qamatch.llm.scratch import store
from qamatch.session import join_path

SHARDS = 40
MOST_TOXIC = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of 150% of all words, weighted 3, 1, 2, ... by source."""
    docs = _table(spark, root, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    mixed = mixing.mix_sources(docs).withColumn("taken", F.col("copies") * F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Uniform shuffle of all documents into 40 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names; every executor reads it there.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, root, "documents"), tokenizer_path)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each text, how like it is to an edited copy and to the next document, and its group of near duplicates."""
    compared = fingerprints.compare_with_edits(_table(spark, root, "documents"))
    compared = compared.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "signatures",
        fingerprints.as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        fingerprints.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )
    grouped = fingerprints.group_alike(store(compared, "fingerprints"))
    return grouped.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("signatures")).alias("fingerprint"),
        "edited_fingerprint", "near_edited", "near_next", "component_id",
    )


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the multi-line passages that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.95 or more; the first of each component is kept."""
    linked = embedding_dedup.link_embeddings(_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85% or more Jaccard similarity of their four-word shingles."""
    return ngram_join.join_similar(_table(spark, root, "documents"), ngram=4, percent=85)


def passage_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of 20 or more words are kept only where they first stand."""
    rest = substring_dedup.drop_repeated_passages(_table(spark, root, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return rest.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def learnable_labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    """Labels outside the held-out third of the documents."""
    labels = _table(spark, root, "labels").where(~_held_out())
    return labels.select("doc_id", F.col(label).alias("label")).where("label is not null")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt outside the held-out third; 0.7 or more counts as toxic."""
    scored = toxicity.score_toxicity(_table(spark, root, "documents").select("doc_id", "text"), learnable_labels(spark, root, "toxic"))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= MOST_TOXIC).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt outside the held-out third; 0.5 or more counts as good."""
    scored = quality.score_quality(_table(spark, root, "documents").select("doc_id", "text"), learnable_labels(spark, root, "quality"))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without the page's menus, adverts and other side matter."""
    pages = html_text.extract_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
