"""Search jobs: similar known questions for new, unlinked and already linked questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS
from qamatch.operators import corpus, merge
from qamatch.operators.similar import most_similar
from qamatch.plans import corpus_jobs, training
from qamatch.sources import csv_dumps
from qamatch.sources.sinks import stored
from qamatch.sources.staged import read_staged, read_table


def new_questions(spark: SparkSession, root: str) -> DataFrame:
    """``tag, id, text`` of the questions in the CSV dumps that are not staged yet; the newest record of an id wins."""
    parsed = csv_dumps.parse_dumps(read_table(spark, root, "csv_dumps"))
    version = merge.version(1, F.col("modification_time"), F.col("path"), F.col("record_no"))
    records = csv_dumps.typed_records(parsed, "Questions").select("id", "body", version.alias("_version"))
    fresh = merge.latest_by_key(records, "id", ["id", "body"])
    fresh = fresh.join(corpus.question_ids(read_table(spark, root, "questions")), "id", "left_anti")
    tags = corpus.allowed_tags(csv_dumps.typed_records(parsed, "Tags"), ALLOWED_TAGS)
    return fresh.join(tags, "id").select("tag", "id", F.col("body").alias("text"))


def _known(originals: DataFrame) -> DataFrame:
    return originals.select("tag", F.col("id").alias("question_id"), "text")


def _with_answers(found: DataFrame, originals: DataFrame) -> DataFrame:
    answers = originals.select("tag", F.col("id").alias("question_id"), "answer_id")
    return found.join(answers, ["tag", "question_id"])


def similar_questions(spark: SparkSession, root: str) -> DataFrame:
    """The five answered questions most similar to each new question, with their best answers."""
    originals = stored(corpus_jobs.originals(spark, root), "originals")
    found = most_similar(new_questions(spark, root), _known(originals))
    return _with_answers(found, originals).select("tag", "id", "position", "question_id", "answer_id", "similarity")


def _unlinked(rows: DataFrame, postlinks: DataFrame) -> DataFrame:
    """Rows whose question is not itself linked as a duplicate."""
    linked = postlinks.where(F.col("link_type_id") == corpus.DUPLICATE_LINK).select(F.col("post_id").alias("id")).distinct()
    return rows.join(linked, "id", "left_anti")


def unlinked_duplicates(spark: SparkSession, root: str, least: float = 0.5) -> DataFrame:
    """Questions never linked as duplicates that probably repeat an earlier answered one.

    Each names its most similar earlier question, at a cosine of at least ``least``.
    """
    s = read_staged(spark, root)
    originals = stored(_unlinked(corpus_jobs.originals(spark, root), s.postlinks), "originals")
    asked = _unlinked(corpus.allowed_tags(s.tags), s.postlinks).join(corpus.distinct_questions(s.questions), "id").select("tag", "id", "text")
    found = most_similar(asked, _known(originals), k=1, least=least, earlier_only=True)
    return _with_answers(found, originals).select("tag", "id", "question_id", "answer_id", "similarity")


def known_duplicate_search(spark: SparkSession, root: str) -> DataFrame:
    """How often the five most similar questions of a known duplicate include its original.

    Counts per tag and by whether the duplicate's answer has enough training rows to
    be a class: searches, those whose first result has the right answer, and those
    where any result has it.
    """
    s = read_staged(spark, root)
    duplicates = stored(corpus_jobs.duplicates(spark, root), "duplicates")
    originals = stored(_unlinked(corpus_jobs.originals(spark, root), s.postlinks), "originals")
    asked = duplicates.select("tag", "id", "text").distinct()
    found = _with_answers(most_similar(asked, _known(originals)), originals).groupBy("tag", "id", "answer_id").agg(F.min("position").alias("position"))
    classes = training.class_support(spark, root).select("tag", "answer_id", F.lit(True).alias("has_class"))
    rows = duplicates.select("tag", "id", "answer_id").join(found, ["tag", "id", "answer_id"], "left").join(classes, ["tag", "answer_id"], "left")
    count = lambda holds: F.coalesce(F.sum(F.coalesce(holds, F.lit(False)).cast("long")), F.lit(0).cast("long"))
    counted = rows.groupBy("tag", F.coalesce("has_class", F.lit(False)).alias("has_class")).agg(
        F.count(F.lit(1)).alias("n_duplicates"), count(F.col("position") == 1).alias("n_first"), count(F.col("position").isNotNull()).alias("n_top5")
    )
    every = spark.createDataFrame([(tag, held) for tag in ALLOWED_TAGS for held in (False, True)], "tag string, has_class boolean")
    return every.join(counted, ["tag", "has_class"], "left").fillna(0, ["n_duplicates", "n_first", "n_top5"])
