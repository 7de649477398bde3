"""Corpus jobs over a folder of staged tables: ``<root>/<table>.parquet``.

Every function takes ``(spark, root)`` and returns a DataFrame; those that also
write datasets say where in their docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qamatch.operators import checks, corpus, vocabulary
from qamatch.operators.groups import linked_groups
from qamatch.plans import ingest
from qamatch.session import scratch_path
from qamatch.sources.staged import read_staged, read_table


def best_answer(spark: SparkSession, root: str) -> DataFrame:
    """One best answer per answered question (highest score, lowest id on ties)."""
    return corpus.best_answers(read_staged(spark, root).answers)


def originals(spark: SparkSession, root: str) -> DataFrame:
    """Originals corpus: each allow-listed tag of a question with its best answer."""
    s = read_staged(spark, root)
    return corpus.originals(s.questions, s.answers, s.tags)


def originals_all_answers(spark: SparkSession, root: str) -> DataFrame:
    """Originals corpus with every answer of a question as its own class."""
    s = read_staged(spark, root)
    return corpus.originals(s.questions, s.answers, s.tags, answers_mode="all")


def duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates corpus: duplicates labelled with their original's best answer."""
    s = read_staged(spark, root)
    return corpus.duplicates(s.questions, s.answers, s.tags, s.postlinks)


def duplicates_original_text(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates corpus whose rows carry the original's text and date (distinct links, best answer)."""
    s = read_staged(spark, root)
    return corpus.duplicates(s.questions, s.answers, s.tags, s.postlinks, text_from="original")


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the staged tables and both corpora as temporary views for users' SQL."""
    s = read_staged(spark, root)
    views = {
        "questions": s.questions,
        "answers": s.answers,
        "tags": s.tags,
        "postlinks": s.postlinks,
        "originals": corpus.originals(s.questions, s.answers, s.tags),
        "duplicates": corpus.duplicates(s.questions, s.answers, s.tags, s.postlinks),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """User SQL over the named views: answer classes and duplicates per tag."""
    register_views(spark, root)
    return spark.sql(
        """
        SELECT tag, count(DISTINCT answer_id) AS n_classes, count(*) AS n_duplicates
        FROM duplicates GROUP BY tag
        """
    )


def duplicates_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates with every answer of the original and the original's text (bag semantics)."""
    s = read_staged(spark, root)
    return corpus.duplicates_as_written(s.questions, s.answers, s.tags, s.postlinks)


def vocabulary_growth(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Rows per tag and month of both corpora, and the estimated number of different terms up to then.

    The texts' summaries go to ``store_dir``; :func:`vocabulary.add_texts` adds later months to them.
    """
    s = read_staged(spark, root)
    store_dir = store_dir or scratch_path(spark, "vocabulary")
    vocabulary.add_texts(corpus.corpus(s.questions, s.answers, s.tags, s.postlinks), store_dir)
    return vocabulary.growth(spark, store_dir)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Questions that duplicate links declare equivalent, over chains of any length, after the dumps' link updates."""
    links = ingest.postlinks_upsert(spark, root).where(F.col("link_type_id") == corpus.DUPLICATE_LINK)
    return linked_groups(links.select("post_id", "related_post_id"))


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct duplicate pairs with their repeat count and first link time."""
    return corpus.duplicate_links(read_staged(spark, root).postlinks)


def class_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Original and duplicate counts per answer class."""
    s = read_staged(spark, root)
    questions = corpus.without_text(s.questions)
    return corpus.class_sizes(
        corpus.originals(questions, s.answers, s.tags),
        corpus.duplicates(questions, s.answers, s.tags, s.postlinks),
    )


def duplicate_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Answer classes per tag by number of duplicates: 1-2, 3-4, 5-10, 11-20, 21+."""
    s = read_staged(spark, root)
    questions = corpus.without_text(s.questions)
    return corpus.duplicate_histogram(corpus.duplicates(questions, s.answers, s.tags, s.postlinks))


def top_canonical_questions(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-duplicated questions of each allow-listed tag."""
    s = read_staged(spark, root)
    return corpus.top_canonical_questions(s.tags, s.postlinks)


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: questions, answered questions, corpus rows and classes."""
    s = read_staged(spark, root)
    questions = corpus.without_text(s.questions)
    return corpus.corpus_summary(
        questions,
        s.answers,
        s.tags,
        corpus.originals(questions, s.answers, s.tags),
        corpus.duplicates(questions, s.answers, s.tags, s.postlinks),
    )


def parse_creation_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed creation dates of every staged question and answer."""
    s = read_staged(spark, root)
    return checks.parse_creation_dates(s.questions, s.answers)


def staged_table_checks(spark: SparkSession, root: str, reject_dir: str | None = None) -> DataFrame:
    """Rule-violation counts of the four staged tables.

    The offending rows of every rule are written to ``reject_dir`` (by default a
    fresh folder below the shared scratch folder) as ``<table>/<rule>``.
    """
    s = read_staged(spark, root)
    out = reject_dir or scratch_path(spark, "rejected")
    return checks.staged_table_checks(s.questions, s.answers, s.tags, s.postlinks, out)


def link_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct duplicate links reach the corpus and why the rest drop out."""
    s = read_staged(spark, root)
    return checks.link_integrity_report(s.questions, s.answers, s.tags, s.postlinks)


def duplicate_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days between an original and its duplicates: median, 90th percentile, per tag."""
    s = read_staged(spark, root)
    return corpus.duplicate_lag(s.questions, s.tags, s.postlinks)


def answer_drift(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates per answer class and month: do learned classes still draw new duplicates?"""
    s = read_staged(spark, root)
    questions = corpus.without_text(s.questions)
    return corpus.answer_drift(corpus.duplicates(questions, s.answers, s.tags, s.postlinks))


def accepted_answer_check(spark: SparkSession, root: str) -> DataFrame:
    """Is the best-scored answer the accepted one, and how many duplicates' labels depend on it?"""
    s = read_staged(spark, root)
    questions = corpus.without_text(s.questions)
    return corpus.accepted_answer_check(
        corpus.originals(questions, s.answers, s.tags),
        corpus.duplicates(questions, s.answers, s.tags, s.postlinks),
        s.answers,
        read_table(spark, root, "accepted_answers"),
    )
