"""Rank candidate answers by score and measure where the correct one lands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS


def rank_in_array(probs: Column, label: Column) -> Column:
    """1-based position of ``probs[label]`` when ``probs`` is sorted descending.

    Equal probabilities keep label order (a stable sort), so the lower label
    wins a tie: ``[5, 2, 8, 3]`` gives labels 0..3 the ranks ``[2, 4, 1, 3]``.
    """
    own = probs[label]
    return (
        F.lit(1)
        + F.size(F.filter(probs, lambda x, i: (x > own) | ((x == own) & (i < label))))
    ).cast("int")


def true_class_rank(vectors: DataFrame) -> DataFrame:
    """``(tag, id, answer_id, label, rank)`` from score vectors with a true label."""
    return vectors.select(
        "tag", "id", "answer_id", "label", rank_in_array(F.col("probs"), F.col("label")).alias("rank")
    )


def average_rank(ranks: DataFrame, allowed: Sequence[str] = ALLOWED_TAGS) -> DataFrame:
    """Per tag: number of test rows and the mean rank (null without test rows)."""
    spark = ranks.sparkSession
    per_tag = ranks.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("rank").alias("average_rank")
    )
    grid = spark.createDataFrame([(t,) for t in allowed], "tag string")
    return F.broadcast(grid).join(per_tag, "tag", "left").select(
        "tag", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "average_rank"
    )


def rank_by_class(ranks: DataFrame, classes: DataFrame) -> DataFrame:
    """Per kept class: test rows and mean rank of the correct answer (null if none)."""
    per_class = ranks.groupBy("tag", "answer_id").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("rank").alias("average_rank")
    )
    return classes.select("tag", "answer_id").join(per_class, ["tag", "answer_id"], "left").select(
        "tag",
        "answer_id",
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "average_rank",
    )


def calibration(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Per class: mean predicted probability over a tag's test rows against the class's share.

    ``scores``: long-form ``(tag, id, answer_id, label, probability)``; the
    true label of a row comes from ``labels`` by its answer id.  A well
    calibrated one-vs-rest model has ``mean_probability`` close to
    ``observed_share``.
    """
    truth = labels.select("tag", "answer_id", F.col("label").alias("true_label"))
    rows = scores.join(truth, ["tag", "answer_id"])
    return rows.groupBy("tag", "label").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col("label") == F.col("true_label")).cast("long")).alias("n_pos"),
        F.avg("probability").alias("mean_probability"),
    ).withColumn("observed_share", F.col("n_pos") / F.col("n_test"))


def ranked_candidates(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Every class of a row's tag by descending probability, lower label first on ties.

    ``vectors``: ``(tag, id, probs)``.  Returns ``(tag, id, position, answer_id,
    probability)`` with positions 1..k.
    """
    ordered = vectors.select(
        "tag",
        "id",
        F.posexplode(
            F.array_sort(
                F.transform(
                    "probs",
                    lambda p, i: F.struct((-p).alias("neg"), i.alias("label"), p.alias("probability")),
                )
            )
        ).alias("pos", "c"),
    ).select(
        "tag",
        "id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.label").alias("label"),
        F.col("c.probability").alias("probability"),
    )
    return ordered.join(labels.select("tag", "label", "answer_id"), ["tag", "label"]).select(
        "tag", "id", "position", "answer_id", "probability"
    )


def run_report_lines(threshold: int, num_terms: int, num_classes: int, avg_rank) -> list[str]:
    """The four lines of a training run's text report."""
    return [
        f"Minimum number of questions linked to an answer: {threshold}",
        f"Number of terms: {num_terms}",
        f"Number of answer classes: {num_classes}",
        f"Average rank: {'null' if avg_rank is None else avg_rank}",
    ]
