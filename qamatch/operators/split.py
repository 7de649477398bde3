"""Repeatable stratified train/test split and class pruning.

The duplicates of each answer class ``(tag, answer_id)`` are put in a
pseudo-random order fixed by a seed: the key is the MD5 of
``seed:tag:id:answer_id``.  The row at position ``p`` of ``n`` gets
``rank = (p - 1) / (n - 1)`` (0 when ``n = 1``) and goes to training when
``rank < fraction``.  A class of ``n >= 2`` rows therefore sends exactly
``ceil(fraction * (n - 1))`` rows to training, independent of partitioning.

Skew: one answer class may hold a large share of all duplicates.  Instead of a
single window over the class, each class is cut into up to 4096 sub-ranges by
the first three hex digits of its order key.  Row counts per sub-range give
each sub-range's offset, and positions are computed inside sub-ranges, so no
task ever holds more than one sub-range of a hot class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS
from qamatch.schemas import CORPUS_COLUMNS

DEFAULT_SEED = 42
DEFAULT_FRACTION = 0.75
DEFAULT_THRESHOLD = 20
SWEEP_THRESHOLDS = (12, 13, 20, 30)

_SUB_RANGE_DIGITS = 3  # 16**3 = 4096 sub-ranges per class
CLASS_KEY = ["tag", "answer_id"]
ROW_KEY = ["tag", "id", "answer_id"]


def order_key(seed: int = DEFAULT_SEED) -> Column:
    """Pseudo-random but reproducible order of rows within a class."""
    return F.md5(
        F.concat_ws(
            ":",
            F.lit(str(seed)),
            F.col("tag"),
            F.col("id").cast("string"),
            F.col("answer_id").cast("string"),
        )
    )


def stratified_rank(duplicates: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``rank`` in [0, 1]: the row's relative position within its class.

    Rows are unique in ``(tag, id, answer_id)``.  Only these ids are sorted; the
    other columns join the finished ranks.
    """
    keyed = duplicates.select(*ROW_KEY).withColumn("_key", order_key(seed)).withColumn(
        "_sub", F.substring("_key", 1, _SUB_RANGE_DIGITS)
    )
    # Narrow per-sub-range counts: at most one row per (class, sub-range).
    counts = keyed.groupBy(*CLASS_KEY, "_sub").agg(F.count(F.lit(1)).alias("_cnt"))
    by_class = Window.partitionBy(*CLASS_KEY)
    offsets = counts.select(
        *CLASS_KEY,
        "_sub",
        (
            F.sum("_cnt").over(by_class.orderBy("_sub")) - F.col("_cnt")
        ).alias("_offset"),
        F.sum("_cnt").over(by_class).alias("_n"),
    )
    within = Window.partitionBy(*CLASS_KEY, "_sub").orderBy("_key")
    ranked = keyed.join(offsets, [*CLASS_KEY, "_sub"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(within)
    )
    rank = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("_pos") - 1).cast("double") / (F.col("_n") - 1).cast("double")
    )
    ranks = ranked.select(*ROW_KEY, rank.alias("rank"))
    if set(duplicates.columns) == set(ROW_KEY):
        return ranks
    # The narrow ranks are the hash-join build side, so texts stream through unsorted.
    return ranks.hint("shuffle_hash").join(duplicates, ROW_KEY).select(*duplicates.columns, "rank")


def stratified_split(
    duplicates: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Corpus columns plus ``rank`` and ``split`` ('train' when rank < fraction)."""
    return stratified_rank(duplicates, seed).withColumn(
        "split", F.when(F.col("rank") < fraction, "train").otherwise("test")
    )


def training_union(split_df: DataFrame, originals: DataFrame) -> DataFrame:
    """Training duplicates plus every original, matched by name, identical rows once.

    A hash aggregate over whole rows removes the repeats without sorting the
    question bodies.
    """
    train = split_df.where(F.col("split") == "train").select(*CORPUS_COLUMNS)
    return train.unionByName(originals.select(*CORPUS_COLUMNS)).distinct()


def class_counts(training: DataFrame) -> DataFrame:
    """Training rows per answer class: ``(tag, answer_id, n_samples)``."""
    return training.groupBy(*CLASS_KEY).agg(F.count(F.lit(1)).alias("n_samples"))


def class_support(training: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Classes with strictly more than ``threshold`` training rows."""
    return class_counts(training).where(F.col("n_samples") > threshold)


def supported_rows(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows whose class survives pruning (a semi-join on ``(tag, answer_id)``)."""
    return rows.join(classes.select(*CLASS_KEY), CLASS_KEY, "left_semi")


def test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == "test").select(*CORPUS_COLUMNS)


def threshold_sweep(
    training: DataFrame,
    split_df: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    allowed: Sequence[str] = ALLOWED_TAGS,
) -> DataFrame:
    """Classes, training rows and test rows kept per tag at each candidate threshold.

    Per-class counts are computed once; every threshold is a conditional sum over
    them, so the sweep costs one aggregation whatever the number of thresholds.
    """
    spark = training.sparkSession
    n_test = (
        split_df.where(F.col("split") == "test")
        .groupBy(*CLASS_KEY)
        .agg(F.count(F.lit(1)).alias("n_test"))
    )
    per_class = class_counts(training).join(n_test, CLASS_KEY, "left").fillna(0, ["n_test"])
    aggs = []
    for t in thresholds:
        keep = F.col("n_samples") > t
        aggs += [
            F.sum(keep.cast("long")).alias(f"c{t}"),
            F.sum(F.when(keep, F.col("n_samples")).otherwise(0)).alias(f"r{t}"),
            F.sum(F.when(keep, F.col("n_test")).otherwise(0)).alias(f"e{t}"),
        ]
    wide = per_class.groupBy("tag").agg(*aggs)
    long = wide.select(
        "tag",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(t).alias("threshold"),
                    F.col(f"c{t}").alias("num_classes"),
                    F.col(f"r{t}").alias("n_train"),
                    F.col(f"e{t}").alias("n_test"),
                )
                for t in thresholds
            ])
        ).alias("s"),
    ).select("tag", "s.*")
    grid = spark.createDataFrame(
        [(tag, t) for tag in allowed for t in thresholds], "tag string, threshold int"
    )
    cols = ["num_classes", "n_train", "n_test"]
    return F.broadcast(grid).join(long, ["tag", "threshold"], "left").select(
        "tag", "threshold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def split_leak_check(
    test_df: DataFrame, training: DataFrame, allowed: Sequence[str] = ALLOWED_TAGS
) -> DataFrame:
    """Test rows whose exact text also occurs among the training rows of the tag."""
    spark = test_df.sparkSession
    # Join on a 64-bit hash of the text and confirm with the full text, so the
    # join keys stay narrow and the result stays exact.
    train_texts = (
        training.where(F.col("text").isNotNull())
        .select("tag", F.xxhash64("text").alias("_h"), F.col("text").alias("_t"))
        .distinct()
    )
    probe = test_df.withColumn("_h", F.xxhash64("text"))
    leaked = (
        probe.join(
            train_texts,
            (probe["tag"] == train_texts["tag"])
            & (probe["_h"] == train_texts["_h"])
            & (probe["text"] == train_texts["_t"]),
            "left_semi",
        )
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_text_in_train"))
    )
    totals = test_df.groupBy("tag").agg(F.count(F.lit(1)).alias("n_test"))
    grid = spark.createDataFrame([(t,) for t in allowed], "tag string")
    return (
        F.broadcast(grid)
        .join(totals, "tag", "left")
        .join(leaked, "tag", "left")
        .select(
            "tag",
            F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
            F.coalesce("n_text_in_train", F.lit(0)).cast("long").alias("n_text_in_train"),
        )
    )
