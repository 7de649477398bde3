"""Stratified split, training union and class pruning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from qamatch.operators import split, training_sql
from qamatch.plans import training
from tests.compare import assert_same_rows

CASES = [
    ("stratified_split", training_sql.STRATIFIED_SPLIT_SQL),
    ("training_union", training_sql.TRAINING_UNION_SQL),
    ("class_support", training_sql.CLASS_SUPPORT_SQL),
    ("supported_test_rows", training_sql.SUPPORTED_TEST_ROWS_SQL),
    ("threshold_sweep", training_sql.THRESHOLD_SWEEP_SQL),
    ("split_leak_check", training_sql.SPLIT_LEAK_CHECK_SQL),
    ("label_index", training_sql.LABEL_INDEX_SQL),
    ("class_balance", training_sql.CLASS_BALANCE_SQL),
    ("class_weights", training_sql.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(training, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same_rows(getattr(training, name)(spark, odd), sql, odd)


def _classes(spark, sizes):
    rows = []
    for k, n in enumerate(sizes):
        for i in range(n):
            rows.append((1000 * k + i, k, None, f"text {k} {i}", "python"))
    return spark.createDataFrame(rows, "id bigint, answer_id bigint, date timestamp_ntz, text string, tag string")


def test_split_counts_per_class(spark):
    sizes = [1, 2, 4, 5, 26, 27]
    df = split.stratified_split(_classes(spark, sizes))
    got = dict(df.where(F.col("split") == "train").groupBy("answer_id").count().collect())
    assert got == {k: (1 if n == 1 else math.ceil(0.75 * (n - 1))) for k, n in enumerate(sizes)}
    assert [1, 1, 3, 3, 19, 20] == [got[k] for k in range(len(sizes))]
    ranks = df.groupBy("answer_id").agg(F.count("rank").alias("n"), F.count_distinct("rank").alias("d"))
    assert all(r.n == r.d for r in ranks.collect())


def test_split_independent_of_partitioning(spark):
    df = _classes(spark, [3, 30, 200])
    a = {(r.id, r.split) for r in split.stratified_split(df).collect()}
    b = {(r.id, r.split) for r in split.stratified_split(df.repartition(7, "id")).collect()}
    c = {(r.id, r.split) for r in split.stratified_split(df.coalesce(1)).collect()}
    assert a == b == c
    assert {(r.id, r.split) for r in split.stratified_split(df, seed=7).collect()} != a


def test_hot_class_matches_single_window(spark):
    """A class spread over many sub-ranges gets the same ranks as one global window."""
    from pyspark.sql import Window

    df = _classes(spark, [5000, 3])
    got = {(r.id, r.rank) for r in split.stratified_rank(df).collect()}
    w = Window.partitionBy("tag", "answer_id").orderBy(split.order_key())
    want = {(r.id, r.rank) for r in df.select("id", F.percent_rank().over(w).alias("rank")).collect()}
    assert got == want


def test_support_counts_originals(spark):
    dups = _classes(spark, [26, 27])
    originals = spark.createDataFrame(
        [(900000 + k, k, None, f"original {k}", "python") for k in range(2)],
        "id bigint, answer_id bigint, date timestamp_ntz, text string, tag string",
    )
    train = split.training_union(split.stratified_split(dups), originals)
    kept = {r.answer_id: r.n_samples for r in split.class_support(train, 20).collect()}
    assert kept == {1: 21}


def test_union_by_name_keeps_identical_rows_once(spark):
    a = spark.createDataFrame([(1, 5, None, "x", "java", "train")],
                              "id bigint, answer_id bigint, date timestamp_ntz, text string, tag string, split string")
    b = spark.createDataFrame([("java", "x", None, 5, 1), ("java", "y", None, 6, 2)],
                              "tag string, text string, date timestamp_ntz, answer_id bigint, id bigint")
    rows = sorted((r.id, r.answer_id, r.text) for r in split.training_union(a, b).collect())
    assert rows == [(1, 5, "x"), (2, 6, "y")]


def test_results_do_not_depend_on_runtime_settings(spark, odd):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for name, sql in CASES[:3]:
            assert_same_rows(getattr(training, name)(spark, odd), sql, odd)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
