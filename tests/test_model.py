"""Features, one-vs-rest models, scoring and ranks."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from qamatch.operators import features, model, ranking
from qamatch.plans import training


@pytest.fixture(scope="module")
def data(spark, sf001):
    return training.prepare(spark, sf001)


def test_idf_law(data):
    rows = data.idf.collect()
    assert len(rows) == 300 * len({r.tag for r in rows})
    for r in rows:
        assert r.idf == pytest.approx(math.log((r.n_rows + 1) / (r.df + 1)), abs=1e-12)


def test_idf_small_case(spark):
    tf = spark.createDataFrame(
        [("t", [1.0, 1.0, 0.0, 1.0]), ("t", [0.0, 0.0, 0.0, 2.0]), ("t", [0.0, 0.0, 0.0, 1.0])],
        "tag string, tf array<double>",
    )
    got = {r.bucket: r.idf for r in features.idf_weights(tf, 4).collect()}
    assert got[2] == pytest.approx(math.log(4))
    assert got[0] == pytest.approx(math.log(2))
    assert got[3] == pytest.approx(0.0)


def test_tfidf_is_tf_times_training_idf(data):
    idf = {(r.tag, r.bucket): r.idf for r in data.idf.collect()}
    for r in data.test_features.select("tag", "tf", "features").collect():
        for b, (tf, w) in enumerate(zip(r.tf, r.features)):
            assert w == pytest.approx(tf * idf[(r.tag, b)], abs=1e-12)


def test_label_ties_by_decimal_text(spark):
    classes = spark.createDataFrame(
        [("t", 9, 1), ("t", 10, 1), ("t", 7, 2)], "tag string, answer_id bigint, n_samples bigint"
    )
    got = {r.answer_id: r.label for r in features.label_index(classes).collect()}
    assert got == {7: 0, 10: 1, 9: 2}


def test_weights_balance(spark):
    labels = spark.createDataFrame([("t", 1, 0, 2), ("t", 2, 1, 8)],
                                   "tag string, answer_id bigint, label int, n_samples bigint")
    w = {r.label: r for r in features.class_weights(features.class_balance(labels)).collect()}
    assert (w[0].pos_weight, w[0].neg_weight) == pytest.approx((0.8, 0.2))
    for b in features.class_balance(labels).collect():
        r = w[b.label]
        assert r.pos_weight * b.n_pos == pytest.approx(r.neg_weight * b.n_neg)


def test_rank_examples(spark):
    df = spark.createDataFrame(
        [([5.0, 2.0, 8.0, 3.0], i) for i in range(4)] + [([5.0, 2.0, 8.0, 3.0, 5.0], i) for i in range(5)],
        "probs array<double>, label int",
    )
    got = [r.r for r in df.select(ranking.rank_in_array(F.col("probs"), F.col("label")).alias("r")).collect()]
    assert got == [2, 4, 1, 3] + [2, 5, 1, 4, 3]


def test_average_rank(spark):
    ranks = spark.createDataFrame([("java", 1), ("java", 2), ("java", 6)], "tag string, rank int")
    got = {r.tag: (r.n_test, r.average_rank) for r in ranking.average_rank(ranks).collect()}
    assert got == {"java": (3, 3.0), "python": (0, None), "javascript": (0, None)}


def test_scores_match_numpy(spark, data):
    models = model.mean_coefficients(data.train_features, data.labels, 300)
    coef = {(r.tag, r.label): (r.intercept, np.array(r.coef)) for r in models.collect()}
    scored = model.scores_long(model.score(data.test_features, models)).collect()
    feats = {(r.tag, r.id, r.answer_id): np.array(r.features) for r in data.test_features.collect()}
    n_classes = {}
    for (tag, _label) in coef:
        n_classes[tag] = n_classes.get(tag, 0) + 1
    assert len(scored) == sum(n_classes[t] for (t, _, _) in feats)
    for r in scored:
        b, c = coef[(r.tag, r.label)]
        m = b + float(feats[(r.tag, r.id, r.answer_id)] @ c)
        assert r.margin == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r.probability == pytest.approx(1 / (1 + math.exp(-m)), rel=1e-12)


def test_chunked_scoring_equals_single_chunk(spark, data):
    models = model.mean_coefficients(data.train_features, data.labels, 300)
    one = model.score_vectors(model.score(data.test_features, models), data.labels, single_chunk=True)
    many = model.score_vectors(
        model.score(data.test_features, models, chunk_size=1, broadcast_bytes=0), data.labels
    )
    a = {(r.tag, r.id): tuple(r.probs) for r in one.collect()}
    b = {(r.tag, r.id): tuple(r.probs) for r in many.collect()}
    assert a == b


def test_fitted_models_separate_their_classes(spark, sf001):
    d = training.materialise_corpus(spark, sf001, training.TrainingConfig())
    models = training.fit_models(d, model.FitSettings(max_iter=30)).collect()
    assert {(m.tag, m.label) for m in models} == {(r.tag, r.label) for r in d.labels.collect()}
    rows = d.train_features.select("tag", "label", "features").collect()
    for m in models:
        coef = np.array(m.coef)
        p = {True: [], False: []}
        for r in rows:
            if r.tag == m.tag:
                z = m.intercept + float(np.array(r.features) @ coef)
                p[r.label == m.label].append(1 / (1 + math.exp(-max(min(z, 500), -500))))
        assert np.mean(p[True]) > np.mean(p[False])


def test_single_tag_needs_two_classes(spark, sf001):
    with pytest.raises(ValueError, match="at least two"):
        training.evaluate(spark, sf001, ("java",), require_two_classes=True)


def _newton_logistic(x, y, w, reg, iters=50):
    """Weighted L2 logistic regression by Newton's method (intercept not penalised)."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    total = w.sum()
    penalty = np.diag([reg] * d + [0.0])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) / total + penalty @ beta
        hess = (xb * (w * p * (1 - p))[:, None]).T @ xb / total + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta[:d], beta[d]


def test_fits_match_numpy_newton(spark):
    rng = np.random.default_rng(7)
    n, d = 60, 5
    # Made-up features for three overlapping classes of one tag.
    labels = np.repeat([0, 1, 2], [30, 20, 10])
    x = rng.normal(size=(n, d)) + labels[:, None] * np.array([0.8, -0.5, 0.0, 0.3, 0.1])
    feats = spark.createDataFrame(
        [("t", int(l), [float(v) for v in row]) for l, row in zip(labels, x)],
        "tag string, label int, features array<double>",
    )
    sizes = {0: 30, 1: 20, 2: 10}
    weights = spark.createDataFrame(
        [("t", k, 1000 + k, (n - p) / n, p / n) for k, p in sizes.items()],
        "tag string, label int, answer_id bigint, pos_weight double, neg_weight double",
    )
    settings = model.FitSettings(reg_param=0.05, standardization=False, max_iter=100)
    fitted = {r.label: r for r in model.fit_one_vs_rest(feats, weights, settings).collect()}
    for k, p in sizes.items():
        y = (labels == k).astype(float)
        w = np.where(y == 1, (n - p) / n, p / n)
        coef, intercept = _newton_logistic(x, y, w, 0.05)
        assert np.allclose(fitted[k].coef, coef, atol=2e-4)
        assert fitted[k].intercept == pytest.approx(intercept, abs=2e-4)
        assert fitted[k].answer_id == 1000 + k


def test_ranks_are_a_permutation(spark):
    rng = np.random.default_rng(3)
    rows = []
    for case in range(150):
        k = int(rng.integers(1, 9))
        # Few distinct values, so many ties.
        probs = [float(v) for v in rng.choice([0.0, 0.25, 0.5, 1.0], size=k)]
        rows += [(case, probs, label) for label in range(k)]
    df = spark.createDataFrame(rows, "case int, probs array<double>, label int")
    ranked = df.select("case", "probs", ranking.rank_in_array(F.col("probs"), F.col("label")).alias("r"))
    by_case = {}
    for r in ranked.collect():
        by_case.setdefault(r.case, (r.probs, []))[1].append(r.r)
    for probs, ranks in by_case.values():
        assert sorted(ranks) == list(range(1, len(probs) + 1))
        order = sorted(range(len(probs)), key=lambda i: (-probs[i], i))
        assert [ranks[i] for i in order] == list(range(1, len(probs) + 1))


def test_bounded_fits_stay_close_to_full_ones(spark):
    rng = np.random.default_rng(11)
    labels = np.repeat([0, 1, 2, 3, 4, 5], [6000, 900, 500, 300, 200, 100])
    # Made-up features: each class leans towards one of them.
    x = rng.normal(size=(len(labels), 6)) + 1.2 * np.eye(6)[labels]
    feats = spark.createDataFrame(
        [(i, "t", int(l), [float(v) for v in row]) for i, (l, row) in enumerate(zip(labels, x))],
        "id bigint, tag string, label int, features array<double>",
    )
    n = len(labels)
    weights = spark.createDataFrame(
        [("t", k, 1000 + k, 1 - float(np.mean(labels == k)), float(np.mean(labels == k))) for k in range(6)],
        "tag string, label int, answer_id bigint, pos_weight double, neg_weight double",
    )
    full, bounded = (
        {r.label: np.r_[r.intercept, r.coef] for r in model.fit_one_vs_rest(feats, weights, model.FitSettings(rows_per_fit=b)).collect()}
        for b in (n, 2000)
    )
    assert set(full) == set(bounded) == set(range(6))
    for k in full:
        own = k + 1
        assert full[k][own] > 0.8
        assert abs(full[k] - bounded[k]).max() < 0.5
        assert np.argmax(bounded[k][1:]) == k


def test_no_training_rows_give_no_models(spark):
    feats = spark.createDataFrame([], "tag string, label int, features array<double>")
    weights = spark.createDataFrame([], "tag string, label int, answer_id bigint, pos_weight double, neg_weight double")
    assert model.fit_one_vs_rest(feats, weights).collect() == []


def test_a_fit_needs_little_more_memory_than_its_weights():
    rng = np.random.default_rng(5)
    rows, filled, width = 80_000, 50, 300
    row, bucket = np.repeat(np.arange(rows), filled), rng.integers(0, width, rows * filled)
    value, target = rng.random(rows * filled), rng.random(rows) < 0.2
    tracemalloc.start()
    model._fit_binary(row, bucket, value, width, target, np.ones(rows), model.FitSettings(max_iter=2))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1.8 * value.nbytes


def test_blocks_do_not_change_a_fit(monkeypatch):
    rng = np.random.default_rng(6)
    row, bucket, value = np.repeat(np.arange(200), 4), rng.integers(0, 9, 800), rng.random(800)
    fit = lambda: model._fit_binary(row, bucket, value, 9, np.arange(200) % 3 == 0, np.ones(200), model.FitSettings(reg_param=0.1))
    whole = fit()
    monkeypatch.setattr(model, "FIT_BLOCK", 7)
    cut = fit()
    assert whole[0] == pytest.approx(cut[0], abs=1e-6)
    assert np.allclose(whole[1], cut[1], atol=1e-6)


def test_scoring_spreads_rows_over_tasks(spark):
    rows = spark.createDataFrame(
        [("t", i, 1, [0.0, float(i), 0.5, 0.0]) for i in range(40)], "tag string, id bigint, answer_id bigint, features array<double>"
    ).coalesce(1)
    coefs = {0: [9.0, 0.1, -2.0, 3.0], 1: [0.0, -0.2, 0.4, 7.0]}
    models = spark.createDataFrame([("t", k, k, 0.25, c) for k, c in coefs.items()], model.MODEL_SCHEMA)
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    scored = model.score(rows, models)
    try:
        assert scored.select(F.spark_partition_id().alias("task")).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    for r in model.scores_long(scored).collect():
        assert r.margin == pytest.approx(0.25 + r.id * coefs[r.label][1] + 0.5 * coefs[r.label][2])
