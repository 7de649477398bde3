"""Bounded samples of labelled documents, and the calibration of a raw score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.llm.scratch import store


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int, seed: int) -> DataFrame:
    """Texts of at most ``per_class`` documents of each label: ``doc_id, text, label``, stored.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  The choice follows a hash of
    the id.  Only the chosen ids, a bounded number, are broadcast.  Equal texts
    with the same label stand once, under their smallest id.
    """
    order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    ids = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null").distinct()
    chosen = ids.where("label = 1").orderBy(*order).limit(per_class).unionByName(ids.where("label = 0").orderBy(*order).limit(per_class))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    once = texts.join(F.broadcast(chosen), "doc_id").groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    return store(once.select("doc_id", "text", "label"), "labelled")


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton steps."""
    x = np.c_[features, np.ones(len(features))]
    beta = np.zeros(x.shape[1])
    penalty = np.diag(np.r_[np.full(x.shape[1] - 1, ridge), 1e-9])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (p - labels)) / len(x) + penalty @ beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x / len(x) + penalty + 1e-9 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        beta -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta
