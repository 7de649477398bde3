"""One-vs-rest logistic models and scoring with a coefficient table.

A fitted model set is an ordinary DataFrame,
``(tag, label, answer_id, intercept, coef array<double>)``, one row per answer
class.  It can be saved, reloaded and applied to new questions.

All models of all tags are fitted in one Spark job: a few classes of a tag share
a task, which holds their rows and a sample of the tag's other rows and fits one
class after the other.  ``FitSettings.rows_per_fit`` bounds both, so neither the
number of jobs nor the size of a task grows with the classes or the rows.

Scoring multiplies the non-zero weights only and deals the test rows over all
tasks: classes are packed into chunks of at most ``chunk_size`` coefficient
vectors per tag, and the chunk table is broadcast when its measured size allows.  Above that size the chunk table is replicated
over a fixed number of salts instead, so the join on ``tag`` (a third of all
rows may share one tag) is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qamatch.operators.features import dot, explode_nonzero, nonzero
from qamatch.session import scratch_path

MODEL_SCHEMA = "tag string, label int, answer_id bigint, intercept double, coef array<double>"

DEFAULT_CHUNK_SIZE = 256
# Intercept of a tag's only class: with no other answer to tell it from, it is
# predicted with a probability of 0.993 whatever the text says.
ONLY_CLASS_INTERCEPT = 5.0
# Largest coefficient table that is broadcast for scoring.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Classes of one tag that are fitted in the same task and share its sample of other rows.
TASK_CLASSES = 4
# Non-zero weights that a fit works on at a time: bounds its temporary arrays.
FIT_BLOCK = 1 << 20


@dataclass(frozen=True)
class FitSettings:
    """Options of each binary model: no regularisation, intercept, unit-variance scaling, 100 iterations.

    A fit reads about ``rows_per_fit`` rows of its class and as many of its tag
    at most.  Of larger ones it reads a random sample whose rows weigh more, so
    that both sides keep their total weight.
    """

    reg_param: float = 0.0
    max_iter: int = 100
    standardization: bool = True
    class_weight: str | None = "balanced"
    rows_per_fit: int = 50_000


def sigmoid(margin):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _minimise(loss: Callable, start: np.ndarray, most: int, tolerance: float = 1e-9) -> np.ndarray:
    """Minimum of a convex function by L-BFGS; ``loss`` returns its value and gradient."""
    at, steps = start, []
    value, slope = first, _ = loss(at)
    for _ in range(most):
        move, scales = -slope, []
        for step, change in reversed(steps):
            scales.append(step @ move / (step @ change))
            move = move - scales[-1] * change
        if steps:
            move = move * (steps[-1][0] @ steps[-1][1]) / (steps[-1][1] @ steps[-1][1])
        for step, change in steps:
            move = move + (scales.pop() - change @ move / (step @ change)) * step
        size = 1.0
        new_value, new_slope = loss(at + move)
        while new_value > value + 1e-4 * size * (slope @ move) and size > 1e-9:
            size /= 2
            new_value, new_slope = loss(at + size * move)
        if new_value >= value:
            break
        step, change = size * move, new_slope - slope
        if step @ change > 0:
            steps = [*steps[-9:], (step, change)]
        gain, at, value, slope = value - new_value, at + step, new_value, new_slope
        if gain <= tolerance * first:
            break
    return at


def _fit_binary(
    row: np.ndarray, bucket: np.ndarray, value: np.ndarray, width: int, target: np.ndarray, weight: np.ndarray, settings: FitSettings
) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of one weighted logistic model over sparse rows."""
    blocks = [slice(at, at + FIT_BLOCK) for at in range(0, len(row), FIT_BLOCK)]

    def sums(index: np.ndarray, terms: Callable, size: int) -> np.ndarray:
        return sum((np.bincount(index[b], terms(b), size) for b in blocks), np.zeros(size))

    weight = weight / weight.sum()
    mean = sums(bucket, lambda b: weight[row[b]] * value[b], width)
    spread = np.sqrt(np.maximum(sums(bucket, lambda b: weight[row[b]] * value[b] ** 2, width) - mean**2, 0))
    varies = spread > 1e-9
    scale = np.where(varies, 1 / np.where(varies, spread, 1), 0)
    scaled = np.empty(len(value))
    for b in blocks:
        np.multiply(value[b], scale[bucket[b]], out=scaled[b])
    penalty = settings.reg_param * (np.ones(width) if settings.standardization else scale**2)
    sign = np.where(target, -1.0, 1.0)

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        coef = at[1:]
        margin = sign * (at[0] + sums(row, lambda b: scaled[b] * coef[bucket[b]], len(target)))
        pull = weight * sign * np.exp(-np.logaddexp(0, -margin))
        slope = sums(bucket, lambda b: scaled[b] * pull[row[b]], width) + penalty * coef
        return weight @ np.logaddexp(0, margin) + penalty @ coef**2 / 2, np.r_[pull.sum(), slope]

    found = _minimise(loss, np.zeros(width + 1), settings.max_iter)
    return float(found[0]), found[1:] * scale


def fit_one_vs_rest(
    features: DataFrame,
    weights: DataFrame,
    settings: FitSettings = FitSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Fit one weighted binary logistic model per ``(tag, label)`` of ``weights``.

    ``features`` holds the training rows ``(tag, label, features array<double>)``;
    further columns such as an id only tell equal rows apart when rows are sampled.
    ``weights`` has one row per class with ``pos_weight`` and ``neg_weight``
    (``class_weights``).  With ``class_weight=None`` every row weighs 1.  The
    only class of a tag has no negative rows to fit: its model has zero
    coefficients and a fixed intercept.
    Returns the coefficient table; with ``model_dir`` it is also saved there.
    """
    spark = features.sparkSession
    if settings.class_weight not in ("balanced", None):
        raise ValueError("class_weight must be 'balanced' or None")
    balanced = settings.class_weight == "balanced"
    by_tag = Window.partitionBy("tag")
    share = lambda rows: F.least(F.lit(1.0), settings.rows_per_fit / rows)
    classes = (
        features.groupBy("tag", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(weights.select("tag", "label", "answer_id", "pos_weight", "neg_weight"), ["tag", "label"])
        .select(
            "tag", "label", "answer_id", "pos_weight", "neg_weight",
            share(F.col("n")).alias("own_share"),
            share(F.sum("n").over(by_tag)).alias("tag_share"),
            F.floor(F.max("label").over(by_tag) / TASK_CLASSES).cast("int").alias("last_task"),
        )
    )
    # A row below the tag's share goes to every task of its tag, one below its class's share to that class's task.
    chance = F.shiftrightunsigned(F.xxhash64(*features.columns), 11) / F.lit(2.0**53)
    own_task = F.floor(F.col("label") / TASK_CLASSES).cast("int")
    own = ["tag", "label", "answer_id", "pos_weight", "neg_weight", "own_share", "tag_share", "general"]
    tasks_of_row = F.when(F.col("general"), F.sequence(F.lit(0), "last_task")).otherwise(F.array(own_task))
    dealt = (
        features.withColumn("chance", chance)
        .join(classes, ["tag", "label"])
        .where("chance < own_share")
        .withColumn("general", F.col("chance") < F.col("tag_share"))
        .select(*own, F.size("features").alias("width"), nonzero("features").alias("sparse"), tasks_of_row.alias("tasks"))
        .select(*own, "width", F.col("sparse.bucket").alias("buckets"), F.col("sparse.value").alias("values"), "tasks")
        # Last, so that a row is made sparse once and not for every task.
        .select(*own, "width", "buckets", "values", F.explode("tasks").alias("task"))
    )

    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        # Flat arrays: an object per row would take more memory than its weights.
        tag, task = (part.as_py() for part in key)
        label, general, width = rows["label"].to_numpy(), rows["general"].to_numpy(), rows["width"][0].as_py()
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["buckets"]).to_numpy())
        bucket, value = pc.list_flatten(rows["buckets"]).to_numpy().astype(np.intp), pc.list_flatten(rows["values"]).to_numpy()
        described = rows.select(["answer_id", "pos_weight", "neg_weight", "own_share", "tag_share"])
        models = []
        for k in np.unique(label[label // TASK_CLASSES == task]):
            target = label == k
            one = described.slice(int(np.argmax(target)), 1).to_pylist()[0]
            if one["pos_weight"] == 0:
                models.append((tag, k, one["answer_id"], ONLY_CLASS_INTERCEPT, np.zeros(width)))
                continue
            sides = (one["pos_weight"], one["neg_weight"]) if balanced else (1.0, 1.0)
            weight = np.where(target, sides[0] / one["own_share"], general * sides[1] / one["tag_share"])
            intercept, coef = _fit_binary(row, bucket, value, width, target, weight, settings)
            models.append((tag, k, one["answer_id"], intercept, coef))
        columns = {"tag": pa.string(), "label": pa.int32(), "answer_id": pa.int64(), "intercept": pa.float64(), "coef": pa.list_(pa.float64())}
        return pa.table({name: pa.array([m[i] for m in models], kind) for i, (name, kind) in enumerate(columns.items())})

    # A fixed number of partitions: these small inputs take long to fit and must not be merged into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    models = dealt.repartition(tasks, "tag", "task").groupBy("tag", "task").applyInArrow(fit, MODEL_SCHEMA)
    path = model_dir or scratch_path(spark, "models")
    models.write.parquet(path)
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def mean_coefficients(train_features: DataFrame, labels: DataFrame, num_terms: int) -> DataFrame:
    """A stand-in model: intercept 0 and, per class, the mean training feature vector.

    Computed with one aggregation over the long form of the features, so it
    works for any number of classes; missing weights count as 0.
    """
    sums = (
        explode_nonzero(train_features, "features", "w", ["tag", "answer_id"])
        .groupBy("tag", "answer_id", "bucket")
        .agg(F.sum("w").alias("s"))
        .groupBy("tag", "answer_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("bucket", "s"))).alias("m"))
    )
    return labels.join(sums, ["tag", "answer_id"], "left").select(
        "tag",
        "label",
        "answer_id",
        F.lit(0.0).alias("intercept"),
        F.transform(
            F.sequence(F.lit(0), F.lit(num_terms - 1)),
            lambda b: F.coalesce(F.col("m")[b], F.lit(0.0)) / F.col("n_samples"),
        ).alias("coef"),
    )


def _chunk_table(models: DataFrame, chunk_size: int) -> DataFrame:
    return (
        models.withColumn("chunk", (F.col("label") / chunk_size).cast("int"))
        .groupBy("tag", "chunk")
        .agg(F.array_sort(F.collect_list(F.struct("label", "intercept", "coef"))).alias("classes"))
    )


def _join_models(
    rows: DataFrame,
    chunks: DataFrame,
    models: DataFrame,
    broadcast_bytes: int,
) -> DataFrame:
    """Join every row with every class chunk of its tag, spreading hot tags."""
    stats = models.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("coef")).alias("width")
    ).first()
    size = int(stats["n"] or 0) * (8 * int(stats["width"] or 0) + 64)
    if size <= broadcast_bytes:
        return rows.join(F.broadcast(chunks), "tag")
    salts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64("id", "answer_id"), F.lit(salts)).cast("int")
    )
    salted_chunks = chunks.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_rows.join(salted_chunks, ["tag", "_salt"]).drop("_salt")


def score(
    rows: DataFrame,
    models: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Margins and probabilities of every row against every class of its tag.

    ``rows``: ``(tag, id, answer_id, features array<double>)``.  Returns
    ``(tag, id, answer_id, chunk, scores array<struct<label, margin, probability>>)``
    with one row per row and class chunk; ``scores`` is in label order.
    """
    chunks = _chunk_table(models, chunk_size)
    # The rows are small but meet every class, so they are spread over a fixed number of tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sparse = rows.select("tag", "id", "answer_id", nonzero("features").alias("weights")).repartition(tasks, "id", "answer_id")
    joined = _join_models(sparse, chunks, models, broadcast_bytes)
    return joined.select(
        "tag",
        "id",
        "answer_id",
        "chunk",
        F.transform(
            "classes",
            lambda c: F.struct(
                c["label"].alias("label"),
                (c["intercept"] + dot(F.col("weights"), c["coef"])).alias("margin"),
            ),
        ).alias("_m"),
    ).select(
        "tag",
        "id",
        "answer_id",
        "chunk",
        F.transform(
            "_m",
            lambda s: F.struct(
                s["label"].alias("label"),
                s["margin"].alias("margin"),
                sigmoid(s["margin"]).alias("probability"),
            ),
        ).alias("scores"),
    )


def scores_long(scored: DataFrame) -> DataFrame:
    """One ``(tag, id, answer_id, label, margin, probability)`` row per candidate class."""
    return scored.select("tag", "id", "answer_id", F.explode("scores").alias("s")).select(
        "tag",
        "id",
        "answer_id",
        F.col("s.label").alias("label"),
        F.col("s.margin").alias("margin"),
        F.col("s.probability").alias("probability"),
    )


def probability_vectors(scored: DataFrame, single_chunk: bool = False) -> DataFrame:
    """Each row's probabilities for all classes of its tag, in label order.

    With ``single_chunk`` (every tag has at most ``chunk_size`` classes) the
    array is read straight from the one chunk row; otherwise the chunks of a
    row are gathered in chunk order (a group of a few rows per scored row).
    """
    if single_chunk:
        return scored.select(
            "tag", "id", "answer_id",
            F.transform("scores", lambda s: s["probability"]).alias("probs"),
        )
    return scored.groupBy("tag", "id", "answer_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("chunk", "scores"))),
                lambda c: F.transform(c["scores"], lambda s: s["probability"]),
            )
        ).alias("probs")
    )


def score_vectors(scored: DataFrame, labels: DataFrame, single_chunk: bool = False) -> DataFrame:
    """Probability vectors of labelled rows, with the label of their true answer."""
    return probability_vectors(scored, single_chunk).join(
        labels.select("tag", "answer_id", "label"), ["tag", "answer_id"]
    ).select("tag", "id", "answer_id", "label", "probs")


def max_classes_per_tag(models: DataFrame) -> int:
    """Largest number of classes of one tag in a coefficient table."""
    top = models.agg(F.max("label").alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def apply_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Long-form scores of ``rows`` under a saved or freshly fitted coefficient table."""
    return scores_long(score(rows, models))
