"""Hashed TF-IDF features, class labels and one-vs-rest class weights.

Terms are hashed into ``num_terms`` buckets with Spark ML's ``HashingTF``
(MurmurHash3 x86 32-bit, seed 42, over UTF-8 bytes, non-negative modulo).
Term frequencies are stored as the sparse vectors ``HashingTF`` produces and
expanded to a dense ``array<double>`` of ``num_terms`` entries only inside the
tasks that use them, so IDF scaling and scoring stay plain array expressions
while stored tables hold just the non-zero counts.

Inverse document frequencies are fitted per tag on training rows only:
``idf = ln((n_rows + 1) / (df + 1))``, the same law as Spark ML's ``IDF``.  One
aggregation computes them for every tag at once.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamatch.functions.text import terms

DEFAULT_NUM_TERMS = 300


def with_terms(df: DataFrame, text_col: str = "text", mode: str = "full") -> DataFrame:
    """Add ``terms``: the cleaned, tokenized, stop-word-free tokens of ``text_col``."""
    return df.withColumn("terms", terms(text_col, mode))


def with_tf_vector(
    df: DataFrame, num_terms: int = DEFAULT_NUM_TERMS, terms_col: str = "terms"
) -> DataFrame:
    """Add ``tf_vec``: raw hashed term counts as a sparse ML vector (compact to store)."""
    return HashingTF(numFeatures=num_terms, inputCol=terms_col, outputCol="tf_vec").transform(df)


def expand_tf(df: DataFrame) -> DataFrame:
    """Replace the sparse ``tf_vec`` by ``tf``, the same counts as ``array<double>``."""
    return df.withColumn("tf", vector_to_array("tf_vec")).drop("tf_vec")


def with_tf(df: DataFrame, num_terms: int = DEFAULT_NUM_TERMS, terms_col: str = "terms") -> DataFrame:
    """Add ``tf``: raw hashed term counts as ``array<double>`` of ``num_terms``."""
    return expand_tf(with_tf_vector(df, num_terms, terms_col))


def explode_nonzero(df: DataFrame, array_col: str, value_name: str, keys: list[str]) -> DataFrame:
    """Long form of a dense array: one ``(keys..., bucket, value)`` row per non-zero entry."""
    return (
        df.select(*keys, F.posexplode(array_col).alias("bucket", value_name))
        .where(F.col(value_name) != 0)
        .withColumn("bucket", F.col("bucket").cast("int"))
    )


def idf_weights(train_tf: DataFrame, num_terms: int = DEFAULT_NUM_TERMS) -> DataFrame:
    """Per-tag ``(tag, bucket, n_rows, df, idf)`` for every bucket 0..num_terms-1."""
    n_rows = train_tf.groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"))
    doc_freq = (
        explode_nonzero(train_tf, "tf", "v", ["tag"])
        .groupBy("tag", "bucket")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    grid = n_rows.select(
        "tag", "n_rows", F.explode(F.sequence(F.lit(0), F.lit(num_terms - 1))).alias("bucket")
    )
    return (
        grid.join(doc_freq, ["tag", "bucket"], "left")
        .select(
            "tag",
            F.col("bucket").cast("int").alias("bucket"),
            "n_rows",
            F.coalesce("df", F.lit(0)).cast("long").alias("df"),
        )
        .withColumn("idf", F.log((F.col("n_rows") + 1) / (F.col("df") + 1)))
    )


def idf_vectors(idf_long: DataFrame) -> DataFrame:
    """``(tag, idf)`` with ``idf`` an array indexed by bucket."""
    return idf_long.groupBy("tag").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("bucket", "idf"))), lambda s: s["idf"]
        ).alias("idf")
    )


def nonzero(array_col: str) -> Column:
    """The ``(bucket, value)`` entries of a dense array whose value is not 0."""
    entries = F.transform(array_col, lambda x, i: F.struct(i.alias("bucket"), x.alias("value")))
    return F.filter(entries, lambda e: e["value"] != 0)


def dot(entries: Column, b: Column) -> Column:
    """Dot product of the :func:`nonzero` entries of an array and a dense array."""
    return F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["value"] * F.get(b, e["bucket"]))


def with_tfidf(rows_tf: DataFrame, idf_vec: DataFrame) -> DataFrame:
    """Add ``features`` = tf * idf of the row's tag (no normalisation).

    The IDF table has one row per tag, so it is broadcast: its size is bounded
    by the number of tags times the number of buckets, not by the data.
    """
    return rows_tf.join(F.broadcast(idf_vec), "tag").withColumn(
        "features", F.zip_with("tf", "idf", lambda x, y: x * y)
    ).drop("idf")


def label_index(classes: DataFrame) -> DataFrame:
    """Number the kept classes of each tag 0..k-1, most training rows first.

    Ties are broken by the answer id compared as decimal text, ascending, the
    order Spark ML's ``StringIndexer`` uses, so '10' comes before '9'.
    """
    w = Window.partitionBy("tag").orderBy(
        F.col("n_samples").desc(), F.col("answer_id").cast("string").asc()
    )
    return classes.select(
        "tag", "answer_id", "n_samples", (F.row_number().over(w) - 1).cast("int").alias("label")
    )


def class_balance(labels: DataFrame) -> DataFrame:
    """Training rows, positives, negatives and positive share of every one-vs-rest problem.

    The pruned training rows of a tag are exactly the rows of its kept classes,
    so all counts come from the per-class ``n_samples`` in one window pass.
    """
    n_rows = F.sum("n_samples").over(Window.partitionBy("tag"))
    return labels.select(
        "tag",
        "label",
        "answer_id",
        n_rows.alias("n_rows"),
        F.col("n_samples").alias("n_pos"),
    ).select(
        "tag",
        "label",
        "answer_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_pos").cast("long").alias("n_pos"),
        (F.col("n_rows") - F.col("n_pos")).cast("long").alias("n_neg"),
        (F.col("n_pos") / F.col("n_rows")).alias("pos_ratio"),
    )


def class_weights(balance: DataFrame) -> DataFrame:
    """Balancing weights: positives weigh the negative share, negatives the positive share."""
    return balance.select(
        "tag",
        "label",
        "answer_id",
        (F.col("n_neg") / F.col("n_rows")).alias("pos_weight"),
        (F.col("n_pos") / F.col("n_rows")).alias("neg_weight"),
    )
