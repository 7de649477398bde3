"""Data-quality checks over the staged tables, run before the corpus is built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch import ALLOWED_TAGS
from qamatch.functions.dates import parse_creation_date
from qamatch.operators.corpus import DUPLICATE_LINK, allowed_tags, duplicate_link_pairs, question_ids
from qamatch.operators.skew import DEFAULT_MIN_ROWS, join_hot_keys
from qamatch.session import join_path

# (table, rule) pairs reported by ``staged_table_checks``, in report order.
CHECK_RULES = (
    ("questions", "repeated_row"),
    ("questions", "bad_date"),
    ("answers", "repeated_row"),
    ("answers", "bad_date"),
    ("answers", "orphan"),
    ("answers", "null_score"),
    ("tags", "repeated_row"),
    ("tags", "orphan"),
    ("tags", "not_lower_trimmed"),
    ("postlinks", "repeated_row"),
    ("postlinks", "source_missing"),
    ("postlinks", "target_missing"),
    ("postlinks", "null_type"),
)

LINK_STATUSES = ("source_missing", "target_missing", "target_unanswered", "target_not_tagged", "ok")


def parse_creation_dates(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``(table_name, id, raw, date)`` for every distinct post of both tables."""
    rows = questions.select(
        F.lit("questions").alias("table_name"), "id", F.col("creation_date").alias("raw")
    ).unionByName(
        answers.select(F.lit("answers").alias("table_name"), "id", F.col("creation_date").alias("raw"))
    )
    return rows.distinct().select(
        "table_name", "id", "raw", parse_creation_date("raw").alias("date")
    )


def _flag_missing(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[key]`` is not among ``ids`` (null keys count as missing)."""
    known = ids.select(F.col("id").alias(f"_{flag}_id"), F.lit(True).alias(f"_{flag}_hit"))
    return (
        df.join(known, df[key] == known[f"_{flag}_id"], "left")
        .withColumn(flag, F.col(f"_{flag}_hit").isNull())
        .drop(f"_{flag}_id", f"_{flag}_hit")
    )


def _repeated(df: DataFrame) -> DataFrame:
    """Groups of identical rows seen more than once, with the number of extra copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .withColumn("n_extra", F.col("_copies") - 1)
        .drop("_copies")
    )


def flagged_rows(
    questions: DataFrame, answers: DataFrame, tags: DataFrame, postlinks: DataFrame
) -> dict[str, DataFrame]:
    """Each staged table with one boolean column per row-level rule."""
    qids = question_ids(questions)
    q = questions.withColumn("bad_date", parse_creation_date("creation_date").isNull())
    a = _flag_missing(answers, "parent_id", qids, "orphan").withColumns(
        {
            "bad_date": parse_creation_date("creation_date").isNull(),
            "null_score": F.col("score").isNull(),
        }
    )
    t = _flag_missing(tags, "id", qids, "orphan").withColumn(
        "not_lower_trimmed",
        ~F.col("tag").eqNullSafe(F.lower(F.regexp_replace("tag", r"^\s+|\s+\z", ""))),
    )
    p = _flag_missing(postlinks, "post_id", qids, "source_missing")
    p = _flag_missing(p, "related_post_id", qids, "target_missing").withColumn(
        "null_type", F.col("link_type_id").isNull()
    )
    return {"questions": q, "answers": a, "tags": t, "postlinks": p}


def _broken_rules(df: DataFrame, rules: list[str]) -> DataFrame:
    """One row per (row, rule it breaks), with the rule name in ``rule``."""
    names = F.array(*[F.when(F.col(r), F.lit(r)) for r in rules])
    return df.select(
        *[c for c in df.columns if c not in rules],
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule"),
    )


def staged_table_checks(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    postlinks: DataFrame,
    reject_dir: str | None = None,
) -> DataFrame:
    """Count the rows breaking each rule of ``CHECK_RULES``; zero counts included.

    With ``reject_dir`` the offending rows are written aside first, as one
    reject store for all four tables: ``<reject_dir>/rows`` holds each offending
    row as JSON text, partitioned by ``table_name`` and ``rule``, and
    ``<reject_dir>/repeated`` each repeated row once with its ``n_extra``
    copies.  The counts are then read back from what was written, so the checks
    run once, in two jobs whose table branches run side by side.
    """
    spark = questions.sparkSession
    raw = {"questions": questions, "answers": answers, "tags": tags, "postlinks": postlinks}
    flagged = flagged_rows(questions, answers, tags, postlinks)
    broken_parts, repeated_parts = [], []
    for table, df in flagged.items():
        rules = [r for tb, r in CHECK_RULES if tb == table and r != "repeated_row"]
        columns = raw[table].columns
        broken_parts.append(
            _broken_rules(df, rules).select(
                F.lit(table).alias("table_name"),
                "rule",
                F.to_json(F.struct(*columns)).alias("row"),
            )
        )
        repeated_parts.append(
            _repeated(raw[table]).select(
                F.lit(table).alias("table_name"),
                F.to_json(F.struct(*columns)).alias("row"),
                "n_extra",
            )
        )
    broken = _union(broken_parts)
    repeated = _union(repeated_parts)
    if reject_dir is not None:
        rows_path = join_path(reject_dir, "rows")
        broken.write.mode("overwrite").partitionBy("table_name", "rule").parquet(rows_path)
        broken = spark.read.schema(broken.schema).parquet(rows_path)
        repeated_path = join_path(reject_dir, "repeated")
        repeated.write.mode("overwrite").partitionBy("table_name").parquet(repeated_path)
        repeated = spark.read.schema(repeated.schema).parquet(repeated_path)
    counts = broken.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_rows")).unionByName(
        repeated.groupBy("table_name")
        .agg(F.sum("n_extra").alias("n_rows"))
        .select("table_name", F.lit("repeated_row").alias("rule"), "n_rows")
    )
    grid = spark.createDataFrame(list(CHECK_RULES), "table_name string, rule string")
    return F.broadcast(grid).join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def link_integrity_report(
    questions: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    postlinks: DataFrame,
    allowed: Sequence[str] = ALLOWED_TAGS,
    hot_min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Why distinct duplicate links drop out of the corpus, one row per status.

    A per-question profile (known, answered, tagged) is built once and joined to
    the link pairs on each side, so each pair takes its first failing status.
    """
    spark = questions.sparkSession
    known = question_ids(questions).withColumn("known", F.lit(True))
    answered = (
        answers.where(F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("id"))
        .distinct()
        .withColumn("answered", F.lit(True))
    )
    tagged = allowed_tags(tags, allowed).select("id").distinct().withColumn("tagged", F.lit(True))
    profile = known.join(answered, "id", "full").join(tagged, "id", "full")
    pairs = duplicate_link_pairs(postlinks)
    src = known.select(F.col("id").alias("post_id"), F.col("known").alias("src_known"))
    tgt = profile.select(
        F.col("id").alias("related_post_id"),
        F.col("known").alias("tgt_known"),
        "answered",
        "tagged",
    )
    # Links gather on a few originals; their profile rows (one per id) are
    # broadcast and only the other links are shuffled.
    status = (
        join_hot_keys(pairs.join(src, "post_id", "left"), tgt, "related_post_id", how="left",
                      min_rows=hot_min_rows)
        .select(
            F.when(F.col("src_known").isNull(), "source_missing")
            .when(F.col("tgt_known").isNull(), "target_missing")
            .when(F.col("answered").isNull(), "target_unanswered")
            .when(F.col("tagged").isNull(), "target_not_tagged")
            .otherwise("ok")
            .alias("status")
        )
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )
    grid = spark.createDataFrame([(s,) for s in LINK_STATUSES], "status string")
    return F.broadcast(grid).join(status, "status", "left").select(
        "status", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


__all__ = [
    "CHECK_RULES",
    "DUPLICATE_LINK",
    "LINK_STATUSES",
    "flagged_rows",
    "link_integrity_report",
    "parse_creation_dates",
    "staged_table_checks",
]
