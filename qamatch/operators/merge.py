"""Merge later dump increments into the staged tables: the newest version of a key wins.

Every source row carries a version key (a struct compared field by field:
source rank, then file time, path and position).  The merge is one grouped
``max`` over ``struct(version, row)`` per key, which Spark combines map-side,
so a key with many versions never gathers its raw rows in one task and the
result does not depend on how the inputs are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qamatch.functions.dates import as_timestamp

LINK_COLUMNS = ["id", "creation_date", "post_id", "related_post_id", "link_type_id"]
ANSWER_COLUMNS = ["id", "parent_id", "body", "score", "creation_date", "owner_user_id"]
QUESTION_COLUMNS = [
    "id", "title", "body", "score", "creation_date", "closed_date", "owner_user_id",
]


def version(rank: int, time: Column | None = None, path: Column | None = None, pos: Column | None = None) -> Column:
    """Version key: ``rank`` orders sources (staged rows first), then file time, path, position."""
    return F.struct(
        F.lit(rank).alias("rank"),
        (time if time is not None else F.lit(None).cast("timestamp")).alias("time"),
        (path if path is not None else F.lit(None).cast("string")).alias("path"),
        (pos if pos is not None else F.lit(None).cast("long")).alias("pos"),
    )


def latest_by_key(versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keep, for each ``key``, the whole row with the greatest ``_version``.

    The winning version is found on narrow ``(key, _version)`` rows; the whole
    rows are then joined back with a shuffled hash join, so wide text columns
    are never sorted.  Identical copies of a winning row are kept once.
    """
    rows = versions.where(F.col(key).isNotNull())
    winners = rows.groupBy(key).agg(F.max("_version").alias("_winner"))
    # The winner is the maximum, so ">=" keeps exactly the winning rows; as an
    # inequality it stays out of the join keys, the join is keyed by ``key``
    # alone and the removal of repeated copies reuses its partitioning.
    return (
        rows.join(winners.hint("shuffle_hash"), key)
        .where(F.col("_version") >= F.col("_winner"))
        .select(*columns)
        .distinct()
    )


def staged_versions(staged: DataFrame, columns: list[str], date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows as the oldest versions; exact copies of a row count once."""
    return staged.select(
        *[as_timestamp(staged, c).alias(c) if c in date_columns else F.col(c) for c in columns],
        version(0).alias("_version"),
    )


def postlinks_upsert(staged_links: DataFrame, dump_links: DataFrame) -> DataFrame:
    """Staged links updated by the typed dump records, latest version of each link id.

    Dump versions are ordered by file path, then line number.
    """
    dumps = dump_links.where(F.col("id").isNotNull()).select(
        *LINK_COLUMNS,
        version(1, path=F.col("file"), pos=F.col("line_no")).alias("_version"),
    )
    return latest_by_key(
        staged_versions(staged_links, LINK_COLUMNS).unionByName(dumps), "id", LINK_COLUMNS
    )


def answers_upsert(staged_answers: DataFrame, dump_answers: DataFrame) -> DataFrame:
    """Staged answers updated by dump records ordered by file time, path and position."""
    dumps = dump_answers.select(
        *ANSWER_COLUMNS,
        version(1, F.col("modification_time"), F.col("path"), F.col("record_no")).alias("_version"),
    )
    staged = staged_versions(staged_answers, ANSWER_COLUMNS, ("creation_date",))
    return latest_by_key(staged.unionByName(dumps), "id", ANSWER_COLUMNS)


def questions_upsert(staged_questions: DataFrame, dump_questions: DataFrame) -> DataFrame:
    """Staged questions updated by dump records ordered by file time, path and position."""
    dumps = dump_questions.select(
        *QUESTION_COLUMNS,
        version(1, F.col("modification_time"), F.col("path"), F.col("record_no")).alias("_version"),
    )
    staged = staged_versions(staged_questions, QUESTION_COLUMNS, ("creation_date", "closed_date"))
    return latest_by_key(staged.unionByName(dumps), "id", QUESTION_COLUMNS)


def link_type_changes(staged_links: DataFrame, merged_links: DataFrame) -> DataFrame:
    """Links whose type differs between the staged and merged tables (null counts as a value)."""
    old = staged_links.select("id", F.col("link_type_id").alias("old_type")).distinct()
    return (
        merged_links.join(old, "id")
        .where(~F.col("old_type").eqNullSafe(F.col("link_type_id")))
        .select(
            "id",
            "post_id",
            "related_post_id",
            "old_type",
            F.col("link_type_id").alias("new_type"),
        )
    )
