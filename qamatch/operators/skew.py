"""Joins that stay balanced when a few keys hold a large share of the rows.

Duplicate links gather on a few canonical questions: one original may draw a
third of all links.  A plain shuffle join on the original's id sends all of its
links to one task.  ``join_hot_keys`` splits the join instead:

* the keys of ``left`` with at least ``min_rows`` rows are found with a
  map-side-combined count, and at most ``max_hot_keys`` of them are taken
  (the others stay on the ordinary path, so no row is lost);
* rows of ``right`` for those keys are broadcast, which is safe when ``right``
  has a bounded number of rows per key (the caller states that bound), and the
  hot rows of ``left`` join them where they are, without a shuffle;
* every other row takes the ordinary shuffle join; with no hot key the join is
  planned exactly as a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_ROWS = 1_000_000
DEFAULT_MAX_HOT_KEYS = 10_000


def hot_keys(left: DataFrame, key: str, min_rows: int, max_hot_keys: int) -> list:
    """Keys of ``left`` with at least ``min_rows`` rows, the heaviest ``max_hot_keys`` of them.

    The count is combined map-side; at most ``max_hot_keys`` values reach the
    driver, so the list is bounded whatever the data size.
    """
    counts = (
        left.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= min_rows)
    )
    # A top-k by row count bounds the broadcast; keys beyond it take the
    # ordinary join path, so the result is the same.
    top = counts.orderBy(F.col("_rows").desc(), F.col(key)).limit(max_hot_keys)
    return [row[key] for row in top.select(key).collect()]


def join_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    min_rows: int = DEFAULT_MIN_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key`` (``how`` 'inner' or 'left') that broadcasts ``right``'s rows of the hottest keys.

    ``right`` must hold a bounded number of rows per key: the broadcast side is
    at most ``max_hot_keys`` times that bound.  Without hot keys this is the
    ordinary join.  Rows of ``left`` with a null key take the ordinary path.
    ``count_in`` is a cheaper table whose hot keys are those of ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys(left if count_in is None else count_in, key, min_rows, max_hot_keys)
    if not hot:
        return left.join(right, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_part = left.where(is_hot).join(F.broadcast(right.where(is_hot)), key, how)
    cold_part = left.where(~is_hot).join(right.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def join_spread(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    min_rows: int = DEFAULT_MIN_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join on ``key`` that spreads keys with many rows on either side, or on both.

    The rows of a hot key form a grid: the left ones are cut into blocks of about
    ``min_rows``, so are the right ones, and every two blocks meet in a task of
    their own.  A side is copied only as often as the other side has blocks.  At
    most ``max_hot_keys`` keys, those with the most joined rows, are spread; their
    block counts are broadcast.  Without hot keys this is the ordinary join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = [side.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)) for side, name in ((left, "_l"), (right, "_r"))]
    blocks = [F.ceil(F.col(name) / min_rows).cast("int").alias(f"{name}_blocks") for name in ("_l", "_r")]
    hot = counts[0].join(counts[1], keys).where(F.greatest("_l", "_r") > min_rows)
    hot = hot.orderBy(F.desc(F.col("_l").cast("double") * F.col("_r")), *keys).limit(max_hot_keys).select(*keys, *blocks)
    rows = hot.collect()
    if not rows:
        return left.join(right, keys)
    grid = F.broadcast(left.sparkSession.createDataFrame(rows, hot.schema))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*side.columns), F.coalesce(f"{own}_blocks", F.lit(1)))
        copies = F.sequence(F.lit(0), F.coalesce(f"{other}_blocks", F.lit(1)) - 1)
        placed = side.join(grid, keys, "left").withColumn(own, block.cast("int")).withColumn(other, F.explode(copies))
        return placed.drop("_l_blocks", "_r_blocks")

    return dealt(left, "_l", "_r").join(dealt(right, "_r", "_l"), [*keys, "_l", "_r"]).drop("_l", "_r")
