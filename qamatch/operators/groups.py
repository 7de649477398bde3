"""Group ids that links declare equivalent, over chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.operators.skew import DEFAULT_MIN_ROWS, join_hot_keys
from qamatch.sources.sinks import stored


def linked_groups(links: DataFrame, hot_min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """``id, group_id, group_size`` of every id in ``links``, whose first two columns are the linked ids.

    ``group_id`` is the smallest id reachable over links in any direction.  Links
    with a null end are left out; repeated links change nothing; an id linked only to
    itself is a group of one.  Every pass ties each id's neighbours to the smallest id
    around it, first the larger ones, then the smaller ones, which shortens chains to
    stars in a number of passes that grows with the logarithm of their length.  Ids
    with at least ``hot_min_rows`` links are tied where their links lie.
    """
    one, other = links.columns[:2]
    links = stored(links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a is not null and b is not null").distinct(), "links")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "edges")
    before = None
    while (state := _state(edges)) != before:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        hot = hot_min_rows if 2 * state[0] >= hot_min_rows else None
        edges = stored(_tie(_tie(both, "low > high", hot), None, hot), "edges")
        before = state
    groups = ids.join(edges.select(F.col("high").alias("id"), "low"), "id", "left").select("id", F.coalesce("low", "id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return join_hot_keys(groups, sizes, "group_id", min_rows=hot_min_rows).select("id", "group_id", "group_size")


def _tie(edges: DataFrame, which: str | None, hot_min_rows: int | None) -> DataFrame:
    """Tie each id's neighbours in ``low`` to the smallest of them and the id itself.

    Without ``hot_min_rows`` there are too few edges for any id to have that many.
    """
    smallest = edges.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("root"))
    tied = join_hot_keys(edges, smallest, "high", min_rows=hot_min_rows) if hot_min_rows else edges.join(smallest, "high")
    if which:
        return tied.where(which).select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
    moved = tied.where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("root", "low")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A count and two sums of hashes, which stay the same once no edge changes."""
    sums = [F.sum(F.xxhash64("high", "low", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())
