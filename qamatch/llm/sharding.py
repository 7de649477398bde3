"""Shuffle documents uniformly into shards of exact size.

The table is cut into parts by hash.  How many rows each part sends to each
shard is drawn from the multivariate hypergeometric distribution, which is how
a uniform shuffle of the whole table would deal them.  Each part then deals its
rows in random order, and each shard puts its own in random order again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qamatch.llm.scratch import store

PART_ROWS = 4096
MOST_PARTS = 4096


def communication_matrix(part_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; shard sizes differ by at most one."""
    total = sum(part_rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    draw, sent = np.random.default_rng(seed), np.zeros((len(part_rows), shards), dtype=np.int64)
    for part, rows in enumerate(part_rows):
        sent[part] = draw.multivariate_hypergeometric(room, rows, method="marginals")
        room -= sent[part]
    return sent


def _spread(key: Column, count: int) -> Column:
    """Which of ``count`` equal ranges a 64-bit hash lies in; rises with the hash read as unsigned."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 32) * F.lit(count), 32)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 29) -> DataFrame:
    """Give each row a ``shard`` (0 to ``shards - 1``) and a ``slot``, gapless from 0 in its shard.

    ``docs`` has ``doc_id`` and any other columns, which are kept; select the
    narrow ones first, because all of them are shuffled twice.  The driver gets
    one count per part, at most ``MOST_PARTS``.  The result depends only on the
    ids and the seed; rows that share an id take each other's places at random.
    An empty table gives an empty result.
    """
    docs = store(docs, "unsharded")
    total = docs.count()
    parts = min(-(-total // PART_ROWS), MOST_PARTS) or 1
    part = _spread(F.xxhash64("doc_id", F.lit(seed)), parts)
    counts = {r.part: r["count"] for r in docs.groupBy(part.alias("part")).count().collect()}
    sent = communication_matrix([counts.get(p, 0) for p in range(parts)], shards, seed)
    bounds = F.from_json(F.lit(json.dumps(np.cumsum(sent, axis=1).tolist())), "array<array<bigint>>")

    first, second = F.xxhash64("doc_id", F.lit(seed + 1)), F.xxhash64("doc_id", F.lit(seed + 2))
    ranges = -(-total // (shards * PART_ROWS)) or 1
    dealt = docs.withColumn("_part", part).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_part").orderBy(first, "doc_id")) - 1
    )
    dealt = dealt.withColumn(
        "shard", F.size(F.filter(F.get(bounds, F.col("_part").cast("int")), lambda bound: bound <= F.col("_rank")))
    ).withColumn("_range", _spread(second, ranges))
    dealt = store(dealt.drop("_part", "_rank"), "dealt")

    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_range").count().select(
        "shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "_range").orderBy(second, "doc_id"))
    return (
        dealt.withColumn("_place", place)
        .join(starts, ["shard", "_range"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_range", "_place", "_start")
    )
