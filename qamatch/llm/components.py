"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.llm.scratch import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: ``(node, component)``.

    ``links`` has two id columns, one row per link in either direction;
    repeated links and links of a node to itself change nothing.  Each round
    ties a node's larger neighbours, then its smaller ones, to the smallest id
    around it.  The number of rounds grows with the logarithm of the longest
    path, and each round's edges are stored, never gathered on the driver.
    """
    a, b = links.columns[:2]
    edges = store(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "edges"
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        wide = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        tied = wide.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = store(tied.unionByName(low.withColumnRenamed("m", "v")).distinct(), "edges")
        discard(edges.sparkSession, edges)
        edges, before, state = after, state, _state(after)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksums, which stay the same once no edge changes.

    The edges are distinct, so none cancels another, and no number of them overflows.
    """
    marks = [F.bit_xor(F.xxhash64("u", "v", F.lit(seed))) for seed in (1, 2)]
    return tuple(edges.agg(F.count("*"), *marks).first())
