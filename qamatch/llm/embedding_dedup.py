"""Near-duplicate embeddings by random hyperplanes.

Each table gives a vector one bit per random hyperplane.  Vectors that agree on
all bits of a table are compared exactly; links form connected components.  At
a cosine of 0.95 two vectors agree in a table with a chance of 0.22 and in none
of the 28 tables with one of 0.0008; closer ones are missed less often still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.llm.cells import map_cells, spread_pairs, tie
from qamatch.llm.components import connected_components
from qamatch.llm.scratch import store

TABLES = 28
BITS = 14
LEAST_COSINE = 0.95


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Bits of every table as one number each; the planes depend on the seed and the dimension."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], TABLES * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), TABLES, BITS)
    return bits @ (1 << np.arange(BITS))


def link_embeddings(vectors: DataFrame, least: float = LEAST_COSINE, seed: int = 41) -> DataFrame:
    """Links and components of all vectors: ``vec_id, n_links, component_id``.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); other
    columns are ignored.  Equal vectors are compared once and counted each.
    Vectors that are null, empty or zero, or hold a null or non-finite value,
    link with nothing, and so do vectors of different dimensions.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    same = store(vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(0).value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                codes = _codes(_unit_vectors(part.column(0)), seed)
                keys = ((length * TABLES + np.arange(TABLES)) << BITS) + codes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.asarray(part.column(1)), TABLES)), pa.array(keys.ravel())], names=["id", "bucket"]
                )

    members = spread_pairs(same.select("embedding", "id").mapInArrow(hash_all, "id long, bucket long"), "bucket", "id")

    def compare(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        ids, copies, buckets, block = (np.asarray(table.column(c)) for c in ("id", "copies", "bucket", "block"))
        halves = np.asarray(table.column("low")) != np.asarray(table.column("high"))
        lists = table.column("embedding").combine_chunks()
        found = []
        for begin, end in zip(bounds, np.r_[bounds[1:], len(table)], strict=True):
            if end - begin < 2:
                continue
            unit = _unit_vectors(lists.slice(begin, end - begin))
            one, other = np.nonzero(np.triu(unit @ unit.T >= least, 1))
            if halves[begin]:
                apart = block[begin + one] != block[begin + other]
                one, other = one[apart], other[apart]
            if not len(one):
                continue
            near = np.unique(np.r_[one, other])
            codes = np.zeros((end - begin, TABLES), np.int64)
            codes[near] = _codes(unit[near], seed)
            at = (buckets[begin] >> BITS) % TABLES
            fresh = np.concatenate(
                [~(codes[one[i : i + 4096], :at] == codes[other[i : i + 4096], :at]).any(axis=1) for i in range(0, len(one), 4096)]
            )
            one, other = one[fresh], other[fresh]
            own = slice(begin, end)
            links = np.bincount(one, copies[own][other], end - begin) + np.bincount(other, copies[own][one], end - begin)
            root = tie(one, other, end - begin)
            hit = np.flatnonzero(links)
            found.append((ids[own][hit], links[hit].astype(np.int64), ids[own][root[hit]]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "peer"), columns, strict=True)))

    ready = members.join(same, "id").select("bucket", "low", "high", "block", "id", "copies", "embedding")
    links = store(map_cells(ready, "bucket", compare, "id long, links long, peer long"), "links")
    components = connected_components(links.select("id", "peer"))
    classes = (
        same.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return vectors.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
