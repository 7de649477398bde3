"""Compare the members of large groups pair by pair without a large group in any task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 1024


def spread_pairs(members: DataFrame, key: str, item: str, most: int = CELL_ROWS) -> DataFrame:
    """Deal groups to cells so that any two members of a group meet in exactly one cell.

    A group of more than ``most`` members is cut into blocks by hash, and there
    is a cell for every two blocks.  Adds ``low``, ``high`` (the cell's blocks)
    and ``block`` (the member's own).  Members without company are left out.
    """
    size = F.count("*").over(Window.partitionBy(key))
    members = members.withColumn("_n", size).where("_n > 1").withColumn("_blocks", F.ceil(F.col("_n") / most).cast("int"))
    members = members.withColumn("block", F.pmod(F.xxhash64(item), "_blocks").cast("int"))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return members.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop(
        "_n", "_blocks", "_other"
    )


def map_cells(members: DataFrame, key: str, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Call ``work`` with tables of whole cells and the position of each cell's first row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            names = [held.column(name).to_numpy() for name in (key, "low", "high")]
            cuts = np.flatnonzero(np.logical_or.reduce([values[1:] != values[:-1] for values in names])) + 1
            if len(cuts):
                yield from work(held.slice(0, cuts[-1]).combine_chunks(), np.r_[0, cuts[:-1]]).to_batches()
                held = held.slice(cuts[-1])
        if held is not None and len(held):
            yield from work(held.combine_chunks(), np.array([0])).to_batches()

    return members.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high").mapInArrow(run, schema)


def tie(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """Smallest position that each of ``count`` positions reaches over the given links."""
    root = np.arange(count)
    while True:
        before = root.copy()
        low = np.minimum(root[one], root[other])
        for ends in (one, other):
            np.minimum.at(root, root[ends], low)
            np.minimum.at(root, ends, low)
        root = root[root]
        if np.array_equal(root, before):
            return root
