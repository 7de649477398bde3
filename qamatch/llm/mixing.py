"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies.  The
fractional parts are settled by duels between two documents: words move from
one to the other at random until one of them is settled, so that expectations
and the source's total of words both stay as they were.  Duels run in groups,
each of which leaves at most one unsettled document; these meet in a reduction
tree until one is left per source.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.llm.scratch import store
from qamatch.llm.words import WORD

MOST_COPIES = 2
GROUP_ROWS = 2048
FAN_IN = 16


def word_count(text: str = "text"):
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: list[str | None], cycle: tuple[int, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code-point order, null last."""
    order = sorted(sources, key=lambda name: (name is None, name or ""))
    return {name: float(cycle[i % len(cycle)]) for i, name in enumerate(order)}


def share_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float = MOST_COPIES
) -> dict[str | None, float]:
    """Split ``total`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    targets = {name: 0.0 for name in sizes}
    free = {name for name in sizes if sizes[name] > 0 and weights[name] > 0}
    while free:
        unit = total / sum(weights[name] for name in free)
        full = {name for name in free if unit * weights[name] > most * sizes[name]}
        if not full:
            return targets | {name: unit * weights[name] for name in free}
        for name in full:
            targets[name] = float(most * sizes[name])
            total -= targets[name]
        free -= full
    return targets


def duel(chance: np.ndarray, size: np.ndarray, draws: np.ndarray, last: bool) -> np.ndarray:
    """Settle all chances but one to 0 or 1, keeping the sum of ``chance * size``; ``last`` settles that one too."""
    chance, size, out = chance.tolist(), size.tolist(), chance.copy()
    held = None
    for i, draw in enumerate(draws.tolist()):
        if held is None:
            held = i
            continue
        p, q, ratio = chance[held], chance[i], size[held] / size[i]
        up, down = min(1 - p, q / ratio), min(p, (1 - q) / ratio)
        if draw * (up + down) < down:
            settles, p, q = 1 - p <= q / ratio, p + up, q - up * ratio
            end, other = 1.0, 0.0
        else:
            settles, p, q = p <= (1 - q) / ratio, p - down, q + down * ratio
            end, other = 0.0, 1.0
        if settles:
            out[held], held, chance[i] = end, i, q
        else:
            out[i], chance[held] = other, p
        if not 1e-12 < chance[held] < 1 - 1e-12:
            out[held], held = round(chance[held]), None
    if held is not None:
        out[held] = float(draws[held] < chance[held]) if last else chance[held]
    return out


def _settle(seed: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """One level's duels within a group, drawn from a seed of the group's own."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "size"], ignore_index=True)
        source = group["source"].iloc[0]
        key = zlib.crc32(source.encode()) if isinstance(source, str) else 1 << 32
        draws = np.random.default_rng([seed, level, key, int(group["part"].iloc[0])]).random(len(group))
        group["chance"] = duel(group["chance"].to_numpy(), group["size"].to_numpy(), draws, last)
        return group

    return settle


def mix_sources(
    sized: DataFrame, weights: dict[str | None, float] | None = None, share: float = 1.5, seed: int = 17
) -> DataFrame:
    """Draw how often each document is taken so that sources meet their target words.

    ``sized`` has ``doc_id, source, size``; other columns are ignored.  Adds
    ``source_size``, ``target`` and ``copies`` (0 to ``MOST_COPIES``).  The mix
    aims at ``share`` times all words.  ``weights`` names every source and
    defaults to :func:`cycled_weights`.  Only one row per source reaches the
    driver.  The same rows give the same draw, however they are partitioned.
    Documents without words are taken as often as the whole part of their
    source's rate; a source without words, or an empty table, has target 0.
    """
    sized = store(sized.select("doc_id", "source", F.col("size").cast("long").alias("size")), "sized")
    totals = {r.source: r for r in sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()}
    sizes = {name: r.n for name, r in totals.items()}
    targets = share_targets(sizes, weights or cycled_weights(list(sizes)), share * sum(sizes.values()))
    plan = [
        (name, sizes[name], targets[name], -(-r.rows // GROUP_ROWS), targets[name] / sizes[name] if sizes[name] else 0.0)
        for name, r in totals.items()
    ]
    plan = sized.sparkSession.createDataFrame(
        plan, "name string, source_size long, target double, groups long, rate double"
    )
    rows = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.floor("rate").cast("long").alias("whole"),
        F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(F.lit(0.0)).alias("chance"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), "groups").alias("part"),
    )
    parts = max((-(-r.rows // GROUP_ROWS) for r in totals.values()), default=1)
    done, level = None, 0
    while True:
        last = parts <= 1
        open_rows = rows.where("chance > 0 and chance < 1").groupBy("source", "part").applyInPandas(
            _settle(seed, level, last), rows.schema
        )
        settled = rows.where("chance <= 0 or chance >= 1")
        done = settled if done is None else done.unionByName(settled)
        rows = store(open_rows, "duels")
        if last:
            break
        rows = rows.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("long"))
        parts, level = -(-parts // FAN_IN), level + 1
    return done.unionByName(rows).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("long").alias("copies")
    )
