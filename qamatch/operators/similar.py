"""Find the most similar known questions of each question by their weighted terms.

Terms weigh ``count * ln((m + 1) / (df + 1))`` within a tag, and similarity is the
cosine.  The questions and the known questions of a tag are cut into blocks, and every
two blocks meet in one task.  There the known block becomes an inverted index, which
adds up the similarities of one question at a time.  Only the best matches of a block
leave the task, so no table of candidate pairs is ever written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qamatch.functions.text import terms
from qamatch.sources.sinks import stored

ASKED_ROWS = 50_000
KNOWN_ROWS = 100_000
"""Questions and known questions per block, about."""
DIGITS = 6
_MARGIN = 10.0**-DIGITS
_RUN = 256


def _count_terms(questions: DataFrame, key: str) -> DataFrame:
    rows = questions.select("tag", key, F.explode(terms("text")).alias("term"))
    return rows.groupBy("tag", key, "term").agg(F.count(F.lit(1)).alias("n"))


def _unit_weights(counted: DataFrame, key: str) -> DataFrame:
    """Weighted terms of each question, scaled to length 1; terms that weigh nothing or are not known are left out."""
    weight = F.col("n") * F.log((F.col("m") + 1) / (F.coalesce("df", F.lit(0)) + 1))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("tag", key)))
    weighed = counted.withColumn("weight", weight).where("weight > 0").withColumn("length", length).where("df is not null")
    term = F.struct(F.xxhash64("term").alias("term"), (F.col("weight") / F.col("length")).alias("weight"))
    return weighed.groupBy("tag", key).agg(F.sort_array(F.collect_list(term)).alias("terms"))


def most_similar(
    questions: DataFrame,
    known: DataFrame,
    k: int = 5,
    least: float = 0.0,
    earlier_only: bool = False,
    asked_rows: int = ASKED_ROWS,
    known_rows: int = KNOWN_ROWS,
) -> DataFrame:
    """The ``k`` most similar known questions of each question, within its tag.

    ``questions`` has ``tag, id, text``; ``known`` has ``tag, question_id, text``, one row
    per tag and question.  Returns ``tag, id, position, question_id, similarity``:
    positions follow the similarity, rounded to six digits, and the lower question id
    on ties.  Only similarities above 0 and of at least ``least`` count.  With
    ``earlier_only``, a question is compared with lower ids only.  Questions and known
    questions without terms match nothing.  Blocks hold about ``asked_rows`` questions
    and ``known_rows`` known ones.
    """
    counted = stored(_count_terms(known, "question_id"), "known-terms")
    # One row per tag, so this side of the joins is small whatever the corpus.
    sizes = F.broadcast(known.groupBy("tag").agg(F.count(F.lit(1)).alias("m")))
    frequency = stored(counted.groupBy("tag", "term").agg(F.count(F.lit(1)).alias("df")), "term-frequencies")
    index = _unit_weights(counted.join(frequency, ["tag", "term"]).join(sizes, "tag"), "question_id")
    asked = _unit_weights(_count_terms(questions, "id").join(frequency, ["tag", "term"], "left").join(sizes, "tag"), "id")

    blocks = lambda rows, name, most: rows.groupBy("tag").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))
    grid = blocks(questions, "asked_blocks", asked_rows).join(blocks(known, "known_blocks", known_rows), "tag")
    grid = F.broadcast(stored(grid, "blocks"))
    cell = ["tag", "asked_block", "known_block"]

    def dealt(rows: DataFrame, key: str, own: str, other: str):
        placed = rows.join(grid, "tag").withColumn(f"{own}_block", F.pmod(F.xxhash64(key), f"{own}_blocks").cast("int"))
        placed = placed.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
        return placed.select(*cell, key, "terms").groupBy(*cell)

    pairs = dealt(asked, "id", "asked", "known").cogroup(dealt(index, "question_id", "known", "asked"))
    found = pairs.applyInArrow(_search(k, least, earlier_only), "tag string, id long, question_id long, similarity double")
    order = Window.partitionBy("tag", "id").orderBy(F.desc("similarity"), "question_id")
    found = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return stored(found.select("tag", "id", "position", "question_id", "similarity"), "matches")


def _flat(table: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, number of terms of each question, and all terms and weights in a row."""
    lists = table.column("terms").combine_chunks()
    cells = lists.flatten()
    return table.column(key).to_numpy(), lists.value_lengths().to_numpy(), cells.field("term").to_numpy(), cells.field("weight").to_numpy()


def _search(k: int, least: float, earlier_only: bool):
    """Best ``k`` matches of every question of a block within a block of known questions."""

    def best(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The k-th highest of the maxima of runs is no higher than the k-th highest score.
        tops = np.maximum.reduceat(scores, np.arange(0, len(scores), _RUN))
        goal = np.partition(tops, len(tops) - k)[len(tops) - k] if len(tops) > k else 0.0
        near = np.flatnonzero(scores >= max(goal - _MARGIN, least - _MARGIN, _MARGIN / 4))
        rounded = np.round(np.minimum(scores[near], 1.0), DIGITS)
        near, rounded = near[(rounded > 0) & (rounded >= least)], rounded[(rounded > 0) & (rounded >= least)]
        first = np.argsort(-rounded, kind="stable")[:k]
        return near[first], rounded[first]

    def search(asked: pa.Table, known: pa.Table) -> pa.Table:
        ids, places, scores, tag = [], [], [], None
        if len(asked) and len(known):
            tag = asked.column("tag")[0].as_py()
            # In order of ids, so that the first of equal scores has the lowest id.
            known = known.sort_by("question_id")
            known_ids, lengths, held, weights = _flat(known, "question_id")
            by_term = np.argsort(held, kind="stable")
            owners, weights = np.repeat(np.arange(len(known_ids)), lengths)[by_term], weights[by_term]
            vocabulary, starts = np.unique(held[by_term], return_index=True)
            ends = np.r_[starts[1:], len(held)]
            asked_ids, lengths, wanted, own = _flat(asked, "id")
            at = np.minimum(np.searchsorted(vocabulary, wanted), len(vocabulary) - 1)
            present, cuts = vocabulary[at] == wanted, np.r_[0, np.cumsum(lengths)]
            for i, asked_id in enumerate(asked_ids.tolist()):
                used = np.flatnonzero(present[cuts[i] : cuts[i + 1]]) + cuts[i]
                until = np.searchsorted(known_ids, asked_id) if earlier_only else len(known_ids)
                if not len(used) or not until:
                    continue
                spans = list(zip(starts[at[used]].tolist(), ends[at[used]].tolist(), own[used].tolist(), strict=True))
                parts = np.concatenate([weights[begin:end] * weight for begin, end, weight in spans])
                total = np.bincount(np.concatenate([owners[begin:end] for begin, end, _ in spans]), parts, len(known_ids))
                near, similarity = best(total[:until])
                ids.append(np.full(len(near), asked_id))
                places.append(known_ids[near])
                scores.append(similarity)
        joined = lambda arrays, kind: pa.array(np.concatenate(arrays) if arrays else [], kind)
        found = [joined(ids, pa.int64()), joined(places, pa.int64()), joined(scores, pa.float64())]
        return pa.table([pa.array([tag] * len(found[0]), pa.string()), *found], ["tag", "id", "question_id", "similarity"])

    return search
