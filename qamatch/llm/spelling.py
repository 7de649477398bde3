"""Group spelling variants: words that differ by one letter, found through permuterm rotations.

Each word is closed by a terminator and rotated.  If one letter of a word is
passed over, the rotation that starts behind it has all other letters, in an
order that tells where the gap is.  Words with the same gap rotation differ by one
replaced letter; a word whose full rotation equals another's gap rotation lacks one
letter.  Sorted rotations bring such words together, at most one per letter of the
alphabet, so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.llm.scratch import discard, store
from qamatch.llm.words import mix, ragged, spans

_BATCH_LETTERS = 1 << 20
_TERMINATOR = 0x110000
"""A number that no letter has."""
_LINK = "id long, n_near long, form_n long, form_id long"


def group_spellings(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Assign each word to its usual spelling.

    ``words`` has one row per occurrence in its column ``word``; null is no word.
    Returns one row per distinct word of at least ``min_letters`` code points and
    ``min_count`` occurrences: ``word, form, root, n, n_near, form_n``.  Near words
    differ by exactly one inserted, deleted or replaced code point.  ``form`` is the
    most frequent near word (on ties the smallest) if it occurs at least ``ratio``
    times as often, else null; ``root`` is where following forms ends.  No words
    give no rows.
    """
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    # Ids rise with the words, so the smaller id is the smaller word.
    words = store(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    rotations = words.mapInArrow(_rotations, "key long, check long, id long, n long, gap boolean, opens boolean")
    links = rotations.repartition("key").sortWithinPartitions("key", "check", F.desc("n"), "id").mapInArrow(_neighbours, _LINK)
    best = F.max(F.struct("form_n", -F.col("form_id"))).alias("best")
    near = links.groupBy("id").agg(F.sum("n_near").alias("n_near"), best)
    near = store(near.select("id", "n_near", F.col("best.form_n").alias("form_n"), (-F.col("best.col2")).alias("form_id")), "near")

    forms = near.join(words, "id").where(F.col("form_n") >= ratio * F.col("n")).select("id", "form_id", "form_n", F.col("form_id").alias("root_id"))
    forms = _follow(store(forms, "forms"))
    for name in ("form", "root"):
        forms = forms.join(words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name)), f"{name}_id")
    found = words.join(near.select("id", "n_near"), "id", "left").join(forms.select("id", "form", "root", "form_n"), "id", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def _follow(forms: DataFrame) -> DataFrame:
    """Replace each word's root by its root's root until none has another; every step occurs more often, so chains are short."""
    while True:
        ahead = forms.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        after = forms.join(ahead, "root_id", "left").withColumn("moved", F.col("next").isNotNull())
        after = after.select("id", "form_id", "form_n", F.coalesce("next", "root_id").alias("root_id"), "moved")
        after, before = store(after, "forms"), forms
        forms = after.drop("moved")
        discard(forms.sparkSession, before)
        if after.where("moved").isEmpty():
            return forms


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every full rotation and of every rotation with a gap; ``opens`` marks a gap that starts a run of one letter."""
    for batch in batches:
        ids, texts, counts = (batch.column(i) for i in range(3))
        lengths = np.array([len(text) for text in texts.to_pylist()], dtype=np.int64)
        ends, first = np.cumsum(lengths), 0
        while first < len(lengths):
            last = max(int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _BATCH_LETTERS, "right")), first + 1)
            part = slice(first, last)
            yield _rotate(np.asarray(ids)[part], texts[first:last].to_pylist(), lengths[part], np.asarray(counts)[part])
            first = last


def _rotate(ids: np.ndarray, texts: list[str], lengths: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    # Every word twice with the terminator between: each rotation is a span of it.
    letters = np.frombuffer("".join(f"{text} {text}" for text in texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(2 * lengths + 1) - (2 * lengths + 1)
    letters[starts + lengths] = _TERMINATOR
    gap_begin, full_begin = ragged(starts + 1, lengths), ragged(starts, lengths + 1)
    before = letters[np.maximum(gap_begin - 2, 0)]
    opens = (letters[gap_begin - 1] != before) | (gap_begin - 1 == np.repeat(starts, lengths))
    begin = np.r_[gap_begin, full_begin]
    end = begin + np.r_[np.repeat(lengths, lengths), np.repeat(lengths + 1, lengths + 1)]
    keys = [spans(mix((letters + np.uint64(1)) * np.uint64(seed)), begin, end).view(np.int64) for seed in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)]
    word = np.r_[np.repeat(np.arange(len(ids)), lengths), np.repeat(np.arange(len(ids)), lengths + 1)]
    gap = np.arange(len(begin)) < len(gap_begin)
    columns = [*keys, ids[word], counts[word], gap, np.r_[opens, np.zeros(len(full_begin), bool)]]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["key", "check", "id", "n", "gap", "opens"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rotations: how many words each one meets under its key, and the most frequent of them."""
    held = None
    for batch in batches:
        fresh = [np.asarray(batch.column(i)) for i in range(6)]
        held = fresh if held is None else [np.concatenate(both) for both in zip(held, fresh, strict=True)]
        cut = len(held[0])
        while cut and held[0][cut - 1] == held[0][-1]:
            cut -= 1
        if cut:
            yield _meet(*(column[:cut] for column in held))
            held = [column[cut:] for column in held]
    if held is not None and len(held[0]):
        yield _meet(*held)


def _meet(key: np.ndarray, check: np.ndarray, ids: np.ndarray, counts: np.ndarray, gap: np.ndarray, opens: np.ndarray) -> pa.RecordBatch:
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (check[1:] != check[:-1])])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(key)]))
    none = len(key)

    def first(which: np.ndarray) -> np.ndarray:
        """Position, per group, of its first row among ``which``: the most frequent word."""
        return np.minimum.reduceat(np.where(which, np.arange(none), none), starts)[group]

    top = first(gap)
    second = first(gap & (np.arange(none) != top))
    full = first(~gap)
    longer = first(gap & opens)
    gaps, opening = (np.add.reduceat(which.astype(np.int64), starts)[group] for which in (gap, gap & opens))
    near = np.where(gap, gaps - 1 + (opens & (full < none)), opening)
    same = np.where(top == np.arange(none), second, top)
    # Rows are sorted by frequency, so the earlier position is the better form.
    best = np.where(gap, np.where(opens, np.minimum(same, full), same), longer)
    rows = np.flatnonzero(near)
    best = best[rows]
    columns = [ids[rows], near[rows], counts[best], ids[best]]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["id", "n_near", "form_n", "form_id"])
