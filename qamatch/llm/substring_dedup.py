"""Remove long word sequences that stand earlier in the corpus, by seed and extend.

Winnowing picks the smallest of all short word n-grams within each window of
``WINDOW_WORDS`` words as its anchor, so equal windows have equal anchors.  Only
anchors that occur more than once are seeds.  A match is extended from its seed
over all windows around it that also stand earlier; what they cover together is
a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qamatch.llm.scratch import store
from qamatch.llm.words import Words, mix, ragged, read_words

WINDOW_WORDS = 20
ANCHOR_WORDS = 5


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window that lies within one text: first word, text, anchor; and all n-gram hashes."""
    grams = words.grams(ANCHOR_WORDS)
    low, span, full = grams, 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while span < full:
        step = min(span, full - span)
        low, span = np.minimum(low[: max(len(low) - step, 0)], low[step:]), span + step
    counts = np.maximum(np.diff(words.rows) - WINDOW_WORDS + 1, 0)
    start = ragged(words.rows[:-1], counts)
    return start, np.repeat(np.arange(len(counts)), counts), low[start], grams


def _seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Anchors of each text; those that a batch shows to be repeated need no company elsewhere."""
    ids, found = np.asarray(batch.column(0)), []
    for words in read_words(batch.column(1)):
        _, row, anchor, grams = anchors(words)
        if len(row):
            change = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
            row, anchor = row[change], anchor[change]
            values, count = np.unique(grams, return_counts=True)
            twice = count[np.searchsorted(values, anchor)] > 1
            found.append((anchor, ids[words.row + row], twice))
    if not found:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))]
    anchor, doc, known = (np.concatenate(column) for column in zip(*found, strict=True))
    values, first, back, count = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
    known |= count[back] > 1
    told = first[known[first]]
    anchor, doc = np.r_[anchor, anchor[told]], np.r_[doc, doc[told]]
    known = np.r_[known, np.zeros(len(told), bool)]
    return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(known)], names=["anchor", "doc_id", "known"])


def _seeded(words: Words, seeds: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of each window whose anchor is among its text's seeds."""
    start, row, anchor, _ = anchors(words)
    seeds = seeds.slice(words.row, len(words.rows) - 1)
    lengths = np.asarray(seeds.value_lengths().fill_null(0))
    salt = mix(np.arange(1, len(lengths) + 1, dtype=np.uint64))
    listed = np.asarray(seeds.flatten()).astype(np.int64).view(np.uint64) ^ np.repeat(salt, lengths)
    hit = np.isin(anchor ^ salt[row], listed)
    return start[hit], row[hit]


def _windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The first place in the batch of each distinct window around a seed."""
    ids, found = np.asarray(batch.column(0)), [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for words in read_words(batch.column(1)):
        start, row = _seeded(words, batch.column(2))
        found.append((words.grams(WINDOW_WORDS)[start], ids[words.row + row], start - words.rows[row]))
    window, doc, start = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((start, doc, window))
    order = order[np.flatnonzero(np.r_[True, window[order][1:] != window[order][:-1]])] if len(order) else order
    return pa.RecordBatch.from_arrays(
        [pa.array(window[order].view(np.int64)), pa.array(doc[order]), pa.array(start[order])], names=["window", "doc_id", "start"]
    )


def _rest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each text without the words of windows that are not the first of their kind."""
    for words in read_words(batch.column(1)):
        texts = len(words.rows) - 1
        start, _ = _seeded(words, batch.column(2))
        firsts = batch.column(3).slice(words.row, texts)
        own = np.asarray(firsts.flatten()).astype(np.int64) + np.repeat(words.rows[:-1], np.asarray(firsts.value_lengths().fill_null(0)))
        later = np.setdiff1d(start, own, assume_unique=True)
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(depth, later, 1)
        np.add.at(depth, later + WINDOW_WORDS, -1)
        gone = np.cumsum(depth[:-1]) > 0
        fresh = np.zeros(len(gone) + 1, bool)
        fresh[words.rows] = True
        opens = np.flatnonzero(gone & (np.r_[True, ~gone[:-1]] | fresh[:-1]))
        closes = np.flatnonzero(gone & (np.r_[~gone[1:], True] | fresh[1:])) + 1
        cuts = np.searchsorted(opens, words.rows).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array(edge - words.rows[np.searchsorted(words.rows, opens, "right") - 1]) for edge in (opens, closes)], names=["begin", "end"]
        )

        stay = np.flatnonzero(~gone)
        lengths = words.end[stay] - words.begin[stay] + 1
        data = np.append(words.data, np.uint8(0x20))[ragged(words.begin[stay], lengths)]
        ends = np.cumsum(lengths)
        data[ends - 1] = 0x20
        last = np.searchsorted(stay, words.rows)
        bounds = np.r_[0, ends][last]
        filled = np.diff(last) > 0
        data = np.delete(data, bounds[1:][filled] - 1)
        offsets = bounds - np.r_[0, np.cumsum(filled)]
        kept = pa.StringArray.from_buffers(texts, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).slice(words.row, texts), pa.array(np.diff(words.rows)), pa.ListArray.from_arrays(pa.array(cuts), spans), kept],
            names=["doc_id", "n_words", "removed", "kept"],
        )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word covered by a run of ``WINDOW_WORDS`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one; the first of all copies stays whole.  Returns ``doc_id, n_words,
    removed, kept``: the removed word ranges (begin, end) and the words left,
    joined by one space.  Null and short texts lose nothing; a null ``doc_id``
    takes no part and keeps its text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    given = texts.where("doc_id is not null")
    seeds = given.mapInArrow(lambda batches: map(_seeds, batches), "anchor long, doc_id long, known boolean")
    together = Window.partitionBy("anchor", F.when(F.col("known"), F.col("doc_id")))
    seeds = seeds.withColumns({"least": F.min("doc_id").over(together), "most": F.max("doc_id").over(together)})
    seeds = seeds.where("known or least < most").groupBy("doc_id").agg(F.collect_set("anchor").alias("seeds"))
    seeds = store(seeds, "seeds")

    windows = given.join(seeds, "doc_id").select("doc_id", "text", "seeds").mapInArrow(
        lambda batches: map(_windows, batches), "window long, doc_id long, start long"
    )
    first = F.row_number().over(Window.partitionBy("window").orderBy("doc_id", "start"))
    firsts = windows.withColumn("place", first).where("place = 1").groupBy("doc_id").agg(F.collect_list("start").alias("firsts"))
    firsts = store(firsts, "first-windows")

    marked = texts.join(seeds, "doc_id", "left").join(firsts, "doc_id", "left").select("doc_id", "text", "seeds", "firsts")
    return marked.mapInArrow(
        lambda batches: (part for batch in batches for part in _rest(batch)),
        "doc_id long, n_words long, removed array<struct<begin:long,end:long>>, kept string",
    )
