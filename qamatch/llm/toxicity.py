"""Toxicity scores from two class-conditional Kneser-Ney language models.

One bigram model is fitted to toxic and one to ordinary documents.  Both back
off to the same word distribution, built from the number of different words that
each word follows in the whole corpus.  Every word and word pair of the labelled
texts counts, however rare; the shared distribution smooths the rare ones.
The difference of the two log-likelihoods per word, calibrated on documents
that the counts have not seen, is the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.llm.labelled import fit_logistic, sample_labelled
from qamatch.llm.scratch import store
from qamatch.llm.words import distinct, mix, read_words

SAMPLE_DOCS = 4_000
"""Labelled documents per class that the models are fitted to, at most."""
DISCOUNT = 0.75
PARTS = 256
"""Shares into which the words are dealt to count their different left neighbours."""
SHARED = 0.3
"""Weight of the shared word distribution, the same in both models."""


class Model(NamedTuple):
    """Columns are the ordinary and the toxic class; ``pair_chance`` has a third one for what both share."""

    words: np.ndarray
    chance: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_chance: np.ndarray
    unknown: float
    calibration: np.ndarray

    def per_word(self, hashes: np.ndarray, pairs: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Log of toxic over ordinary likelihood of each word; ``opens`` marks words that start a text."""

        def find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(keys, values), max(len(keys) - 1, 0))
            return at, keys[at] == values if len(keys) else np.zeros(len(values), bool)

        at, known = find(self.words, hashes)
        chance, backoff = np.full((len(hashes), 2), self.unknown), np.ones(len(hashes))
        chance[known], backoff[known] = self.chance[at[known]], self.backoff[at[known]]
        backoff = np.r_[1.0, backoff[:-1]]
        backoff[opens] = 1.0
        at, known = find(self.pairs, np.r_[np.zeros(1, np.uint64), pairs[:-1]])
        known[opens] = False
        pair, word = self.pair_chance[at[known]], chance[known]
        chance = chance * backoff[:, None]
        chance[known] += pair[:, :2] + pair[:, 2:] * word / word.mean(axis=1, keepdims=True)
        return np.log(chance[:, 1] / chance[:, 0])

    def raw(self, column: pa.Array) -> np.ndarray:
        """Mean log-likelihood ratio per word of each text; 0 without words."""
        out = np.zeros(len(column))
        for words in read_words(column, fold=True, letters=True):
            if len(words.hashes):
                counts = np.diff(words.rows)
                ratio = self.per_word(words.hashes, words.grams(2), words.rows[:-1][counts > 0])
                total = np.r_[0.0, np.cumsum(ratio)]
                out[words.row : words.row + len(counts)] = np.diff(total[words.rows]) / np.maximum(counts, 1)
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(column) * self.calibration[0] + self.calibration[1], -500, 500)))


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per class with a word (``size`` 1) or word pair (2); ``head`` is a pair's first word."""
    for batch in batches:
        toxic = np.asarray(batch.column(1)) == 1
        for words in read_words(batch.column(0), fold=True, letters=True):
            row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
            salt = mix(row.astype(np.uint64))
            inner = np.flatnonzero(row[1:] == row[:-1])
            for size, terms, heads, kinds in (
                (1, words.hashes, words.hashes, row),
                (2, words.grams(2)[inner], words.hashes[inner], row[inner]),
            ):
                _, once = np.unique(terms ^ salt[: len(terms)] if size == 1 else terms ^ salt[inner], return_index=True)
                terms, heads, kinds = terms[once], heads[once], toxic[words.row + kinds[once]]
                values, first, back = np.unique(terms, return_index=True, return_inverse=True)
                counts = [np.bincount(back, kinds == kind, len(values)).astype(np.int64) for kind in (False, True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), size), pa.int32()), pa.array(values.view(np.int64)), pa.array(heads[first].view(np.int64)), *map(pa.array, counts)],
                    names=["size", "term", "head", "n0", "n1"],
                )


def _unite(parts: list[np.ndarray]) -> np.ndarray:
    """Sorted different values of all arrays; empties the list, so that they are not held twice while they are sorted."""
    values = np.concatenate(parts)
    parts.clear()
    values.sort()
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def _list_contexts(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that lists the different pairs of a word and its left neighbour, each as one number.

    The upper bits hold the word's position in ``known`` (sorted hashes), then
    come bits of the pair's hash.  All other words share the next position, and
    the last one lists the words themselves.  Numbers are sorted and stored byte
    by byte, which compresses well.
    """
    bits = np.uint64(64 - (len(known) + 2).bit_length())

    def number(slot: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (slot.astype(np.uint64) << bits) | (mix(hashes) >> (np.uint64(64) - bits))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted different numbers first, then those of the latest texts.
        found, rows = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for words in read_words(batch.column(0), fold=True, letters=True):
                inner = np.ones(len(words.hashes) + 1, bool)
                inner[words.rows] = False
                second = np.flatnonzero(inner[:-1])
                slot = np.full(len(words.hashes), len(known))
                if len(known):
                    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                    slot = np.where(known[at] == words.hashes, at, slot)
                found += [number(slot[second], words.grams(2)[second - 1]), distinct(number(np.full(len(slot), len(known) + 1), words.hashes))]
                rows += len(second)
                if rows > 1 << 21:
                    found, rows = [_unite(found)], 0
                    if len(found[0]) > 1 << 22:
                        yield from deal(found.pop())
        yield from deal(_unite(found))

    def deal(every: np.ndarray) -> Iterator[pa.RecordBatch]:
        # A run at a time: the copies made here then stay small beside the numbers themselves.
        for at in range(0, max(len(every), 1), 1 << 20):
            found = every[at : at + (1 << 20)]
            slot = found >> bits
            part = (np.where(slot < len(known), slot, found) % np.uint64(PARTS)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(PARTS + 1))
            found = found[order]
            packed = [found[i:j].view(np.uint8).reshape(-1, 8).T.tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), pa.array(packed, pa.binary())], names=["part", "pairs"])

    return contexts


def _count_contexts(slots: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Different numbers of each slot; equal numbers come to one task."""
    bits = np.uint64(64 - slots.bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for packed in batch.column(1):
                found.append(np.frombuffer(packed.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel())
                size += len(found[-1])
                if size > max(len(found[0]), 1 << 20):
                    found, size = [_unite(found)], 0
        slot, counts = np.unique(_unite(found) >> bits, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(counts.astype(np.int64))], names=["slot", "contexts"])

    return count


def count_contexts(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """Different left neighbours, over all texts, of each word of ``known``; then of all words, and the number of words."""
    pairs = docs.select("text").mapInArrow(_list_contexts(known), "part int, pairs binary")
    found = pairs.repartition("part").mapInArrow(_count_contexts(len(known) + 2), "slot int, contexts long").toPandas()
    counts = np.bincount(found["slot"].to_numpy(int), found["contexts"], len(known) + 2)
    counts[-2] = counts[:-1].sum()
    return counts


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 11) -> Model:
    """Fit the models to labelled documents and all documents' word contexts.

    ``labels`` has ``doc_id, label`` (1: toxic).  A third of the sample is kept
    from the counts and calibrates the score.  The driver gets the words and
    word pairs of the other two thirds, whatever the size of the corpus.
    """
    sample = sample_labelled(docs, labels, sample_docs, seed)
    spare = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(3)) == 0
    counted = sample.where(~spare).select("text", "label").mapInArrow(_count_labelled, "size int, term long, head long, n0 long, n1 long")
    terms = counted.groupBy("size", "term").agg(F.first("head").alias("head"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    texts = sample.where(~spare).agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    terms = store(terms.select("size", "term", "head", F.col("n0").cast("int"), F.col("n1").cast("int")), "terms")
    words, pairs = (_by_term(terms.where(F.col("size") == size).drop("size").toArrow()) for size in (1, 2))
    contexts = count_contexts(docs, words["term"])
    model = _estimate(words, pairs, contexts, np.array([texts.n - texts.toxic, texts.toxic], float))
    held = sample.where(spare).select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return model._replace(calibration=_calibrate(model, held))


def _by_term(table: pa.Table) -> dict[str, np.ndarray]:
    """Columns in the order of the unsigned hashes in ``term``; ``count`` has those of both classes."""
    column = lambda name: table.column(name).to_numpy()
    order = np.argsort(column("term").view(np.uint64)).astype(np.int32)
    term, head = (column(name)[order].view(np.uint64) for name in ("term", "head"))
    return {"term": term, "head": head, "count": np.stack([column("n0")[order], column("n1")[order]], axis=1)}


def _own_share(count: np.ndarray, expected: Callable[[slice], np.ndarray]) -> np.ndarray:
    """How likely each term's rate differs between the classes, from its number of texts in each.

    Under a common rate a term's texts divide as ``expected`` (shares of the
    classes); otherwise any division is as likely.  How many terms differ is
    fitted to them all.
    """
    odds = np.zeros(len(count), np.float32)
    logs = np.r_[0.0, np.cumsum(np.log(np.arange(1, count.sum(axis=1).max(initial=0) + 2)))]
    for part in _slices(len(count)):
        n = count[part]
        differs = logs[n].sum(axis=1) - logs[n.sum(axis=1) + 1] - (n * np.log(np.maximum(expected(part), 1e-9))).sum(axis=1)
        odds[part] = np.exp(np.clip(differs, -80, 80))
    share = 0.01
    for _ in range(50 if len(odds) else 0):
        mean = sum((share * odds[part] / (share * odds[part] + (1 - share))).sum(dtype=float) for part in _slices(len(odds))) / len(odds)
        share = min(max(mean, 1e-9), 0.5)
    return share * odds / (share * odds + (1 - share))


def _slices(count: int) -> list[slice]:
    return [slice(i, i + (1 << 18)) for i in range(0, count, 1 << 18)]


def _estimate(words: dict[str, np.ndarray], pairs: dict[str, np.ndarray], contexts: np.ndarray, texts: np.ndarray) -> Model:
    """``words`` and ``pairs`` come from :func:`_by_term`, ``contexts`` from :func:`count_contexts`."""
    *known, everything, kinds = contexts
    total = max(everything + kinds, 1)
    shared = ((np.array(known) + 1) / total)[:, None]
    unknown = (max(everything - sum(known), 0) / max(kinds - len(known), 1) + 1) / total
    keys, count = words["term"], words["count"]
    usual = texts / max(texts.sum(), 1)
    own = (1 - SHARED) * _own_share(count, lambda part: usual)[:, None]
    chance = own * np.maximum(count - DISCOUNT, 0) / np.maximum(count.sum(axis=0), 1) + (1 - own) * shared

    heads, pair = np.searchsorted(keys, pairs["head"]).astype(np.int32), pairs["count"]
    followed = np.stack([np.bincount(heads, pair[:, kind], len(keys)) for kind in (0, 1)], axis=1)
    both = followed.sum(axis=1)
    expected = (followed + usual) / (both + 1)[:, None]
    own = (1 - SHARED) * _own_share(pair, lambda part: expected[heads[part]])
    pair_chance = np.zeros((len(pair), 3), np.float32)
    for part in _slices(len(pair)):
        n, head = pair[part], heads[part]
        pair_chance[part, :2] = own[part, None] * np.maximum(n - DISCOUNT, 0) / np.maximum(expected[head] * both[head][:, None], 1e-9)
        pair_chance[part, 2] = (1 - own[part]) * (n.sum(axis=1) - DISCOUNT) / both[head]
    backoff = np.where(both > 0, DISCOUNT * np.bincount(heads, minlength=len(keys)) / np.maximum(both, 1), 1.0)
    return Model(keys, chance, backoff, pairs["term"], pair_chance, unknown, np.array([1.0, 0.0]))


def _calibrate(model: Model, held: pa.Table) -> np.ndarray:
    """Slope and intercept that turn the mean ratio into a probability, both classes weighing the same."""
    labels = np.asarray(held.column("label")).astype(float)
    if not 0 < labels.sum() < len(labels):
        return np.array([1.0, 0.0])
    raw = model.raw(held.column("text").combine_chunks())
    scale = raw.std() or 1.0
    share = labels.mean()
    slope, intercept = fit_logistic(raw[:, None] / scale, labels, np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)))
    return np.array([slope / scale, intercept])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher: likelier toxic) to ``docs``, learnt from ``labels``.

    Whole texts are scored.  Null texts and texts without words get the score of a
    text that speaks for neither class.  Without labels of both classes the
    score only compares likelihoods, uncalibrated.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    names = [name for name in docs.columns if name != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.score(batch.column(names.index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, "toxicity"])

    kept = docs.select(*names)
    return kept.mapInArrow(score, kept.withColumn("toxicity", F.lit(0.0)).schema)
