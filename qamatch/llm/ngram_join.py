"""Join documents whose sets of word n-grams are alike, by PartEnum signatures.

Sets are put in size bands, so that within a band a least Jaccard similarity
bounds the number of n-grams in which two sets may differ.  The n-gram domain is
cut into more parts than that bound, hence two similar sets agree on all of some
part.  A set's signatures are hashes of what it has in each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qamatch.llm.cells import map_cells, spread_pairs
from qamatch.llm.components import connected_components
from qamatch.llm.scratch import discard, store
from qamatch.llm.words import Words, distinct, mix, read_words

NGRAM_WORDS = 5
LEAST_PERCENT = 80
PAIR_ROWS = 32
"""Candidate groups up to this size are listed as pairs, larger ones compared in cells."""
PARITY_BITS = 1024
SPARE_PARTS = 4
"""Parts beyond half as many again as alike sets may differ in; short texts then have enough parts with n-grams."""


@cache
def band_edges(percent: int) -> np.ndarray:
    """Largest set size of each band; a set is never alike to one two bands away."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append((edges[-1] + 1) * 100 // percent)
    return np.array(edges)


def most_apart(size: int, percent: int) -> int:
    """N-grams that only one of two alike sets has, at most, if neither exceeds ``size``."""
    return 2 * size * (100 - percent) // (100 + percent)


def ngram_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    grams = words.grams(size)
    for begin, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True):
        if end - begin >= size:
            yield distinct(grams[begin : end - size + 1])
        elif end > begin:
            short = words.hashes[begin:end] * (np.arange(end - begin, dtype=np.uint64) * np.uint64(2) + np.uint64(3))
            yield mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - begin))
        else:
            yield grams[:0]


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's share of each part, for its own size band and the next.

    There are more parts than alike sets may differ in, by ``1 + spare``, so
    alike sets agree on more than ``spare`` parts.  Each set leaves out its
    ``spare`` lightest parts, which say little.  The heaviest part that two alike
    sets agree on outweighs ``spare`` others in both, so both keep it.
    """
    edges = band_edges(percent)
    band, out = int(np.searchsorted(edges, len(grams))), []
    sums = np.r_[np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64)]
    for level in (band, band + 1):
        apart = most_apart(int(edges[level]), percent)
        spare = (apart + 1) // 2 + SPARE_PARTS if apart else 0
        parts = apart + 1 + spare
        cuts = np.searchsorted(grams, _part_edges(parts))
        values = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.uint64(level << 32) + np.arange(parts, dtype=np.uint64))
        weight = (np.diff(cuts).astype(np.uint64) << np.uint64(40)) + (values >> np.uint64(24))
        out.append(values[np.argpartition(weight, spare)[spare:]])
    return np.concatenate(out)


@cache
def _part_edges(parts: int) -> np.ndarray:
    """Bounds of equal ranges of the hash domain."""
    inner = [(i << 64) // parts for i in range(parts)]
    return np.array([*inner, 2**64 - 1], dtype=np.uint64)


def parity(grams: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` ranges of the hash domain, whether a set has an odd number of n-grams there.

    Two sets differ in at least as many n-grams as their parities differ in bits.
    """
    slots = (grams >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64)))


def _alike(shared, one, other, percent):
    return 100 * shared >= percent * (one + other - shared)


def _compare(percent: int):
    """Links within a cell that tie its sets together; sets that are tied already are not compared."""

    def tie_sets(ids: np.ndarray, sets: list[np.ndarray], marks: np.ndarray, blocks: np.ndarray | None) -> list[tuple]:
        sizes, root, links = np.array([len(s) for s in sets]), np.arange(len(ids)), []
        for i in range(1, len(ids)):
            apart = np.bitwise_count(marks[:i] ^ marks[i]).sum(axis=1, dtype=np.int64)
            maybe = apart * (100 + percent) <= (sizes[:i] + sizes[i]) * (100 - percent)
            if blocks is not None:
                maybe &= blocks[:i] != blocks[i]
            near = np.flatnonzero(maybe)
            for j in near[np.argsort(apart[near], kind="stable")].tolist():
                if root[j] != root[i] and _alike(
                    len(np.intersect1d(sets[i], sets[j], assume_unique=True)), sizes[i], sizes[j], percent
                ):
                    links.append((ids[i], ids[j]))
                    root[root == root[i]] = root[j]
        return links

    def work(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        ids, block, low, high = (np.asarray(table.column(c)) for c in ("id", "block", "low", "high"))
        lists = table.column("grams").combine_chunks()
        values, cuts = np.asarray(lists.flatten()), np.r_[0, np.cumsum(np.asarray(lists.value_lengths()))]
        # Unsigned, as numpy counts the bits of a negative number's absolute value.
        marks = np.asarray(table.column("parity").combine_chunks().flatten()).view(np.uint64).reshape(len(ids), -1)
        links = []
        for begin, end in zip(bounds.tolist(), [*bounds[1:].tolist(), len(ids)], strict=True):
            sets = [values[cuts[i] : cuts[i + 1]] for i in range(begin, end)]
            blocks = block[begin:end] if low[begin] != high[begin] else None
            links += tie_sets(ids[begin:end], sets, marks[begin:end], blocks)
        one, other = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(other, pa.int64())})

    return work


def join_similar(docs: DataFrame, ngram: int = NGRAM_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents by links of at least ``percent`` % Jaccard similarity of their word n-grams.

    Returns ``doc_id, n_shingles, component_id`` for every row of ``docs``:
    the size of its set and the smallest ``doc_id`` reachable by links.  A-Z count
    as a-z.  A text of fewer words than ``ngram`` is a single n-gram; null texts
    and texts without words are empty and linked with nothing.  Equal sets are
    compared once.  ``doc_id`` must be a whole number and not null.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(1), fold=True):
                sets = list(ngram_sets(words, ngram))
                keys = np.array([mix(mix(s + np.uint64(1)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(s)))[0] for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.row, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys.view(np.int64)),
                        _lists([parity(s) for s in sets]),
                        _lists([signatures(s, percent) if len(s) else s for s in sets]),
                    ],
                    names=["doc_id", "n", "key", "parity", "signatures"],
                )

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column(1), fold=True):
                sets = list(ngram_sets(words, ngram))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(sets)), _lists(sets), _lists([parity(s) for s in sets])],
                    names=["id", "grams", "parity"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = store(
        texts.mapInArrow(describe, "doc_id long, n long, key long, parity array<long>, signatures array<long>"), "ngram-sets"
    )
    sets = store(described.drop("signatures"), "ngram-keys")
    by_signature = Window.partitionBy("signature")
    shared = described.select("key", F.explode("signatures").alias("signature")).withColumns(
        {"least": F.min("key").over(by_signature), "most": F.max("key").over(by_signature)}
    )
    shared = store(shared.where("least < most").select("signature", "key").distinct(), "candidates")
    discard(docs.sparkSession, described)

    marks = [F.bit_xor(F.xxhash64("key", F.lit(seed))).alias(f"mark{seed}") for seed in (1, 2)]
    groups = shared.groupBy("signature").agg(F.count("*").alias("members"), *marks)
    groups = groups.groupBy("members", "mark1", "mark2").agg(F.min("signature").alias("signature"))
    shared = shared.join(groups.select("signature", "members"), "signature")
    known = sets.join(shared.select("key").distinct(), "key").groupBy("key").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("parity").alias("parity")
    )
    known = store(known, "candidate-sets")
    members = store(shared.join(known.select("key", "id"), "key").select("signature", "members", "id"), "members")

    small = members.where(F.col("members") <= PAIR_ROWS)
    pairs = small.select("signature", F.col("id").alias("a")).join(small.select("signature", F.col("id").alias("b")), "signature")
    pairs = pairs.where("a < b").select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(known.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("parity").alias(f"parity_{end}")), end)
    apart = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    pairs = pairs.where(apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
    pairs = store(pairs.select("a", "b", "n_a", "n_b"), "pairs")
    large = members.where(F.col("members") > PAIR_ROWS)

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(large.select("id")).distinct()
    grams = store(texts.join(wanted, "doc_id", "left_semi").mapInArrow(list_grams, "id long, grams array<long>, parity array<long>"), "ngrams")
    for end in ("a", "b"):
        pairs = pairs.join(grams.select(F.col("id").alias(end), F.col("grams").alias(f"grams_{end}")), end)
    shared_grams = F.size(F.array_intersect("grams_a", "grams_b"))
    links = pairs.where(_alike(shared_grams, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    cells = spread_pairs(large.select("signature", "id"), "signature", "id").join(grams, "id")
    links = links.unionByName(map_cells(cells, "signature", _compare(percent), "a long, b long"))

    components = connected_components(links).withColumnRenamed("node", "id")
    firsts = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("id")).join(components, "id", "left")
    firsts = firsts.select("key", F.coalesce("component", "id").alias("component"))
    empty = F.col("n") == 0
    return sets.join(firsts, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(empty, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
    )
