"""Quality scores from a byte-level convolutional network in numpy.

Every byte is a small learned vector, plus one number that tells whether it
repeats the byte at the same place of the word before.  Learned filters read
overlapping chunks that cover the whole text, the strongest response of each
filter is kept, and a logistic unit combines these into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qamatch.llm.labelled import sample_labelled
from qamatch.llm.words import ragged, text_buffer

SAMPLE_DOCS = 1500
"""Labelled documents per class that the network is trained on, at most."""
STEP, BLOCKS, CHANNELS, FILTERS = 8, 4, 8, 16
"""A chunk starts every ``STEP`` bytes and is ``BLOCKS`` steps long."""
EPOCHS, BATCH_DOCS, RATE = 15, 32, 0.01
_SLICE_BYTES = 1 << 18


class Network(NamedTuple):
    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray


def _start(seed: int) -> Network:
    draw = np.random.default_rng(seed)
    shapes = ((256, CHANNELS - 1), (STEP * CHANNELS, BLOCKS * FILTERS), (FILTERS,), (FILTERS + 1,))
    scales = (0.5, (STEP * CHANNELS * BLOCKS) ** -0.5, 0.0, 0.3)
    return Network(*((draw.standard_normal(shape) * scale).astype(np.float32) for shape, scale in zip(shapes, scales, strict=True)))


def _layout(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with zeros after each text, repeat marks, and the first chunk of each text."""
    lengths = np.diff(bounds)
    room = np.maximum(-(-lengths // STEP), 1) * STEP + (BLOCKS - 1) * STEP
    begin = np.cumsum(room) - room
    text = np.zeros(room.sum(), np.uint8)
    text[ragged(begin, lengths)] = data[bounds[0] : bounds[-1]]
    gap = (text == 0x20) | (text == 0x0A) | (text == 0)
    starts = np.flatnonzero(np.r_[True, gap[:-1] & ~gap[1:]])
    lengths = np.diff(np.r_[starts, len(text)])
    back = np.repeat(np.r_[0, lengths[:-1]], lengths)
    place = np.arange(len(text))
    repeats = (text == text[place - back]) & (back > 0) & (text != 0)
    return text, repeats, begin // STEP


def _respond(net: Network, text: np.ndarray, repeats: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Response of each filter to each chunk; chunks that run into the next text get none."""
    signal = np.empty((len(text), CHANNELS), np.float32)
    signal[:, :-1] = net.letters[text]
    signal[:, -1] = repeats
    parts = signal.reshape(-1, STEP * CHANNELS) @ net.filters
    chunks = len(parts)
    response = np.full((chunks, FILTERS), -np.inf, np.float32)
    response[: chunks - BLOCKS + 1] = sum(
        parts[block : chunks - BLOCKS + 1 + block, block * FILTERS : (block + 1) * FILTERS] for block in range(BLOCKS)
    )
    ends = np.r_[first[1:], chunks]
    for back in range(1, BLOCKS):
        response[ends - back] = -np.inf
    return response + net.bias


def predict(net: Network, column: pa.Array) -> np.ndarray:
    """Probability of each text, a few texts at a time."""
    data, bounds = text_buffer(column)
    scores, first = np.zeros(len(column)), 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + _SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        text, repeats, starts = _layout(data, bounds[first : last + 1])
        best = np.maximum(np.maximum.reduceat(_respond(net, text, repeats, starts), starts), 0)
        scores[first:last] = 1 / (1 + np.exp(-np.clip(best @ net.output[:-1] + net.output[-1], -30, 30)))
        first = last
    return scores


def _slopes(net: Network, column: pa.Array, labels: np.ndarray, weights: np.ndarray) -> Network:
    """Gradient of the weighted log loss; only each filter's strongest chunk has a part in it."""
    data, bounds = text_buffer(column)
    text, repeats, first = _layout(data, bounds)
    response = _respond(net, text, repeats, first)
    ends = np.r_[first[1:], len(response)]
    chunk = np.array([begin + response[begin:end].argmax(axis=0) for begin, end in zip(first, ends, strict=True)])
    best = np.take_along_axis(response, chunk, axis=0)
    active = np.maximum(best, 0)
    error = weights * (1 / (1 + np.exp(-np.clip(active @ net.output[:-1] + net.output[-1], -30, 30))) - labels) / len(labels)
    output = np.r_[error @ active, error.sum()]
    deep = error[:, None] * net.output[:-1] * (best > 0)
    places = chunk[:, :, None] * STEP + np.arange(BLOCKS * STEP)
    signal = np.concatenate([net.letters[text[places]], repeats[places][..., None]], axis=-1)
    by_filter = np.einsum("df,dfpc->fpc", deep, signal).reshape(FILTERS, BLOCKS, STEP * CHANNELS)
    own = net.filters.reshape(STEP, CHANNELS, BLOCKS, FILTERS).transpose(3, 2, 0, 1).reshape(FILTERS, BLOCKS * STEP, CHANNELS)
    letters = np.zeros_like(net.letters)
    np.add.at(letters, text[places], deep[:, :, None, None] * own[None, :, :, :-1])
    return Network(letters, by_filter.transpose(2, 1, 0).reshape(STEP * CHANNELS, BLOCKS * FILTERS), deep.sum(axis=0), output)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> Network:
    """Fit the network by Adam; both classes weigh the same.  One class only gives a flat 0.5."""
    net, share = _start(seed), labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return net._replace(output=np.zeros_like(net.output))
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    mean, square, draw, step = [0.0] * 4, [0.0] * 4, np.random.default_rng(seed), 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(labels))
        for rows in np.array_split(order, -(-len(order) // BATCH_DOCS)):
            step, rate, values = step + 1, RATE * (1 - epoch / EPOCHS), []
            for i, slope in enumerate(_slopes(net, texts.take(pa.array(rows)), labels[rows], weights[rows])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                move = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
                values.append((net[i] - rate * move).astype(np.float32))
            net = Network(*values)
    return net


def score_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 5) -> DataFrame:
    """Add ``quality`` (0 to 1, higher: likelier good) to ``docs``, learnt from ``labels``.

    ``labels`` has ``doc_id, label`` (1: good).  The driver trains on at most
    ``sample_docs`` texts per class; whole texts are scored.  Null texts count as
    empty, and all empty texts have the same score.
    """
    sample = sample_labelled(docs, labels, sample_docs, seed).select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    net = train(sample.column("text").combine_chunks(), np.asarray(sample.column("label")).astype(float), seed)
    names = [name for name in docs.columns if name != "quality"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(predict(net, batch.column(names.index("text"))))], names=[*names, "quality"]
            )

    kept = docs.select(*names)
    return kept.mapInArrow(score, kept.withColumn("quality", F.lit(0.0)).schema)
