"""Words and word sequences of Arrow text columns as 64-bit hashes, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are hashed straight from the column's buffer,
a few at a time, so memory does not depend on how long a batch or a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
"""The same definition of a word as a regular expression."""

_PRIME = 2**31 - 1
_SMALL_SUM = 1 << 23
"""So many products of small values stay below 64 bits."""
_SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted different values; much faster than ``np.unique``, which hashes them first."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of each run, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


_BYTE = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of a hash base and of its inverse modulo the prime, grown on demand."""

    def __init__(self, base: int) -> None:
        self.bases = base, pow(base, -1, _PRIME)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < count:
            size = len(self.up)
            self.up, self.down = (
                np.r_[powers, _reduce(powers * np.uint64(pow(base, size, _PRIME)))]
                for powers, base in zip((self.up, self.down), self.bases, strict=True)
            )
        return self.up[:count], self.down[:count]


def _reduce(values: np.ndarray) -> np.ndarray:
    """Remainders modulo the prime, which is one less than a power of two."""
    for _ in range(2):
        values = (values & np.uint64(_PRIME)) + (values >> np.uint64(31))
    return np.where(values == _PRIME, np.uint64(0), values)


_POWERS = _Powers(1_220_703_125), _Powers(630_360_016)


def spans(values: np.ndarray, begin: np.ndarray, end: np.ndarray, small: bool = False) -> np.ndarray:
    """Hash of ``values[begin:end]`` for each pair of bounds, alike wherever the span lies.

    Two polynomials modulo a prime read 31 bits of each value each, so neither
    repetition nor length makes different spans meet.  Both read all of ``small``
    values, which are below 512.
    """
    both = np.zeros(len(begin), dtype=np.uint64)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    for half, powers in enumerate(_POWERS):
        up, down = powers.get(len(values) + 1)
        terms = (values if small else (values >> np.uint64(31 * half)) & np.uint64(_PRIME)) * up[:-1]
        if not small or len(values) > _SMALL_SUM:
            terms = (terms & np.uint64(_PRIME)) + (terms >> np.uint64(31))
        np.cumsum(terms, out=total[1:])
        both = (both << np.uint64(31)) | _reduce(_reduce(total[end] - total[begin]) * down[begin])
    return mix(both)


class Words(NamedTuple):
    """The words of consecutive texts: text ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    row: int
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    offset: int

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; a text's last ``size - 1`` mean nothing."""
        count = len(self.hashes)
        begin = np.arange(count)
        return spans(self.hashes, begin, np.minimum(begin + size, count))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of each text; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset :][: len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds.astype(np.int64)


def read_words(column: pa.Array, fold: bool = False, letters: bool = False) -> Iterator[Words]:
    """Hash the words of each text; ``fold`` reads A-Z as a-z.

    With ``letters``, every ASCII sign that is neither letter nor digit ends a word.

    ``row`` of each result is the position in the column of its first text, and
    ``offset`` that of its first byte in the column's buffer.
    """
    if not len(column):
        return
    data, bounds = text_buffer(column)
    table, gaps, first = _FOLDED if fold else _BYTE, _NO_LETTER if letters else _SPACE, 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + _SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        text, cuts = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        solid = ~gaps[text]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        inner = cuts[cuts < len(text)]
        opens[inner] = solid[inner]
        inner = inner[inner > 0]
        closes[inner - 1] = solid[inner - 1]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(first, spans(table[text], begin, end, small=True), begin, end, np.searchsorted(begin, cuts), text, int(bounds[first]))
        first = last
