"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised and cut at multiples of the sequence length, which
gives full pieces and one shorter rest per document.  The rests share
sequences: for each sequence a subset-sum search over the lengths still left
finds the multiset that leaves the least slack (minimum bin slack).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qamatch.llm.scratch import store
from qamatch.llm.words import ragged, read_words, text_buffer

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_ROWS = 4096
"""Pieces that are packed together in one task call."""

_CACHED_CHUNKS = 1_500_000
_CACHED_PARTS = 200_000
_LATIN = regex.compile(r"[\x21-\x7e\xa1-\u024f]+")


class WordEncoder:
    """Ids of white-space-free chunks, each distinct chunk encoded once.

    For tokenizers that lower-case, drop white space and split words by the
    pattern of their file.  Chunks of Latin characters are split here and only
    their parts go to the model; any other chunk takes the tokenizer's full
    path, and so does every chunk that could hold a special token.  Ids are kept
    by the chunk's hash in flat arrays, which start anew once full.
    """

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.clear()

    def clear(self) -> None:
        self.part: dict[str, list[int]] = {}
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def lookup(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``self.ids`` and length of each chunk's ids."""
        values, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _CACHED_CHUNKS:
            self.clear()
        at = np.searchsorted(self.hashes, values)
        new = np.flatnonzero(~np.isin(values, self.hashes, assume_unique=True))
        if len(new):
            text = data.tobytes()
            spans = zip(begin[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            encoded = [self.encode(text[i:j].decode("utf-8", "replace")) for i, j in spans]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))]
            self.hashes = np.insert(self.hashes, at[new], values[new])
            self.starts = np.insert(self.starts, at[new], starts)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            at = np.searchsorted(self.hashes, values)
        return self.starts[at][back], self.lengths[at][back]

    def encode(self, chunk: str) -> list[int]:
        if chunk.isascii():
            if "<|" in chunk or not chunk.isprintable():
                return self.whole.encode(chunk, add_special_tokens=False).ids
            chunk = chunk.lower()
            if chunk.isalpha():
                return self.model_ids(chunk)
            if chunk[:-1].isalpha():
                return self.model_ids(chunk[:-1]) + self.model_ids(chunk[-1])
        elif "<|" in chunk or not _LATIN.fullmatch(chunk):
            return self.whole.encode(chunk, add_special_tokens=False).ids
        else:
            chunk = unicodedata.normalize("NFC", chunk).lower()
        return [i for part in self.split.findall(chunk) for i in self.model_ids(part)]

    def model_ids(self, part: str) -> list[int]:
        known = self.part.get(part)
        if known is None:
            if len(self.part) >= _CACHED_PARTS:
                self.part.clear()
            spelt = part if part.isascii() else "".join(map(_BYTE_LETTERS.__getitem__, part.encode()))
            known = self.part[part] = [token.id for token in self.whole.model.tokenize(spelt)]
        return known


def _byte_letters() -> list[str]:
    """Printable stand-in of each byte: itself where Latin-1 prints it, else the next free letter from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


_BYTE_LETTERS = _byte_letters()
_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``size``.

    Returns ``doc_id, start, length, doc_tokens, ids``: ``ids`` holds the
    piece's token ids as little-endian unsigned 32-bit numbers.  Each document
    ends with the id ``END_ID``, so null and empty texts are one token long.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                yield _pieces(encoder, batch.slice(at, 1000), size)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _pieces(encoder: WordEncoder, batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    parts = list(read_words(batch.column(1), fold=True))
    hashes = np.concatenate([words.hashes for words in parts])
    begin, end = (np.concatenate([getattr(words, name) + words.offset for words in parts]) for name in ("begin", "end"))
    starts, lengths = encoder.lookup(hashes, begin, end, text_buffer(batch.column(1))[0])
    tokens = encoder.ids[ragged(starts, lengths)]
    words_before = np.r_[0, np.cumsum(np.concatenate([np.diff(words.rows) for words in parts]))]
    ends = np.r_[0, np.cumsum(lengths)][words_before]
    rows: list[tuple] = []
    for doc_id, begin, end in zip(batch.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        ids = np.append(tokens[begin:end], np.uint32(END_ID)).astype("<u4")
        rows += [
            (doc_id, start, len(ids[start : start + size]), len(ids), ids[start : start + size].tobytes())
            for start in range(0, len(ids), size)
        ]
    names = ("doc_id", "start", "length", "doc_tokens")
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays(
        [*(pa.array(column, pa.int64()) for column in columns[:4]), pa.array(columns[4], pa.binary())],
        names=[*names, "ids"],
    )


def least_slack(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, drawn from ``counts``, whose sum comes closest to ``room`` from below.

    Sums are the set bits of one integer.  Each step allows one more batch of
    equal lengths (1, 2, 4, ... copies) and keeps the bits before it, from which
    the counts are read backwards.
    """
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(copies, left)
            steps.append((reached, length, take))
            reached |= reached << length * take & mask
            left, copies = left - take, copies * 2
    total, used = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def fill_sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, so that no sequence exceeds ``size``."""
    order = np.argsort(lengths, kind="stable")
    values, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
    at = dict(zip(values.tolist(), first.tolist(), strict=True))
    left = dict(zip(values.tolist(), count.tolist(), strict=True))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while left:
        longest = max(left)
        rest = {k: v - (k == longest) for k, v in left.items() if v > (k == longest)}
        used = least_slack(rest, size - longest)
        used[longest] = used.get(longest, 0) + 1
        for _ in range(min(left[k] // v for k, v in used.items())):
            position = 0
            for length, copies in used.items():
                for piece in order[at[length] : at[length] + copies]:
                    sequence[piece], offset[piece] = number, position
                    position += length
                at[length] += copies
                left[length] -= copies
            number += 1
        left = {k: v for k, v in left.items() if v}
    return sequence, offset


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place pieces in sequences: adds ``sequence_id`` and ``offset`` and keeps every other column.

    ``pieces`` has ``doc_id, start, length`` with ``1 <= length <= size``.
    Pieces are dealt by hash into groups of about ``group_rows``, which are
    packed independently.  Within a sequence the offsets leave no gap.  An empty
    table gives an empty result.
    """
    pieces = store(pieces, "pieces")
    groups = -(-pieces.count() // group_rows) or 1
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = fill_sequences(table.column("length").to_numpy(), size)
        group = table.column("_group")[0].as_py()
        table = table.drop_columns(["_group"])
        return table.append_column("sequence_id", pa.array(sequence + (group << 32))).append_column(
            "offset", pa.array(offset)
        )

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)
