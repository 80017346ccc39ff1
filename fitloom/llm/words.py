"""Words of whole texts as NumPy arrays, straight from Arrow string buffers.

A block of documents is tokenised in a handful of vectorised passes over its
UTF-8 bytes: no Python object is made for a word. Every word gets a 64-bit
key that depends on its bytes alone, so equal words have equal keys on every
machine, and a run of words is hashed from its words' keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPAN_BYTES = 1 << 19

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * _ODD
    x = (x ^ (x >> np.uint64(27))) * _STEP
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Words are runs of anything but ASCII white space.
SPACED_WORD = ~SPACE
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALNUM_WORD = np.zeros(256, bool)
ALNUM_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWERED = np.arange(256)
_LOWERED[0x41:0x5B] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWERED]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse modulo 2**64."""
    base = 0xD6E8FEB86659FD93
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def _keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    up, down = _powers(1 << max(20, len(data).bit_length()))
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    values *= up[: len(values)]
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64) * _MIX)


@dataclass
class Texts:
    """A block of texts: their bytes, and where each begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask holds for."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def span_keys(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit key of the bytes in each span, spans being in order; `lower`
        folds A-Z to a-z. Works on half a megabyte of text, or one span, at a
        time, as it needs twenty times the room."""
        keys = np.empty(len(start), np.uint64)
        cuts = np.append(np.searchsorted(start, np.arange(0, len(self.data), SPAN_BYTES)), len(start))
        for first, last in zip(cuts[:-1], cuts[1:]):
            if first < last:
                data = self.data[start[first] : end[last - 1]]
                keys[first:last] = _keys(data, start[first:last] - start[first], end[first:last] - start[first], lower)
        return keys

    def spans(self, inside: np.ndarray, cut: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every maximal run of bytes for which `inside`
        holds, runs ending where a text does and, given `cut`, between a byte
        of its first class and one of its second."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        if cut:
            here = np.flatnonzero(cut[0][self.data[:-1]] & cut[1][self.data[1:]] & inside[1:])
            after[here], before[here + 1] = False, False
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        before[filled] = False
        after[filled[1:] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


@dataclass
class Words:
    """The words of a block of texts, in order."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    #: Number of the first word of each text, and the count of all words.
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of every run of `size` words within one text."""
        n = len(self.key) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        key = np.zeros(n, np.uint64)
        for i in range(size):
            key = key * _ODD + self.key[i : i + n]
        owner = self.text_of
        at = np.flatnonzero(owner[:n] == owner[size - 1 :])
        return at, mix(key[at])


def texts_of(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column; null counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return Texts(bytes_, bounds - bounds[0])


def words_of(texts: Texts, word: np.ndarray = SPACED_WORD, lower: bool = False, cut: tuple | None = None) -> Words:
    """Split texts into words, `word` telling which bytes are part of one."""
    start, end = texts.spans(word[texts.data], cut)
    return Words(texts, start, end, texts.span_keys(start, end, lower), np.searchsorted(start, texts.bounds))


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces whose texts have about `limit` bytes, so memory
    is bounded by that or by the longest single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
