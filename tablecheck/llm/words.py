"""Splitting whole columns of text into words and hashing them, in numpy.

An Arrow string column already holds its texts as one run of UTF-8 bytes.  The functions
here work on that run: they find every word of a batch of documents with a few array
operations and give each word a 64-bit hash, so that later steps compare numbers.

Two different words share a hash with a probability of about 2**-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word: the space and the five ASCII line and tab controls.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that end an alphanumeric word: every ASCII byte but digits and letters.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE = 0xD1342543DE82EF95

#: Texts are handled in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 2 << 20


@dataclass
class Words:
    """The words of some consecutive documents.

    ``hashes[bounds[i]:bounds[i + 1]]`` are those of document ``first + i``; ``starts`` and
    ``ends`` are their byte positions in ``data``, where the document begins at ``begins[i]``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    begins: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Splitter:
    """Splits string columns into hashed words; keeps its power tables between batches."""

    def __init__(self, breaks: np.ndarray = WHITESPACE, lower: bool = True):
        self.breaks, self.lower = breaks, lower
        self._up = self._down = np.ones(0, dtype=np.uint64)

    def _tables(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self._up, self._down

    def split(self, texts: pa.Array) -> Iterator[Words]:
        """The words of each run of documents, in order.  A null text has none."""
        for first, data, bounds in runs(texts):
            yield self._words(first, LOWER[data] if self.lower else data, bounds)

    def _words(self, first: int, data: np.ndarray, bounds: np.ndarray) -> Words:
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        np.logical_not(self.breaks[data], out=inside[1:-1])
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # A document's edge also ends a word.
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < n)]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = self._tables(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * down[starts])
        return Words(first, np.searchsorted(starts, bounds), hashes, starts, stops, data, bounds[:-1])


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of consecutive texts or binaries of about RUN_BYTES in all."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words; none if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= np.uint64(_SHINGLE)
        out += hashes[k : k + n]
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, cut so that each piece holds about RUN_BYTES of text."""
    for first, _, bounds in runs(batch.column(column)):
        yield batch.slice(first, len(bounds) - 1)
