"""Vectorised words, lines and hashes of Arrow text columns.

The text operators look at every word of every document.  Instead of building
Python strings, these helpers work on the UTF-8 bytes of an Arrow column with
numpy: a word is a pair of byte offsets and a 64-bit hash, taken from prefix
sums of a polynomial hash, so hashing any byte range costs two lookups.

Hashes of equal byte strings are equal in every process; different strings
collide with a probability of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_U = np.uint64
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_TABLE = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, dtype=_U)
_FOLDED = _TABLE.copy()
_FOLDED[65:91] = _TABLE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = SPACE.copy()
PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_powers: dict[str, np.ndarray] = {}


class Chunk(NamedTuple):
    """Some rows of a text column: their UTF-8 bytes and ``len(rows) + 1`` offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: byte range, row within the chunk, and hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column in runs of whole rows of about ``size`` bytes; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, n)
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _power(kind: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, _U)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have[:n]


class ByteHash:
    """Hashes of any byte ranges of ``data``; ``fold`` makes A-Z equal to a-z."""

    def __init__(self, data: np.ndarray, fold: bool) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, _U)
        np.cumsum((_FOLDED if fold else _TABLE)[data] * _power("up", _BASE, n), out=self.sums[1:])
        self.inverse = _power("down", pow(_BASE, -1, 2**64), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(_U))


def rows_of(offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The row that holds each byte position (ascending positions)."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(at, offsets)))


def words(chunk: Chunk, fold: bool = True, hashes: ByteHash | None = None,
          between: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes not marked in ``between``: by default white space
    (space, tab, line feed, VT, FF, CR); PUNCTUATION adds ASCII punctuation."""
    solid = ~between[chunk.data]
    n = len(solid)
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:] = ~solid[:-1]
    after[:-1] = ~solid[1:]
    start = np.flatnonzero(solid & (before | edge[:-1]))
    end = np.flatnonzero(solid & (after | edge[1:])) + 1
    hashes = hashes or ByteHash(chunk.data, fold)
    return Words(start, end, rows_of(chunk.offsets, start), hashes.of(start, end))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in ascending order, where one of each is, and the place of every key among them."""
    order = np.argsort(keys)
    ascending = keys[order]
    first = np.append(True, ascending[1:] != ascending[:-1])[: len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(first) - 1
    return ascending[first], order[first], place


def windows(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word and hash of each run of ``k`` words inside one row."""
    n = len(w.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    h = np.zeros(n, _U)
    for i in range(k):
        h = h * _U(_BASE) + w.hash[i : i + n]
    at = np.flatnonzero(w.row[:n] == w.row[k - 1 :])
    return at, mix(h[at])


def shingle_sets(chunk: Chunk, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles of each row: sorted hashes, and where each row's begin.

    A-Z count as a-z.  A row of fewer than ``k`` words has one shingle, all its
    words; a row without words has none.
    """
    w = words(chunk)
    n_rows = len(chunk.offsets) - 1
    at, h = windows(w, k)
    row = w.row[at]
    per_row = np.bincount(w.row, minlength=n_rows)
    short = np.flatnonzero((per_row > 0) & (per_row < k))
    if len(short):
        first = np.searchsorted(w.row, short)
        whole = [mix(w.hash[a : a + n]).sum(dtype=_U) + _U(n) if n == 1 else _sequence(w.hash[a : a + n])
                 for a, n in zip(first, per_row[short], strict=True)]
        row = np.concatenate([row, short])
        h = np.concatenate([h, np.array(whole, _U)])
        order = np.argsort(row, kind="stable")
        row, h = row[order], h[order]
    cuts = np.searchsorted(row, np.arange(n_rows + 1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        h[a:b].sort()
    keep = np.ones(len(h), bool)
    keep[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return h[keep], np.searchsorted(row[keep], np.arange(n_rows + 1))


def _sequence(hashes: np.ndarray) -> np.uint64:
    total = np.zeros(1, _U)
    for x in hashes:
        total = total * _U(_BASE) + x
    return mix(total + _U(len(hashes)))[0]


def sums_by(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring cuts (0 for an empty run)."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[cuts[1:]] - total[cuts[:-1]]
