"""Words of many texts at once, as flat numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
Each word gets a 64-bit hash from prefix sums of ``byte code * BASE ** position``:
a difference of two prefix sums, divided by ``BASE ** start``, depends on the
word's bytes alone. All arithmetic wraps at 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(BASE, -1, 1 << 64)
#: A random 64-bit code for each byte value.
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, wrapped at 2**64; kept for the next call."""
    known = _powers.setdefault(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column's texts one after another, and where each begins (and the last ends)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a run of documents: byte ranges, hashes, and the first word of each document."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def __post_init__(self) -> None:
        self.hashes = self.starts_hashed(1 << 40)

    def starts_hashed(self, most: int) -> np.ndarray:
        """A hash of each word's first ``most`` bytes."""
        end = np.minimum(self.end, self.begin + most)
        return mix((self.sums[end] - self.sums[self.begin]) * powers(_INVERSE, len(self.sums))[self.begin])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def words_of(column: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Find and hash the words of each text; ``lower`` maps A-Z to a-z first. A null text has no words.

    With ``letters``, words are runs of letters and characters beyond ASCII instead,
    and the Latin capitals with accents are lowered too.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    if letters and lower:
        accented = np.zeros(n, bool)
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        data[accented] += 32
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = _LETTER[data] if letters else ~_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # two neighbouring texts have no space between them
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts[edges] |= inside[edges + 1]
    stops[edges - 1] |= inside[edges]
    begin, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(BASE, n), out=sums[1:])
    return Words(data, begin, end, np.searchsorted(begin, offsets), sums)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether they all lie in its document."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(BASE, n), out=sums[1:])
    whole = np.zeros(n, bool)
    last = np.repeat(words.first[1:], words.counts)
    whole[:] = np.arange(n) + length <= last
    stop = np.minimum(np.arange(n) + length, n)
    return mix((sums[stop] - sums[:-1]) * powers(_INVERSE, n + 1)[:n] + np.uint64(length)), whole


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, one whole text at least."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    part = np.cumsum(sizes) // most_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)
