"""Encode many texts by encoding each distinct chunk of them once.

Texts are cut where their tokenizer can never join two characters, mostly
between words. The ids of a text are then those of its chunks one after
another, and a word that a corpus repeats a million times is encoded once in
each worker process.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fleetwatch.llm.words import _CODES, _INVERSE, BASE, mix, powers, text_bytes

#: Encodes chunks, given as one byte array and bounds; returns all ids and how many each chunk has.
Encoder = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Tells for each byte of a text whether a chunk may begin there.
Cutter = Callable[[np.ndarray], np.ndarray]


def gather(values: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[b : b + n]`` for each (b, n), one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(begin - before, sizes) + np.arange(int(sizes.sum()))]


class ChunkCache:
    """Ids of the chunks seen so far in this process, up to ``most`` chunks at a time.

    Each place of a text that ``whole`` matches is a chunk of its own.
    """

    def __init__(self, cut: Cutter, encode: Encoder, most: int = 600_000, whole: re.Pattern[bytes] | None = None):
        self.cut, self.encode, self.most, self.whole = cut, encode, most, whole
        self.clear()

    def clear(self) -> None:
        self.row: dict[int, int] = {}
        self.ids, self.begin, self.sizes = np.zeros(1 << 16, np.int32), np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.used = 0

    def _append(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        rows, n = len(self.row), len(sizes)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while rows + n > len(self.begin):
            self.begin, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begin, self.sizes))
        self.ids[self.used : self.used + len(ids)] = ids
        self.begin[rows : rows + n] = self.used + np.cumsum(sizes) - sizes
        self.sizes[rows : rows + n] = sizes
        self.used += len(ids)

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and where each text's begin (and the last end)."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = self.cut(data)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) if self.whole else ():
            for found in self.whole.finditer(data, a, b):
                cut[found.start() : found.end()] = False
                cut[[found.start(), *([found.end()] if found.end() < b else [])]] = True
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(BASE, len(data)), out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * powers(_INVERSE, len(data))[begin])
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.row) + len(distinct) > self.most:
            self.clear()
        keys = distinct.tolist()
        new = np.array([i for i, k in enumerate(keys) if k not in self.row], np.int64)
        if len(new):
            self._append(*self.encode(data, begin[at[new]], end[at[new]]))
            self.row.update(zip(distinct[new].tolist(), range(len(self.row), len(self.row) + len(new))))
        rows = np.fromiter(map(self.row.__getitem__, keys), np.int64, len(keys))[which]
        sizes = self.sizes[rows]
        total = np.append(0, np.cumsum(sizes))
        return gather(self.ids, self.begin[rows], sizes), total[np.searchsorted(begin, offsets)]
