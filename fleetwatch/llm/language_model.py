"""An n-gram language model stored as a trie in memory-mapped levels.

Level k holds all distinct k-word sequences of the training texts, sorted by the place of
their first k - 1 words in the level above, then by word. Monotone pointers, in Elias-Fano
coding, tell where the followers of each context begin. Each entry has its smoothed
probability (absolute discounting, interpolated with the shorter context), quantised to
16 bits. A lookup searches a word's successor among the followers of its context only.

Every level is counted by all tasks together and split by ranges of contexts into
files in the shared folder, so neither building nor scoring needs a level in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.shared_files import map_array, new_folder, write_arrays
from fleetwatch.llm.words import slices, words_of

#: The hash that stands for the end of a text.
END = np.uint64(0x5DEECE66D)
DISCOUNT = 0.75
#: Steps of a logarithm (base 10) in the stored codes.
STEPS = 4096
#: Training words for each file of a level.
SHARD_WORDS = 4_000_000


def _code(log: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-log * STEPS), 0, 65535).astype(np.uint16)


_EACH_BYTE, _TOP_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: Where the first, second and further ones of each byte value are.
_ONE_OF_BYTE = np.array([([k for k in range(8) if byte >> k & 1] + [0] * 8)[:8] for byte in range(256)])


class Monotone:
    """A monotone sequence of whole numbers in Elias-Fano coding: the low byte of each value as it is, and a bit
    vector with a one for each value after as many zeros as the rest of the value says."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.low, self.high, self.ranks = low, high, ranks

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        ones = (values >> 8) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        return {"low": values.astype(np.uint8), "high": high, "ranks": np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))}

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return self._value(i, *self._place(i))

    def pairs(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at ``i`` and at ``i + 1``: the next one of the bit vector is mostly in the same 64 bits."""
        word, place = self._place(i)
        rest = self.high[word] & ~((np.uint64(2) << place.astype(np.uint64)) - np.uint64(1))
        after = self._value(i + 1, word, np.bitwise_count((rest & -rest) - np.uint64(1)))
        beyond = np.flatnonzero(rest == 0)
        after[beyond] = self[i[beyond] + 1]
        return self._value(i, word, place), after

    def _value(self, i: np.ndarray, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (word * 64 + place - i << 8) + self.low[i]

    def _place(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which 64 bits hold the one of each value, and where in them."""
        word = np.searchsorted(self.ranks, i, "right") - 1
        left, bits = (i - self.ranks[word]).astype(np.uint64), self.high[word]
        # ones up to and with each byte, in that byte
        ones = np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _EACH_BYTE
        byte = np.bitwise_count(((left * _EACH_BYTE | _TOP_BITS) - ones) & _TOP_BITS).astype(np.uint64) * np.uint64(8)
        left -= (ones << np.uint64(8)) >> byte & np.uint64(255)
        return word, byte.astype(np.int64) + _ONE_OF_BYTE[bits >> byte & np.uint64(255), left]


@dataclass(frozen=True)
class Level:
    """Files of one level: per shard its name, first context and first entry."""

    shards: tuple[tuple[str, int, int], ...]
    n_contexts: int
    n_entries: int


@dataclass(frozen=True)
class Model:
    """Where the levels lie; words are the entries of the first level, by hash."""

    folder: str
    words: tuple[tuple[str, int, int], ...]
    n_words: int
    n_tokens: int
    levels: tuple[Level, ...] = ()


@cache
def _word_shard(folder: str, name: str):
    return map_array(folder, name, "hashes", "<u8"), map_array(folder, name, "counts", "<i8")


@cache
def _shard(folder: str, name: str):
    pointers = Monotone(*(map_array(folder, name, k, t) for k, t in (("low", "u1"), ("high", "<u8"), ("ranks", "<i8"))))
    return pointers, *(map_array(folder, name, k, t) for k, t in (("words", "<u4"), ("codes", "<u2"), ("backoff", "<u2")))


def _runs(sorted_values: np.ndarray, starts: list[int]):
    """Each shard's index with the part of the values that lies in it."""
    cut = np.append(np.searchsorted(sorted_values, np.array(starts[1:], sorted_values.dtype)), len(sorted_values))
    before = 0
    for k, end in enumerate(cut.tolist()):
        if end > before:
            yield k, slice(before, end)
        before = end


def find_words(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id (-1 if unknown) and training count of each word."""
    distinct, which = np.unique(hashes, return_inverse=True)
    ids, counts = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
    for k, part in _runs(distinct, [s[1] for s in model.words]) if model.words else ():
        known, times = _word_shard(model.folder, model.words[k][0])
        at = np.minimum(np.searchsorted(known, distinct[part]), len(known) - 1)
        same = known[at] == distinct[part]
        ids[part], counts[part] = np.where(same, at + model.words[k][2], -1), np.where(same, times[at], 0)
    return ids[which], counts[which]


def _first_not_less(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where in ``low`` to ``high`` of the values, sorted there, the first one is that is not below the wanted one."""
    found, which = low.copy(), np.flatnonzero(low < high)
    low, high, wanted = low[which], high[which], wanted[which]
    while len(which):
        middle = low + high >> 1
        less = values[middle] < wanted
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        open_ = low < high
        found[which] = low
        which, low, high, wanted = which[open_], low[open_], high[open_], wanted[open_]
    return found


def find_entries(model: Model, level: Level, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entry of each word after its context (-1 if none), its log probability, and the context's log backoff weight."""
    entry, log, weight = np.full(len(word), -1), np.zeros(len(word)), np.zeros(len(word))
    asked = np.flatnonzero(context >= 0)
    keys, which = np.unique(context[asked] * (model.n_words + 1) + word[asked] + 1, return_inverse=True)
    contexts, words = np.divmod(keys, model.n_words + 1)
    words -= 1
    found, logs, weights = np.full(len(keys), -1), np.zeros(len(keys)), np.zeros(len(keys))
    for k, part in _runs(contexts, [s[1] for s in level.shards]) if level.shards else ():
        name, first_context, first_entry = level.shards[k]
        pointers, followers, codes, backoff = _shard(model.folder, name)
        own, wanted = contexts[part] - first_context, words[part]
        new = np.append(True, own[1:] != own[:-1])
        own, same = own[new], np.cumsum(new) - 1
        low, end = (x[same] for x in pointers.pairs(own))
        weights[part] = (backoff[own] / -STEPS)[same]
        at = _first_not_less(followers, low, end, wanted)
        hit = np.flatnonzero(at < end)
        hit = hit[followers[at[hit]] == wanted[hit]]
        found[part.start + hit] = at[hit] + first_entry
        logs[part.start + hit] = codes[at[hit]] / -STEPS
    entry[asked], log[asked], weight[asked] = found[which], logs[which], weights[which]
    return entry, log, weight


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-case words with an end, and where each text begins."""
    words = words_of(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _walk(model: Model, hashes: np.ndarray, first: np.ndarray):
    """For each token: its word id, training count, log probability, log unigram probability, and the entry of the longest
    stored sequence length that ends there."""
    ids, counts = find_words(model, hashes)
    log = unigram = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
    entry = ids
    for level in model.levels:
        context = np.append(-1, entry[:-1])
        context[first[:-1]] = -1
        entry, found, weight = find_entries(model, level, context, ids)
        log = np.where(entry >= 0, found, np.where(context >= 0, weight + log, log))
    return ids, counts, log, unigram, entry


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second bytes and so on: small values leave runs of zeros to compress."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, dtype) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _add_up(keys: np.ndarray, counts: np.ndarray, *same: np.ndarray, runs: bool = False) -> tuple[np.ndarray, ...]:
    """Distinct keys in order with the sums of their counts; ``same`` is equal for equal keys.

    ``runs`` says that the keys are sorted parts one after another, which the stable sort merges.
    """
    order = np.argsort(keys, kind="stable" if runs else None)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts, *(x[order][first] for x in same)


def _count(texts: DataFrame, sequences, n_shards: int, shard_of, build, result: str, most: int = 4_000_000) -> list:
    """Count 64-bit keys over all texts; ``build`` gets each shard's keys, counts and codes and returns its result row.

    A task adds up its keys before it passes them on, and at most ``most`` at a time.
    """

    def count(batches):
        held: list[tuple[np.ndarray, ...]] = []

        def flush():
            keys, counts, codes = _add_up(*(np.concatenate(x) for x in zip(*held)), runs=True)
            held.clear()
            shards = shard_of(keys)
            cut = np.searchsorted(shards, np.arange(n_shards + 1)).tolist()
            for s, (a, b) in enumerate(zip(cut, cut[1:])):
                if b > a:
                    deltas = np.diff(keys[a:b], prepend=np.uint64(0))
                    yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), *(pa.array([_planes(x)]) for x in (deltas, counts[a:b].astype(np.uint32), codes[a:b]))], ["shard", "keys", "counts", "codes"])

        for batch in batches:
            for part in slices(batch, "text"):
                keys, codes = sequences(part.column("text"))
                held.append(_add_up(keys, np.ones(len(keys), np.int64), codes))
                if sum(len(x[0]) for x in held) > most:
                    yield from flush()
        if held:
            yield from flush()

    def merge(batches):
        shards: dict[int, list] = {}
        for batch in batches:
            for s, k, c, o in zip(*(x.to_pylist() for x in batch.columns)):
                shards.setdefault(s, []).append((np.cumsum(_values(k, "<u8"), dtype=np.uint64), _values(c, "<u4").astype(np.int64), _values(o, "<u2")))
        for s in sorted(shards):
            row = build(s, *_add_up(*(np.concatenate(x) for x in zip(*shards.pop(s))), runs=True))
            yield pa.RecordBatch.from_pylist([row])

    counted = texts.mapInArrow(count, "shard int, keys binary, counts binary, codes binary")
    return counted.repartition(n_shards, "shard").mapInArrow(merge, result).collect()


def train(texts: DataFrame, order: int = 3) -> Model:
    """Count all word sequences of up to ``order`` words in ``texts`` (text) and store the model in the shared folder.

    Null and empty texts count as one end each. Without any text, every word is unknown.
    """
    folder = new_folder(texts.sparkSession, "language-model")
    texts = texts.select("text")
    n_shards = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = 1 + n_shards // 6 // SHARD_WORDS

    def words(column):
        hashes, _ = _tokens(column)
        return hashes, np.zeros(len(hashes), np.uint16)

    def build_words(shard, keys, counts, _):
        name = write_arrays(folder, hashes=keys, counts=counts)
        return {"shard": shard, "name": name, "entries": len(keys), "tokens": int(counts.sum())}

    spread = np.uint64(-(-(1 << 64) // n_shards) if n_shards > 1 else 0)
    by_hash = lambda keys: (keys // spread).astype(np.int64) if n_shards > 1 else np.zeros(len(keys), np.int64)
    rows = sorted(_count(texts, words, n_shards, by_hash, build_words, "shard long, name string, entries long, tokens long"), key=lambda r: r.shard)
    starts = np.cumsum([0, *(r.entries for r in rows)]).tolist()
    model = Model(folder, tuple((r.name, r.shard * int(spread), b) for r, b in zip(rows, starts)), starts[-1], sum(r.tokens for r in rows))
    for _ in range(order - 1):
        model = _with_level(texts, model, n_shards)
    return model


def _with_level(texts: DataFrame, model: Model, n_shards: int) -> Model:
    n_contexts = model.levels[-1].n_entries if model.levels else model.n_words
    if n_contexts * model.n_words >= 1 << 64:
        raise ValueError("too many word sequences for 64-bit keys: lower the order")
    width = max(1, -(-n_contexts // n_shards))
    n_words = np.uint64(max(1, model.n_words))

    def sequences(column):
        hashes, first = _tokens(column)
        ids, _, log, _, entry = _walk(model, hashes, first)
        inside = np.ones(len(ids), bool)
        inside[first[:-1]] = False
        at = np.flatnonzero(inside)
        at = at[entry[at - 1] >= 0]
        return entry[at - 1].astype(np.uint64) * n_words + ids[at].astype(np.uint64), _code(log[at])

    def build(shard, keys, counts, codes):
        contexts, words = np.divmod(keys, n_words)
        contexts = contexts.astype(np.int64) - shard * width
        size = min(width, n_contexts - shard * width)
        kinds, total = np.bincount(contexts, minlength=size), np.bincount(contexts, counts, size)
        weight = np.divide(DISCOUNT * kinds, total, out=np.ones(size), where=total > 0)
        shorter = 10.0 ** (codes / -STEPS)
        log = np.log10((counts - DISCOUNT) / total[contexts] + weight[contexts] * shorter)
        pointers = Monotone.encode(np.append(0, np.cumsum(kinds)))
        name = write_arrays(model.folder, **pointers, words=words.astype(np.uint32), codes=_code(log), backoff=_code(np.log10(weight)))
        return {"shard": shard, "name": name, "entries": len(keys)}

    by_context = lambda keys: (keys // n_words).astype(np.int64) // width
    rows = sorted(_count(texts, sequences, n_shards, by_context, build, "shard long, name string, entries long"), key=lambda r: r.shard)
    starts = np.cumsum([0, *(r.entries for r in rows)]).tolist()
    level = Level(tuple((r.name, r.shard * width, b) for r, b in zip(rows, starts)), n_contexts, starts[-1])
    return Model(model.folder, model.words, model.n_words, model.n_tokens, (*model.levels, level))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens (words and an end), n_known, base_score and score for each of ``documents`` (doc_id, text).

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its single words with
    add-one smoothing. Null and empty texts hold the end alone. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = _tokens(part.column("text"))
                _, counts, log, unigram, _ = _walk(model, hashes, first)
                add = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), add((counts > 0).astype(np.int64)), add(unigram), add(log)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
