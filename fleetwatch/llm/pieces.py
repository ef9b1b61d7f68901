"""Encode texts with a SentencePiece BPE model, and decode them, in rounds over flat numpy arrays.

All words of a batch lie in one array of symbols. Each round finds, for every
word, its pair of neighbours with the best rank, merges that pair at every place
of the word from left to right, and compacts the array. Words without a mergeable
pair leave the array; rounds end when none is left. The ids equal those of the
sentencepiece library.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetwatch.llm.chunks import ChunkCache, gather
from fleetwatch.llm.words import slices, text_bytes

SPACE_MARK = "▁"
_NEVER = np.int64(1) << 40


def _table(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings one after another, where each begins, and their sizes."""
    sizes = np.array([len(x) for x in strings], np.int64)
    return np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes


class PieceModel:
    """Merge tables of a BPE model file whose normaliser leaves texts unchanged."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model_file)
        self.size = n = sp.get_piece_size()
        special = np.array([sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) for i in range(n)])
        if sp.normalize(" a  b ") != SPACE_MARK * 2 + "a" + SPACE_MARK * 2 + "b" + SPACE_MARK or any(map(sp.is_unused, range(n))):
            raise ValueError(f"{model_file}: only models that keep white space and use all pieces are supported")
        names = [sp.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ids = {names[i]: i for i in np.flatnonzero(~special).tolist()}
        rank = np.empty(n, np.int64)
        rank[np.argsort([-sp.get_score(i) for i in range(n)], kind="stable")] = np.arange(n)
        self.letters = np.full(0x110000, -1, np.int64)
        joined = np.zeros((256, 256), bool)
        pairs = []
        for name, i in ids.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
            pairs += [(ids[name[:k]] * n + ids[name[k:]], i) for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids]
            for form in (name, name.replace(SPACE_MARK, " ")):
                b = np.frombuffer(form.encode(), np.uint8)
                joined[b[:-1], b[1:]] = True
        self.letters[ord(" ")] = self.letters[ord(SPACE_MARK)]
        mark = SPACE_MARK.encode()
        joined[ord(" "), mark[0]] = joined[mark[-1], ord(" ")] = True
        joined[:, 0x80:0xC0] = True  # within a character
        self.apart = ~joined
        pairs.sort()
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([i for _, i in pairs] + [0])
        self.ranks = np.append(rank[self.merged[:-1]], _NEVER)
        # a piece whose further merges rank before its own making: its pairs are merged one at a time
        best = np.full(n, _NEVER)
        for side in (self.pairs[:-1] // n, self.pairs[:-1] % n):
            np.minimum.at(best, side, self.ranks[:-1])
        self.hasty = best < rank
        #: What each id decodes to, and its decimal digits with a comma.
        texts = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else name.replace(SPACE_MARK, " ").encode() for i, name in enumerate(names)]
        for b, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([b])
        self.texts, self.digits = _table(texts), _table([b"%d," % i for i in range(n)])
        self.cache = ChunkCache(self._cut, self._merge)

    def _cut(self, data: np.ndarray) -> np.ndarray:
        """Chunks may begin between two bytes that stand together in no piece."""
        cut = np.zeros(len(data), bool)
        cut[1:] = self.apart[data[:-1], data[1:]]
        return cut

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.searchsorted(self.pairs, key)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], _NEVER), self.merged[at]

    def _merge(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over all chunks at once; characters without a piece become one id for each byte."""
        sizes = end - begin
        part = gather(data, begin, sizes)
        letter = (part & 0xC0) != 0x80
        where = np.flatnonzero(letter)
        symbol = self.letters[np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)]
        symbol = np.where(symbol < 0, self.size + where, symbol)
        width = np.diff(np.append(where, len(part)))
        word = np.repeat(np.arange(len(begin)), sizes)[where]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        same = np.append(word[:-1] == word[1:], False)
        rank, merged = self._rank(symbol, np.append(symbol[1:], 0))
        rank[~same] = _NEVER
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            counts = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            live = np.repeat(best < _NEVER, counts)
            if not live.all():
                done.append((word[~live], symbol[~live]))
                best, counts = best[best < _NEVER], counts[best < _NEVER]
                symbol, word, rank, merged = symbol[live], word[live], rank[live], merged[live]
                if not len(symbol):
                    break
            hit = rank == np.repeat(best, counts)
            # of overlapping hits, every second one from the left; of a hasty piece, only the word's first
            at = np.flatnonzero(hit)
            fresh = np.append(True, at[1:] != at[:-1] + 1)
            run = np.flatnonzero(fresh)
            odd = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 1
            later = np.append(False, word[at[1:]] == word[at[:-1]])
            at = at[~(odd | (self.hasty[merged[at]] & later))]
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # places after compaction
            symbol, word, rank, merged = symbol[keep], word[keep], rank[keep], merged[keep]
            stale = np.unique(np.concatenate([at, at[at > 0] - 1]))
            after = np.minimum(stale + 1, len(symbol) - 1)
            rank[stale], merged[stale] = self._rank(symbol[stale], symbol[after])
            rank[stale[(word[stale] != word[after]) | (after == stale)]] = _NEVER
        word, symbol = (np.concatenate(x) for x in zip(*done))
        symbol = symbol[np.argsort(word, kind="stable")]
        word = np.sort(word)
        loose = symbol >= self.size
        at = np.where(loose, symbol, np.minimum(symbol, self.size - 1))
        lengths = np.ones(len(symbol), np.int64)
        lengths[loose] = width[np.searchsorted(where, symbol[loose] - self.size)]
        ids = gather(np.concatenate([np.arange(self.size, dtype=np.int32), self.byte_ids[part]]), at, lengths)
        return ids, np.bincount(word, lengths, len(begin)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin. Null and empty texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        return self.cache.texts(pc.if_else(pc.equal(texts, ""), texts, spaced))

    def spell(self, table: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Each text's ids, spelled by a table of byte strings."""
        values, begin, sizes = table
        lengths = sizes[ids]
        flat = gather(values, begin[ids], lengths).tobytes()
        cut = np.append(0, np.cumsum(lengths))[bounds].tolist()
        return [flat[a:b] for a, b in zip(cut, cut[1:])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids. The space that encoding adds in front is taken off."""
        return [x[1:] if x[:1] == b" " else x for x in self.spell(self.texts, ids, bounds)]


@cache
def piece_model(model_file: str) -> PieceModel:
    """The model of this worker process, loaded once."""
    return PieceModel(model_file)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id and ``ids``, an array of piece ids; null and empty texts have none."""

    def encode(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = piece_model(model_file).encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the ``text`` that each row's ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""

    def decode(batches):
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            bounds = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))).astype(np.int64)
            texts = piece_model(model_file).decode(ids.flatten().to_numpy(zero_copy_only=False), bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
