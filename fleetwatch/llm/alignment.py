"""Align the tokens of a byte-level tokenizer with those of a SentencePiece model.

Both encode the same text. Where a token of one and a token of the other end at the
same byte, the text is cut; the tokens between two cuts form a group, and the two that
end at a cut are linked. How often each pair of ids is linked in the whole corpus tells
which tokens of the two vocabularies stand for each other.

Ends come from the libraries' own spans. Tokens that end inside a character have no span
of their own; their bytes, as the vocabulary spells them, tell where they end.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.chunks import ChunkCache, gather
from fleetwatch.llm.pieces import SPACE_MARK, piece_model
from fleetwatch.llm.shared_files import checkpointed, new_folder
from fleetwatch.llm.token_files import byte_level_cuts, byte_letters
from fleetwatch.llm.words import slices

#: A token in a chunk's record is ``id * 4``, plus these. A group lists its byte-level tokens, then its pieces.
PIECE, LAST = 1, 2
#: The record of a chunk that the tokens of one side do not spell.
UNLIKE = -1
#: At most this many pairs can each hold more than one in so many links.
COMMON = 1 << 18

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(s) for s in strings], np.int64)
    return np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes


def token_ends(spans: np.ndarray, sizes: np.ndarray, split: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    ``spans`` are the ends that the library gives, exact but for tokens marked in
    ``split``, which end inside a character. These are counted from the exact end
    before them by the ``sizes`` of the tokens' bytes.
    """
    spelled = np.cumsum(sizes)
    known = np.maximum.accumulate(np.where(split, -1, np.arange(len(spans))))
    before = np.where(known < 0, 0, spans[known] - spelled[known])
    return np.where(split, before + spelled, spans)


class Aligner:
    """Groups of both tokenizers' tokens for many texts at once; each distinct chunk is aligned once in a process."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(byte_level_file)
        self.tokenizer.encode_special_tokens = True  # special tokens' strings in a text are plain text
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        self.apart = piece_model(piece_file).apart
        letters = {c: b for b, c in enumerate(byte_letters())}
        n = self.tokenizer.get_vocab_size()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(n)]
        self.tokens = _strings([bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names])
        self.n_pieces = m = self.pieces.get_piece_size()
        spelled = [self.pieces.id_to_piece(i) for i in range(m)]
        self.piece_bytes = _strings([bytes([int(s[3:5], 16)]) if self.pieces.is_byte(i) else s.replace(SPACE_MARK, " ").encode() for i, s in enumerate(spelled)])
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(m)])
        self.digits = _strings([b"%d%c" % (i, mark) for i in range(max(n, m)) for mark in b",|;"])
        self.cache = ChunkCache(self._cut, self._align, most=400_000)

    def _cut(self, data: np.ndarray) -> np.ndarray:
        cut = byte_level_cuts(data)
        cut[1:] &= self.apart[data[:-1], data[1:]]
        return cut

    def _align(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Records of all chunks, one after another, and their sizes."""
        sizes = end - begin
        text = gather(data, begin, sizes)
        chunks = [data[a:b].tobytes().decode() for a, b in zip(begin.tolist(), end.tolist())]
        first = np.cumsum(sizes) - sizes
        a = self._byte_level_ends(chunks, text, first)
        b = self._piece_ends(chunks, first)
        like = self._spells(self.tokens, a, text, sizes) & self._spells(self.piece_bytes, b, text, sizes)
        (ids_a, ends_a, chunk_a), (ids_b, ends_b, chunk_b) = ([x[like[side[2]]] for x in side] for side in (a, b))
        cuts = np.intersect1d(ends_a, ends_b)
        key = np.concatenate([np.searchsorted(cuts, ends_a) * 2, np.searchsorted(cuts, ends_b) * 2 + 1])
        tokens = np.concatenate([ids_a * 4 + LAST * np.isin(ends_a, cuts), ids_b * 4 + PIECE + LAST * np.isin(ends_b, cuts)])
        which = np.concatenate([chunk_a, chunk_b, np.flatnonzero(~like)])
        order = np.lexsort((np.append(key, np.zeros((~like).sum(), np.int64)), which))
        records = np.append(tokens, np.full((~like).sum(), UNLIKE))[order]
        return records.astype(np.int32), np.bincount(which, minlength=len(begin)).astype(np.int64)

    def _byte_level_ends(self, chunks: list[str], text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, ends and chunk of each byte-level token. The library gives spans in characters."""
        found = self.tokenizer.encode_batch(chunks, add_special_tokens=False)
        counts = np.fromiter((len(e.ids) for e in found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64, int(counts.sum()))
        spans = np.array(list(chain.from_iterable(e.offsets for e in found)), np.int64).reshape(-1, 2)
        chunk = np.repeat(np.arange(len(chunks)), counts)
        letters = np.flatnonzero((text & 0xC0) != 0x80)  # where each character begins
        ends = np.append(letters, len(text))[spans[:, 1] + np.searchsorted(letters, first)[chunk]]
        split = np.zeros(len(ids), bool)
        split[:-1] = (spans[1:, 0] < spans[:-1, 1]) & (chunk[1:] == chunk[:-1])  # the next token shares the character
        return ids, token_ends(ends, self.tokens[2][ids], split), chunk

    def _piece_ends(self, chunks: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, ends and chunk of each piece. The library gives spans in bytes.

        A line break in front, which no piece holds together with other characters, takes
        the space that the library adds. Its two tokens are left out.
        """
        found = [e.pieces[2:] for e in self.pieces.encode(["\n" + c for c in chunks], return_type="proto", num_threads=1)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        spans = np.array([(p.id, p.begin, p.end) for e in found for p in e], np.int64).reshape(-1, 3)
        ids, chunk = spans[:, 0], np.repeat(np.arange(len(chunks)), counts)
        ends = spans[:, 2] - 1 + first[chunk]
        split = spans[:, 1] == spans[:, 2]  # all but the last byte of a character without a piece
        return ids, token_ends(ends, self.piece_bytes[2][ids], split), chunk

    @staticmethod
    def _spells(table: tuple[np.ndarray, np.ndarray, np.ndarray], side: tuple[np.ndarray, np.ndarray, np.ndarray], text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each chunk spell its bytes."""
        values, begin, lengths = table
        ids, _, chunk = side
        spelled = np.bincount(chunk, lengths[ids], len(sizes)).astype(np.int64)
        like = spelled == sizes
        ids = ids[like[chunk]]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        kept = like[owner]
        differs = gather(values, begin[ids], lengths[ids]) != text[kept]
        like[owner[kept][differs]] = False
        return like

    def align(self, part: pa.RecordBatch) -> pa.RecordBatch:
        """Rows of ``ALIGNED`` for a batch with doc_id and text."""
        texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        codes, bounds = self.cache.texts(pc.if_else(pc.equal(texts, ""), texts, spaced))
        document = np.repeat(np.arange(len(texts)), np.diff(bounds))
        unlike = np.zeros(len(texts), bool)
        unlike[document[codes == UNLIKE]] = True
        codes, document = codes[~unlike[document]], document[~unlike[document]]
        ids, piece, last = codes >> 2, codes & PIECE == 1, codes & LAST == LAST
        counted = lambda mask: np.bincount(document[mask], minlength=len(texts)).astype(np.int64)
        links = ids[~piece & last].astype(np.int64) * self.n_pieces + ids[piece & last]
        pairs, times = np.unique(document[piece & last] * (1 << 40) + links, return_counts=True)
        ends = np.cumsum(np.bincount(pairs >> 40, minlength=len(texts)))
        bounds = np.append(0, ends).astype(np.int32)
        groups = counted(piece & last)
        columns = [
            part.column("doc_id"), counted(~piece), counted(piece), groups, groups, self._listed(ids, piece, last, document, len(texts)),
            pa.ListArray.from_arrays(bounds, pa.array(pairs & ((1 << 40) - 1))), pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    def _listed(self, ids: np.ndarray, piece: np.ndarray, last: np.ndarray, document: np.ndarray, n: int) -> list[str]:
        """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        values, begin, sizes = self.digits
        at = ids * 3 + np.where(last, 1 + piece, 0)
        flat = gather(values, begin[at], sizes[at]).tobytes()
        ends = np.cumsum(np.bincount(document, sizes[at], n)).astype(np.int64).tolist()
        return [hashlib.sha256(flat[a : b - 1]).hexdigest() if b > a else "" for a, b in zip([0, *ends], ends)]


@cache
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner of this worker process, loaded once."""
    return Aligner(byte_level_file, piece_file)


def align_documents(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Each document's groups, and how its links stand in the whole corpus.

    Returns doc_id, n_a and n_b (tokens of both sides), n_groups, n_links, n_best (links
    whose pair of ids is linked as often as any pair of their piece), count_sum (over the
    links, how often their pair is linked in the corpus) and groups_sha256, a digest of the
    groups. Null and empty texts, and texts that the tokens of one side do not spell, such
    as those with a U+2581, have no tokens. Rows that repeat a doc_id, or have none, are
    separate documents. Other columns are ignored.
    """
    spark = documents.sparkSession

    def align(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield aligner(byte_level_file, piece_file).align(part)

    folder = new_folder(spark, "aligned")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    piece = F.col("pair") % _piece_count(piece_file)
    most = F.max("count").over(Window.partitionBy(piece))  # one row for each byte-level token at most
    counts = checkpointed(links.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("best", F.col("count") == most))
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = F.col("count") * COMMON > total
    looked_up = links.join(F.broadcast(counts.where(common)), "pair", "left")
    rare = looked_up.where("count is null").select("pair", "row", "times").join(counts.where(~common), "pair")
    sums = (
        looked_up.where("count is not null").unionByName(rare)
        .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return aligned.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def _piece_count(piece_file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_file).get_piece_size()
