"""Token ids of a corpus as flat binary files with 64-bit document offsets.

Each shard holds the documents of one range of ids in ascending order:

* ``.ids``: the token ids of its documents one after another, unsigned 16-bit
  where the vocabulary allows it, else unsigned 32-bit, little-endian;
* ``.offsets``: where each document begins, and the last ends, as 64-bit
  integers counted from the shard's first id;
* ``.documents``: the documents' ids as 64-bit integers;
* ``.named``: one byte for each document, 0 if it has no id.

A shard's base, the number of ids in all shards before it, is a prefix sum
over the shards' sizes.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.chunks import ChunkCache
from fleetwatch.llm.shared_files import map_array, new_folder, write_arrays
from fleetwatch.llm.words import slices

#: A task begins a new shard after so many ids.
SHARD = 1 << 24

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = np.array([33 <= b < 127 and b != 39 and not chr(b).isalnum() for b in range(256)])


def _latin_letter(data: np.ndarray) -> np.ndarray:
    """Whether a byte ends one of the letters encoded as C3 80 to C3 BF (all but the signs for times and divided by)."""
    found = np.zeros(len(data), bool)
    found[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return found


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer's split pattern always begins a new piece.

    That is before white space, and between a letter or digit and a mark other
    than the apostrophe. A character that could itself be a wide white space
    (encoded as C2 xx, or E1 to E3 xx xx) stays joined to what follows.
    """
    cut = np.zeros(len(data), bool)
    letter = _latin_letter(data) | _ALNUM[data]
    cut[1:] = (_SPACE[data[1:]] & ~_SPACE[data[:-1]]) | (_MARK[data[1:]] & letter[:-1])
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return cut


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


@cache
def _cache(tokenizer_file: str) -> tuple[ChunkCache, str]:
    """The tokenizer of this worker process with its chunk cache, and the type that holds its ids."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    added = sorted((t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    whole = re.compile(b"|".join(map(re.escape, added))) if added else None  # a text may hold these, each one id
    model, letters = tokenizer.model, str.maketrans(dict(enumerate(byte_letters())))

    def encode(data, begin, end):
        """A chunk of letters with at most one space before them is one piece: the model alone encodes it, faster."""
        other = np.append(0, np.cumsum(~(_latin_letter(data) | (_ALNUM[data] & (data > 57)) | (data == 0xC3))))
        plain = other[end] == other[np.minimum(begin + (data[begin] == 32), end)]
        plain &= end - begin > (data[begin] == 32)
        ids: list[list[int]] = [[]] * len(begin)
        whole = data.tobytes()
        spelled = whole.decode("latin-1").translate(letters)
        at = np.flatnonzero(plain)
        for i, a, b in zip(at.tolist(), begin[at].tolist(), end[at].tolist()):
            ids[i] = [t.id for t in model.tokenize(spelled[a:b])]
        rest = np.flatnonzero(~plain).tolist()
        found = tokenizer.encode_batch_fast([whole[begin[i] : end[i]].decode() for i in rest], add_special_tokens=False)
        for i, e in zip(rest, found):
            ids[i] = e.ids
        return np.array(list(chain.from_iterable(ids)), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return ChunkCache(byte_level_cuts, encode, whole=whole), "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


@dataclass(frozen=True)
class TokenFiles:
    """Where a corpus' token files lie: per shard its name, base, type of id and number of documents."""

    folder: str
    shards: tuple[tuple[str, int, str, int], ...]


def write_token_files(spark: SparkSession, documents: DataFrame, tokenizer_file: str, end_id: int) -> TokenFiles:
    """Encode ``documents`` (doc_id, text), append ``end_id`` to each, and write them in order of doc_id.

    A null or empty text holds the end id alone. Rows that repeat a doc_id stay
    separate documents, and documents without one come first. Other columns are ignored. An empty table has no shards.
    """
    folder = new_folder(spark, "token-files")

    def stored(held: list[tuple], place: int) -> pa.RecordBatch:
        ids, sizes, documents, named = (np.concatenate(x) for x in zip(*held))
        name = write_arrays(folder, ids=ids, offsets=np.append(0, np.cumsum(sizes)).astype("<i8"), documents=documents.astype("<i8"), named=named.astype("u1"))
        return pa.RecordBatch.from_pydict({"partition": [TaskContext.get().partitionId()], "place": [place], "name": [name], "n_ids": [len(ids)], "dtype": [ids.dtype.str], "n_documents": [len(sizes)]})

    def write(batches):
        held, n, place = [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                cache_, dtype = _cache(tokenizer_file)
                found, bounds = cache_.texts(part.column("text"))
                documents = part.column("doc_id")
                held.append((np.insert(found, bounds[1:], end_id).astype(dtype), np.diff(bounds) + 1, documents.fill_null(0).to_numpy(), documents.is_valid().to_numpy(zero_copy_only=False)))
                n += len(held[-1][0])
                if n >= SHARD:
                    yield stored(held, place)
                    held, n, place = [], 0, place + 1
        if held:
            yield stored(held, place)

    shards = (
        documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "partition long, place long, name string, n_ids long, dtype string, n_documents long")
        .collect()
    )
    shards.sort(key=lambda s: (s.partition, s.place))
    bases = np.append(0, np.cumsum([s.n_ids for s in shards], dtype=np.int64)).tolist()
    return TokenFiles(folder, tuple((s.name, base, s.dtype, s.n_documents) for s, base in zip(shards, bases)))


def read_documents(files: TokenFiles, shard: tuple[str, int, str, int], first: int = 0, last: int | None = None):
    """Documents ``first`` to ``last`` of a shard: (doc_id or None, ids before it in the corpus, its ids)."""
    name, base, dtype, _ = shard
    kinds = ("ids", dtype), ("offsets", "<i8"), ("documents", "<i8"), ("named", "u1")
    ids, offsets, documents, named = (map_array(files.folder, name, k, t) for k, t in kinds)
    for i in range(first, len(documents) if last is None else last):
        yield int(documents[i]) if named[i] else None, base + int(offsets[i]), ids[offsets[i] : offsets[i + 1]]


def token_table(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Per document, read back from the files: doc_id, start, n_tokens, ids_crc32."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files.shards:
        return spark.createDataFrame([], schema)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = read_documents(files, (row["name"], row["base"], row["dtype"], row["n"]))
                rows = [(d, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for d, start, ids in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.createDataFrame(list(files.shards), "name string, base long, dtype string, n long")
    return shards.repartition(len(files.shards), F.col("base")).mapInArrow(read, schema)
