"""Remove passages that an earlier place of the corpus already has, word by word.

Windows are compared level by level. The first level looks at windows of half the
length, and of these only at the one with the smallest hash in each full window, which
equal full windows have in common. Where such a half is found at one place only, no full
window around it repeats. The others are extended to twice their length and compared
again; what is left are the repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.chunks import gather
from fleetwatch.llm.row_keys import distinct_ids, original_ids
from fleetwatch.llm.words import Words, slices, windows, words_of


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of half windows, which words begin a full window, and the half window with the smallest hash in each."""
    half = length // 2
    hashes, _ = windows(words, half)
    _, whole = windows(words, length)
    start = np.flatnonzero(whole)
    best, at = hashes[start], start.copy()
    for k in range(1, length - half + 1):
        other = hashes[start + k]
        smaller = other < best
        best, at = np.where(smaller, other, best), np.where(smaller, start + k, at)
    return hashes, start, at


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and value of each entry of a column of lists; null lists have none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False)


def remove_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, n_words, n_removed and ``text``, the words that stay joined by one space.

    A word goes if it lies in a window of ``length`` words (an even number) that also starts earlier: in a
    document of smaller doc_id, or before in the same one. Windows are judged on the whole input. Null and
    empty texts have no words; texts shorter than a window lose none. Rows that repeat a doc_id, or
    have none, are separate documents, and come after all others. Other columns are ignored.
    """
    rows, replaced = distinct_ids(documents.select("doc_id", "text"), "doc_id", "text")
    return original_ids(_remove_repeats(rows, length), replaced, "doc_id")


def _remove_repeats(documents: DataFrame, length: int) -> DataFrame:
    documents = documents.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))  # never null, so joins add no filter

    def halves(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                hashes, _, at = _anchors(words, length)
                at = np.unique(at)
                doc = words.document[at]
                ids = part.column("doc_id").to_numpy()[doc]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(ids), pa.array(at - words.first[doc])], ["hash", "doc_id", "place"])

    def full(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                _, start, at = _anchors(words, length)
                row, place = _lists(part.column("places"))
                repeated = np.zeros(len(words.hashes) + 1, bool)
                repeated[words.first[row] + place] = True
                start = start[repeated[at]]
                hashes = windows(words, length)[0][start]
                doc = words.document[start]
                ids = part.column("doc_id").to_numpy()[doc]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(start - words.first[doc])], ["hash", "doc_id", "place"])

    def keep(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                row, place = _lists(part.column("places"))
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, words.first[row] + place, 1)
                np.add.at(change, words.first[row] + place + length, -1)
                stays = np.cumsum(change)[:-1] == 0
                sizes = (words.end - words.begin)[stays] + 1  # with the byte after it, which becomes a space
                flat = gather(np.append(words.data, np.uint8(32)), words.begin[stays], sizes)
                cut = np.cumsum(sizes)
                flat[cut - 1] = 32
                kept = np.append(0, np.cumsum(stays))[words.first]
                bounds = np.append(0, cut)[kept].tolist()
                flat = flat.tobytes()
                texts = pa.array([flat[a : max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts), pa.array(words.counts - np.diff(kept)), texts], ["doc_id", "n_words", "n_removed", "text"])

    # Explicit shuffles that several steps below read, each written once. Counts look at
    # whole rows for that reason too: equal plans are shared, narrower ones are not. The joins
    # would add their own null filters to one reader only, so both state them here.
    texts = documents.repartition("doc_id")
    here = F.struct("doc_id", "place")
    schema = "hash long, doc_id long, place long"
    places = lambda found: found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    stated = "hash is not null and doc_id is not null"
    found = documents.mapInArrow(halves, schema).where(stated).repartition("hash")
    several = found.groupBy("hash").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first != last").select("hash")
    candidates = texts.join(places(found.join(several, "hash")), "doc_id").mapInArrow(full, schema).where(stated).repartition("hash")
    first = candidates.groupBy("hash").agg(F.min(here).alias("first"))
    later = candidates.join(first, "hash").where(here != F.col("first"))
    return texts.join(places(later), "doc_id", "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
