"""Fingerprints of documents from closed syncmers, with DataFrame functions only.

A text is read as a row of words (a Chinese or Japanese character counts as one).
Of its runs of six words, those count whose smallest pair of neighbouring words,
by hash, is the first or the last. Whether a run is chosen depends on its own words
alone, so an edit changes only the choices that it touches, and about two runs in
five are chosen wherever they stand. Each chosen run is an anchor: a 31-bit hash of
its words and of the distance to the next anchor, so that equal anchors also agree
in position. A fingerprint lists the anchors in reading order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.shared_files import checkpointed

#: One word, or one character of a script that writes none.
WORD = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]+"
#: Pairs of words in a run.
PAIRS = 5
_LARGEST = (1 << 63) - 1
#: Stands for a missing doc_id.
_NO_ID = -1 << 63


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _closed(pairs: Column, i: Column) -> Column:
    """Whether the first or the last pair of the run at ``i`` is smaller than all others."""
    at = [F.get(pairs, i + j) for j in range(PAIRS)]
    smaller = lambda one, others: reduce(Column.__and__, [one < other for other in others])
    return smaller(at[-1], at[-2::-1]) | smaller(at[0], at[1:])


def anchors(text: Column) -> Column:
    """The anchors of a text in reading order. Texts without words, or null, have none.

    The text is preceded by pairs larger than any other, so every word ends a run and
    a text of one word has an anchor.
    """

    def chosen(pairs: Column) -> Column:
        runs = F.filter(F.sequence(F.lit(0), F.size(pairs) - PAIRS), lambda i: _closed(pairs, i))
        return _bound(runs, lambda at: F.transform(at, lambda i, n: F.hash(*[F.get(pairs, i + j) for j in range(0, PAIRS, 2)], F.get(at, n + 1) - i).bitwiseAND(0x7FFFFFFF)))

    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    pairs = _bound(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(F.get(w, i - 1), x)))
    before = F.array_repeat(F.lit(_LARGEST), PAIRS - 1)
    return _bound(F.concat(before, pairs), lambda p: F.when(F.size(p) >= PAIRS, chosen(p)).otherwise(F.array().cast("array<int>")))


def fingerprint(found: Column) -> Column:
    """Anchors as text, with spaces between them."""
    return F.array_join(found.cast("array<string>"), " ")


def likeness(one: Column, other: Column) -> Column:
    """The share of distinct anchors that both have, of the larger number of the two; 1 if neither has any."""
    most = F.greatest(F.size(F.array_distinct(one)), F.size(F.array_distinct(other)))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / most)


def _next_places(places: DataFrame) -> DataFrame:
    """``places`` (place, most) with the ``next`` larger place; the smallest follows the largest."""
    ranges = checkpointed(places.repartitionByRange("place").withColumn("range", F.spark_partition_id()))
    # one row for each partition
    firsts = ranges.groupBy("range").agg(F.min("place").alias("first"))
    everywhere = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")), F.first("first").over(everywhere)).alias("following"))
    inside = F.lead("place").over(Window.partitionBy("range").orderBy("place"))
    return ranges.withColumn("inside", inside).join(F.broadcast(following), "range").select("place", "most", F.coalesce("inside", "following").alias("next"))


def compare_with_edited(documents: DataFrame, share: int = 4) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text), and how they hold when texts are edited.

    The edited text has its last ``1 / share`` characters replaced by the first as many of
    the next document by doc_id (after the last comes the first). Returns doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited and near_next, the likeness to
    the edited text and to the next document.

    A null text is an empty one. Rows that share a doc_id are each compared with the same
    next document, and of those only the one with the smallest hash counts as next. Rows
    without a doc_id stand before all others. Other columns are ignored.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("place")
    # both joins read the same two columns, so that texts are shuffled once
    read = documents.select(place, F.coalesce("text", F.lit("")).alias("text"))
    wanted = _next_places(read.groupBy("place").agg(F.max(F.floor(F.char_length("text") / share)).alias("most")))
    given = (
        read.join(wanted.select(F.col("next").alias("place"), F.col("place").alias("before"), "most"), "place")
        .groupBy(F.col("before").alias("place"))
        .agg(F.min(F.struct(F.xxhash64("text").alias("hash"), F.left("text", F.col("most").cast("int")).alias("head"), anchors(F.col("text")).alias("anchors"))).alias("next"))
    )
    size = F.char_length("text")
    replaced = F.floor(size / share).cast("int")
    edited = F.concat(F.left("text", size - replaced), F.left("next.head", replaced))
    found = read.join(given, "place").select(
        F.nullif("place", F.lit(_NO_ID)).alias("doc_id"), size.cast("long").alias("n_chars"), edited.alias("edited_text"),
        anchors(F.col("text")).alias("anchors"), F.col("next.anchors").alias("next_anchors"),
    )
    found = found.withColumn("edited_anchors", anchors(F.col("edited_text")))
    return found.select(
        "doc_id", "n_chars", "edited_text",
        fingerprint(F.col("anchors")).alias("fingerprint"), fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"), likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
