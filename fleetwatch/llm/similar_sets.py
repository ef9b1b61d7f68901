"""Find documents with similar sets of word n-grams: a Jaccard join over prefix trees.

Every document's n-grams are put in one global order, rare ones first: those of rare
words, and last those that many documents hold. Two similar sets then share one of
their first few n-grams, and others hardly ever do. Documents that do, and
whose remaining lengths still allow the overlap, form clusters; these hold every
similar pair. A cluster stores its ordered sets in a trie. One walk over the trie
compares all documents with all stored sets: sets that begin alike share the
overlap counted so far, and a branch is left as soon as what remains of it cannot
lift any document's overlap to the bound. Exact copies are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.components import components
from fleetwatch.llm.id_filter import possible_rows, rows_without
from fleetwatch.llm.row_keys import distinct_ids, original_ids
from fleetwatch.llm.shared_files import checkpointed, new_folder
from fleetwatch.llm.words import slices, windows, words_of

#: Counters for the frequency of n-grams, and of words. Those that share one only lose a better place in the order.
COUNTERS = 1 << 20
WORD_COUNTERS = 1 << 17
#: Places in the order for n-grams that are not frequent, by how rare their words are.
RARITIES = 22
#: Documents that one comparison takes at once.
BLOCK = 512
#: Places of a document's first n-grams, evenly spaced, whose order is known when it is compared.
MARKS = 8


def _sets(texts: pa.Array, length: int, classes: np.ndarray, rarity: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each text's distinct n-grams in the global order; of all its words where it has fewer.

    The order is by class, then by hash. Frequent n-grams have the last classes, the others
    one by the mean rarity of their words.
    """
    words = words_of(texts, lower=True)
    hashes, whole = windows(words, length)
    n = len(hashes)
    sums = np.zeros(n + 1, np.int64)
    np.cumsum(rarity[words.hashes & np.uint64(WORD_COUNTERS - 1)], out=sums[1:])
    mean = (sums[np.minimum(np.arange(n) + length, n)] - sums[:-1]) // (8 * length)
    frequent = classes[hashes & np.uint64(COUNTERS - 1)].astype(np.int64)
    place = np.where(frequent > 0, RARITIES - 1 + frequent, RARITIES - 1 - np.minimum(mean, RARITIES - 1))
    keys = place.astype(np.uint64) << np.uint64(58) | hashes >> np.uint64(6)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if 0 < b - a < length:
            short = np.uint64(b - a)
            for h in words.hashes[a:b]:
                short = np.uint64((int(short) * 0x9E3779B97F4A7C15 + int(h)) & 0xFFFFFFFFFFFFFFFF)
            yield np.array([short >> np.uint64(6)])
        else:
            yield np.unique(keys[a:b][whole[a:b]])


def trie_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all ordered sets with a Jaccard similarity of ``percent`` or more; fewer than there are sets."""
    n = len(sets)
    elements, flat = np.unique(np.concatenate(sets), return_inverse=True)
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), lengths)
    by_element = np.argsort(flat, kind="stable")
    holders, begin = owner[by_element], np.searchsorted(flat[by_element], np.arange(len(elements) + 1))
    cut = np.append(0, np.cumsum(lengths))
    paths = [flat[a:b] for a, b in zip(cut, cut[1:])]
    order = np.array(sorted(range(n), key=lambda i: paths[i].tolist()))
    label, links = np.arange(n), []
    stack = [(0, n, 0, np.zeros(n, np.int64))]
    while stack:
        low, high, depth, overlap = stack.pop()
        one, other = paths[order[low]], paths[order[high - 1]]
        m = min(len(one), len(other))
        apart = np.flatnonzero(one[depth:m] != other[depth:m])
        end = depth + int(apart[0]) if len(apart) else m
        if end > depth:
            run = one[depth:end]
            overlap = overlap + np.bincount(np.concatenate([holders[begin[e] : begin[e + 1]] for e in run]), minlength=n)
        below = order[low:high]
        reach = np.minimum(overlap + lengths[below].max() - end, lengths)
        live = 100 * reach >= percent * (lengths + lengths[below].min() - reach)
        live &= label != label[below[0]] if (label[below] == label[below[0]]).all() else True
        if not live.any():
            continue
        here = low
        while here < high and len(paths[order[here]]) == end:
            i = order[here]
            near = np.flatnonzero((100 * overlap >= percent * (lengths + lengths[i] - overlap)) & (label != label[i]))
            for old in np.unique(label[near]):
                links.append((int(i), int(near[label[near] == old][0])))
            label[np.isin(label, label[near])] = label[i]
            here += 1
        while here < high:
            first, stop = paths[order[here]][end], here + 1
            while stop < high and paths[order[stop]][end] == first:
                stop += 1
            stack.append((here, stop, end, overlap))
            here = stop
    return links


def _order(documents: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_sets` orders n-grams by, from counts over all documents.

    The class of each n-gram counter is 0 up to four times the mean count, one more for each doubling, 10 at most.
    The rarity of each word counter is -8 times the binary logarithm of its share of all words.
    """
    parts, total = 72, COUNTERS + WORD_COUNTERS
    width = total // parts

    def count(batches):
        counts = np.zeros(total, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"), lower=True)
                hashes, whole = windows(words, length)
                np.add.at(counts, (hashes[whole] & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                np.add.at(counts, (words.hashes & np.uint64(WORD_COUNTERS - 1)).astype(np.int64) + COUNTERS, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([c.tobytes() for c in counts.reshape(parts, width)])], ["part", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for p, c in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[p] = sums.get(p, 0) + np.frombuffer(c, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    counts = np.zeros((parts, width), np.int64)
    for r in rows:
        counts[r.part] = np.frombuffer(r.counts, np.int64)
    grams, words = np.split(counts.ravel(), [COUNTERS])
    classes = np.log2(np.maximum(grams / max(1.0, 2 * grams.mean()), 1)).clip(max=10).astype(np.uint8)
    return classes, (8 * np.log2(max(1, words.sum()) / np.maximum(words, 1))).astype(np.int32)


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    folder = new_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _summaries(documents: DataFrame, length: int, percent: int, order) -> DataFrame:
    """doc_id, n_shingles, copy_key (equal for equal sets) and ``starts``: the first n-grams, one of which any similar set
    shares, with ``marks`` among them. A task gives these for the first of equal sets only, the others have null."""

    def summarise(batches):
        known = set()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, sizes, keys, starts, marks = part.column("doc_id"), [], [], [], []
                for s in _sets(part.column("text"), length, *order.value):
                    n = len(s)
                    key = np.array([n, s.sum(), (s * (s >> np.uint64(29) | np.uint64(1))).sum()], np.uint64).tobytes() if n else None
                    sizes.append(n)
                    keys.append(key)
                    first = s[: n - (percent * n + 99) // 100 + 1].view(np.int64) if n and key not in known else None
                    starts.append(first)
                    marks.append(None if first is None else first[np.arange(MARKS) * (len(first) - 1) // (MARKS - 1)])
                    known.add(key)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (starts, marks))], ["doc_id", "n_shingles", "copy_key", "starts", "marks"])

    return documents.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n_shingles long, copy_key binary, starts array<long>, marks array<long>")


def _possible_links(group, size, known, rest, marks, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the same group that may be similar, as links that connect all such pairs. Rows of a group lie together.

    Beyond the smaller of their two last known n-grams, a pair shares at most what the one with
    less left still has; up to there, at most what both share with others.
    """
    last, label, links = marks[:, -1], np.arange(len(group)), []
    places = np.arange(MARKS) * (known[:, None] - 1) // (MARKS - 1)

    def left(a, b):
        passed = (marks[a] <= last[b][:, None]).sum(1)
        place = np.where(passed > 0, places[a, np.maximum(passed, 1) - 1], -1)
        return size[a] - 1 - place

    a = np.arange(len(group))
    for shift in range(1, len(group)):
        a = a[a + shift < len(group)]
        a = a[group[a + shift] == group[a]]
        if not len(a):
            break
        open_ = a[label[a] != label[a + shift]]
        b = open_ + shift
        common = 1 + np.minimum(rest[open_], rest[b]) + np.minimum(left(open_, b), left(b, open_))
        near = 100 * common >= percent * (size[open_] + size[b] - common)
        links.append((open_[near], b[near]))
        label[b[near]] = label[open_[near]]  # equal labels are connected by links already given
    return tuple(np.concatenate(x) for x in zip(*links)) if links else (a[:0], a[:0])


def _cluster_links(summaries: DataFrame, percent: int) -> DataFrame:
    """Links between documents that may be similar, judged by the first n-grams that they share with others."""
    # nulls, of which there are none, are left out here, so that both readers ask for the same rows and share one shuffle
    starts = summaries.select("doc_id", F.explode("starts").alias("gram")).where("doc_id is not null and gram is not null").repartition("gram")
    holders = [F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("all")]
    # n-grams that the same documents hold give the same links; the first of them, which leaves the most to share, gives them all
    leads = F.col("gram") == F.min("gram").over(Window.partitionBy("low", "high", "n", "all"))
    several = starts.groupBy("gram").agg(*holders).where("n > 1").select("gram", leads.alias("leads"))
    lists = starts.join(several, "gram").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("gram", "leads"))).alias("shared"))
    members = (
        lists.select("doc_id", F.size("shared").alias("n"), F.posexplode("shared").alias("place", "one"))
        .where("one.leads")
        .select("doc_id", F.col("one.gram").alias("gram"), (F.col("n") - 1 - F.col("place")).cast("long").alias("rest"))
        .join(summaries.select("doc_id", "n_shingles", "known", "marks"), "doc_id")
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group, ids, size, known = (rows.column(c).to_numpy() for c in ("gram", "doc_id", "n_shingles", "known"))
        marks = rows.column("marks").combine_chunks().flatten().to_numpy().reshape(-1, MARKS)
        rest = rows.column("rest").to_numpy()
        links = _possible_links(group, size, known, rest, marks, percent)
        return pa.RecordBatch.from_arrays([pa.array(ids[i], pa.int64()) for i in links], schema=schema)

    def link(batches):
        """Takes whole groups at a time. Documents of one beyond four blocks are all linked to its first, which is
        always safe and needs no comparison."""
        held, hub = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if hub is not None:
                same = int(np.searchsorted(rows.column("gram").to_numpy(), hub[0], "right"))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").slice(0, same).combine_chunks(), pa.array([hub[1]] * same, pa.int64())], schema=schema)
                rows = rows.slice(same)
                if not rows.num_rows:
                    continue
                hub = None
            held = rows if held is None else pa.concat_tables([held, rows])
            group = held.column("gram").to_numpy()
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield compare(held.slice(0, whole))
            held = held.slice(whole)
            if held.num_rows > 4 * BLOCK:
                ids = held.column("doc_id").combine_chunks()
                hub, held = (group[-1], ids[0].as_py()), None
                yield pa.RecordBatch.from_arrays([ids, pa.array([hub[1]] * len(ids), pa.int64())], schema=schema)
        if held is not None and held.num_rows:
            yield compare(held)

    return members.repartition("gram").sortWithinPartitions("gram").mapInArrow(link, "a long, b long").distinct()


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links between similar documents of the same ``block`` (rows: block, doc_id, grams as bytes)."""

    def link(batches):
        rows = ((b, d, g) for batch in batches for b, d, g in zip(*(batch.column(c).to_pylist() for c in ("block", "doc_id", "grams"))))
        for _, group in groupby(rows, lambda r: r[0]):
            own = {d: np.frombuffer(g, np.int64) for _, d, g in group}
            ids, sets = list(own), list(own.values())
            if len(ids) > 1:
                pairs = trie_links(sets, percent)
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in c], pa.int64()) for c in zip(*pairs)], ["a", "b"])

    return members.select("block", "doc_id", "grams").repartition("block").sortWithinPartitions("block").mapInArrow(link, "a long, b long")


def _links_in_clusters(documents: DataFrame, clusters: DataFrame, length: int, percent: int, order) -> DataFrame:
    """Links that connect all similar documents of each cluster.

    A cluster of several blocks is compared block by block first, each together with the cluster's first
    document. Documents that this leaves outside the cluster's largest component then visit all of its blocks.
    """

    def whole_sets(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams = [s.tobytes() for s in _sets(part.column("text"), length, *order.value)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(grams, pa.binary())], [*kept, "grams"])

    kept = ["doc_id", "component", "n_blocks", "part"]
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    places = clusters.join(sizes, "component").withColumnRenamed("id", "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))
    texts = possible_rows(documents.select("doc_id", "text"), "doc_id", clusters.select("id")).join(places, "doc_id").select(*kept, "text")
    sets = _stored(texts.mapInArrow(whole_sets, "doc_id long, component long, n_blocks int, part int, grams binary"), "n-gram-sets")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    hubs = sets.where("n_blocks > 1 and doc_id = component").withColumn("part", everywhere)
    block = F.struct("component", "part").alias("block")
    links = _stored(_compare(sets.unionByName(hubs).select(block, "doc_id", "grams"), percent), "n-gram-links")
    large = sets.where("n_blocks > 1")
    if large.isEmpty():
        return links
    now = large.join(components(links).withColumnRenamed("component", "own"), F.col("doc_id") == F.col("id"), "left").withColumn("own", F.coalesce("own", "doc_id")).drop("id")
    counted = now.groupBy("component", "own").count().withColumn("place", F.row_number().over(Window.partitionBy("component").orderBy(F.desc("count"), "own")))
    outside = now.join(counted.where("place > 1").select("component", "own"), ["component", "own"], "left_semi")
    chunks = outside.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_chunks"))
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), "n_chunks").cast("int")
    visitors = outside.join(chunks, "component").withColumn("chunk", chunk).withColumn("part", everywhere)
    hosts = now.join(chunks, "component").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
    block = F.struct("component", "part", "chunk").alias("block")
    return links.unionAll(_compare(hosts.select(block, "doc_id", "grams").unionAll(visitors.select(block, "doc_id", "grams")), percent))


def similar_documents(documents: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Two documents are linked when the Jaccard similarity of their sets of ``length``-word shingles is at least
    ``percent`` hundredths; component_id is the smallest doc_id reachable over links. Words are
    lower-cased (A-Z). A document with fewer words has one shingle of all of them; a null or empty
    text has none and is linked with nothing. Rows that repeat a doc_id, or have none, are separate
    documents, and come after all others. Other columns are ignored.
    """
    rows, replaced = distinct_ids(documents.select("doc_id", "text"), "doc_id", "text")
    return original_ids(_similar_documents(rows, length, percent), replaced, "doc_id", "component_id")


def _similar_documents(documents: DataFrame, length: int, percent: int) -> DataFrame:
    order = documents.sparkSession.sparkContext.broadcast(_order(documents, length))
    summaries = _stored(_summaries(documents, length, percent, order), "n-gram-starts")
    firsts = summaries.where("copy_key is not null").groupBy("copy_key").agg(F.min(F.when(F.col("starts").isNotNull(), F.col("doc_id"))).alias("first"))
    copies = checkpointed(summaries.select("doc_id", "copy_key").join(firsts, "copy_key").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    known = summaries.where("starts is not null").withColumn("known", F.size("starts").cast("long"))
    clusters = components(_cluster_links(rows_without(known, "doc_id", copies.select("a")), percent))
    links = _links_in_clusters(documents, clusters, length, percent, order)
    found = components(links.unionAll(copies)).withColumnRenamed("id", "doc_id")
    return summaries.select("doc_id", "n_shingles").join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one(documents: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """``documents`` without those that are linked to one of a smaller doc_id, directly or through others.

    Of rows that repeat a doc_id, and of rows without one, each is kept or left out by itself.
    """
    rows, replaced = distinct_ids(documents, "doc_id", "text")
    found = _similar_documents(rows.select("doc_id", "text"), length, percent).where("doc_id != component_id").select("doc_id")
    return original_ids(rows_without(rows, "doc_id", checkpointed(found)), replaced, "doc_id")
