"""Find near copies among embedding vectors by sorting them along random projections.

In each pass a vector's key is the concatenation of its signs along random directions.
Vectors are sorted by label and key, and each is compared with its neighbours in
that order, by exact cosine. Close vectors have mostly equal signs, so they are
neighbours in at least one of the passes. A vector whose matches run on through all its
neighbours is compared with its whole label. Matches of all passes together give the
groups, and all pairs within a group are then compared once to count its links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.components import components
from fleetwatch.llm.row_keys import distinct_ids, original_ids
from fleetwatch.llm.shared_files import checkpointed

#: At least so many passes, and more where a large label would miss a larger share of its pairs than MISSED.
PASSES = 12
MISSED = 1e-4
#: Sorted vectors are compared within blocks of this many and with the block before and after.
BLOCK = 1024
#: A vector's matches run on through a block if each of so many parts of it holds one.
PARTS = 16
#: Blocks that one task compares one after another.
STRETCH = 8
#: Vectors on each side of a comparison of larger sets.
SHARE = 8192


def valid(vector: F.Column) -> F.Column:
    """Whether a vector is there and holds finite numbers only."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def passes_for(largest: int, least: float, block: int = BLOCK) -> int:
    """How many passes bring all but ``MISSED`` of the pairs with a cosine of ``least`` together in a label of ``largest`` vectors.

    Two vectors meet in a pass if so many leading signs are equal that at most a block of vectors shares them.
    This holds for vectors spread evenly over the directions.
    """
    if largest <= block or least >= 1:
        return PASSES
    meet = (1 - math.acos(least) / math.pi) ** math.log2(largest / block)
    return max(PASSES, math.ceil(math.log(MISSED) / math.log1p(-meet)))


def _near(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether each row of ``a`` has a cosine of ``least`` or more with each row of ``b``."""
    norms = [np.sqrt((v * v).sum(1)) for v in (a, b)]
    return a @ b.T >= np.outer(least * norms[0], norms[1])


def _first_joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first one that pairs (a, b) join it to over any path."""
    first = np.arange(n)
    while True:
        before = first.copy()
        np.minimum.at(first, a, before[b])
        np.minimum.at(first, b, before[a])
        first = first[first]
        if (first == before).all():
            return first


def _runs(batches, keys: list[str]):
    """The rows of sorted batches as one table for each run of equal ``keys``."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys], 1)
        cuts = (np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist()
        if held and (values[0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if begin:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
        last = values[-1]
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(len(column), -1)


def _links(ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    own = np.flatnonzero(first != np.arange(len(first)))
    return pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[first[own]])], ["a", "b"])


def _sorted_neighbours(hashed: DataFrame, vectors: DataFrame, least: float, block: int) -> DataFrame:
    """Pairs (a, b) of one group among neighbours in the order of the passes; b is null where a's matches run on."""
    order = ["pass", "kind", "key", "vec_id"]
    placed = checkpointed(hashed.repartitionByRange(*order).sortWithinPartitions(*order).select(F.xxhash64("pass", "kind").alias("set"), "vec_id"))
    placed = placed.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
    starts = placed.groupBy("part").agg(F.count("*").alias("n"))
    starts = starts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    placed = placed.join(F.broadcast(starts), "part").select("set", "vec_id", (F.col("start") + F.col("row").bitwiseAND((1 << 33) - 1)).alias("position"))
    stretch = F.floor(F.col("position") / (STRETCH * block))
    follows = (F.col("position") % (STRETCH * block) < block) & (stretch > 0)  # also needed by the stretch before
    placed = placed.withColumn("stretch", F.explode(F.when(follows, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))))

    def compare(batches):
        for table in _runs(batches, ["stretch"]):
            sets, ids = table.column("set").to_numpy(), table.column("vec_id").to_numpy()
            cuts = (np.flatnonzero(np.diff(sets)) + 1).tolist()
            for low, high in zip([0, *cuts], [*cuts, len(sets)]):
                values = _matrix(table.column("vector").slice(low, high - low))
                for at in range(low // block * block, min(high, STRETCH * block), block):
                    begin, middle, end = max(low, at), min(high, at + block), min(high, at + 2 * block)
                    near = _near(values[begin - low : middle - low], values[begin - low : end - low], least)
                    yield _links(ids[begin:end], _first_joined(*np.nonzero(near), end - begin))
                    later = near[:, middle - begin :]
                    on = []
                    if end == at + 2 * block:  # the next block is whole
                        on.append(ids[begin:middle][later.reshape(len(later), PARTS, -1).any(2).all(1)])
                    if middle - begin == block and end > middle:
                        on.append(ids[middle:end][later.reshape(PARTS, -1, end - middle).any(1).all(0)])
                    for found in on:
                        yield pa.RecordBatch.from_arrays([pa.array(found), pa.nulls(len(found), pa.int64())], ["a", "b"])

    placed = placed.join(vectors.select("vec_id", "vector"), "vec_id").repartition("stretch").sortWithinPartitions("stretch", "position")
    return placed.mapInArrow(compare, "a long, b long").distinct()


def _whole_labels(running: DataFrame, vectors: DataFrame, least: float, share: int) -> DataFrame:
    """Pairs (a, b) of one group from comparing the ``running`` vectors (vec_id) with all of their kind."""
    running = vectors.join(running, "vec_id", "left_semi")
    parts = lambda rows, name: rows.groupBy("kind").agg(F.ceil(F.count("*") / share).alias(name), F.min("vec_id").alias(f"{name}_id"))
    # A kind has running vectors only if it fills whole blocks, so there are few of them.
    grid = F.broadcast(checkpointed(parts(running, "rows").join(parts(vectors, "columns"), "kind")))
    salt = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = running.join(grid, "kind").select(F.col("columns_id").alias("set"), salt("rows").alias("i"), every("columns").alias("j"), F.lit(0).alias("side"), "vec_id", "vector")
    right = vectors.join(grid, "kind").select(F.col("columns_id").alias("set"), every("rows").alias("i"), salt("columns").alias("j"), F.lit(1).alias("side"), "vec_id", "vector")

    def compare(batches):
        for table in _runs(batches, ["set", "i", "j"]):
            values, ids = _matrix(table.column("vector")), table.column("vec_id").to_numpy()
            n = int((table.column("side").to_numpy() == 0).sum())
            for at in range(0, n, 512):
                a, b = np.nonzero(_near(values[at : min(n, at + 512)], values[n:], least))
                yield _links(ids, _first_joined(a + at, b + n, len(ids)))

    keys = ["set", "i", "j"]
    return left.unionAll(right).repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(compare, "a long, b long").distinct()


def _partners(grouped: DataFrame, least: float, share: int) -> DataFrame:
    """vec_id and partners, the ``copies`` of all vectors near it, for ``grouped`` (component, vec_id, copies, vector).

    Large components are dealt into shares, and each two shares meet in one place.
    """
    large = grouped.groupBy("component").agg(F.ceil(F.count("*") / share).alias("shares")).where("shares > 1")
    dealt = grouped.join(F.broadcast(large), "component", "left").withColumn("shares", F.coalesce("shares", F.lit(1).cast("long")))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("vec_id"), "shares")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    dealt = dealt.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "vec_id", "copies", "vector")

    def count(batches):
        for table in _runs(batches, ["component", "i", "j"]):
            values, copies, own = _matrix(table.column("vector")), table.column("copies").to_numpy(), table.column("own").to_numpy()
            i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
            n, found = int((own == i).sum()), np.zeros(len(own), np.int64)
            start = 0 if i == j else n  # of the rows to compare with
            for at in range(0, n, 512):
                end = min(n, at + 512)
                near = _near(values[at:end], values[start:], least)
                if i == j:
                    near[np.arange(end - at), np.arange(at, end)] = False
                else:
                    found[n:] += copies[at:end] @ near
                found[at:end] += near @ copies[start:]
            yield pa.RecordBatch.from_arrays([table.column("vec_id").combine_chunks(), pa.array(found)], ["vec_id", "partners"])

    keys = ["component", "i", "j"]
    counted = dealt.repartition(*keys).sortWithinPartitions(*keys, "own").mapInArrow(count, "vec_id long, partners long")
    return counted.groupBy("vec_id").agg(F.sum("partners").alias("partners"))


def near_vectors(embeddings: DataFrame, least: float = 0.98, **options) -> DataFrame:
    """vec_id, n_links and component_id for each row of ``embeddings`` (vec_id, embedding, label).

    Links join vectors of equal label with a cosine of ``least`` or more; component_id is the smallest
    vec_id reachable. Equal vectors are compared once and all count as links. A null label, or a
    vector that is null, empty, zero or holds null or non-finite numbers, links with nothing. Vectors are
    compared with those of their own length. Rows that repeat a vec_id, or have none, are separate
    vectors, and come after all others. Other columns are ignored. ``options`` are ``passes``, which
    follows from the largest label if not given, ``block``, a multiple of 16, ``share`` and ``seed``.
    """
    rows, replaced = distinct_ids(embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding", "label")
    return original_ids(_near_vectors(rows, least, **options), replaced, "vec_id", "component_id")


def _near_vectors(embeddings: DataFrame, least: float, passes: int | None = None, block: int = BLOCK, share: int = SHARE, seed: int = 11) -> DataFrame:
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & valid(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    usable = usable.select("vec_id", F.struct("label", F.size("vector").alias("size")).alias("kind"), F.xxhash64("label", "vector").alias("copy"), "vector")
    distinct = usable.groupBy("copy").agg(F.min_by(F.struct("vec_id", "kind", "vector"), "vec_id").alias("one"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct.select("copy", "copies", "one.*"))
    passes = passes or passes_for(distinct.groupBy("kind").count().agg(F.max("count")).first()[0] or 0, least, block)

    def keys(batches):
        """A row for each pass, with the vector's signs in 62 random directions as one number."""
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy()
            flat, begin = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
            key = np.zeros((passes, batch.num_rows), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                vectors = flat[begin[own][:, None] + np.arange(size)]
                for p in range(passes):
                    directions = np.random.default_rng([seed, p]).normal(size=(size, 62))
                    key[p, own] = (vectors @ directions > 0) @ (1 << np.arange(62, dtype=np.int64))[::-1]
            for p in range(passes):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, p, np.int32)), pa.array(key[p]), *(batch.column(c) for c in ("vec_id", "kind"))], ["pass", "key", "vec_id", "kind"])

    kind = distinct.schema["kind"].dataType.simpleString()
    hashed = distinct.select("vec_id", "kind", "vector").mapInArrow(keys, f"pass int, key long, vec_id long, kind {kind}")
    found = checkpointed(_sorted_neighbours(hashed, distinct, least, block))
    running = found.where("b is null").select(F.col("a").alias("vec_id"))
    joined = components(found.where("b is not null").unionAll(_whole_labels(running, distinct, least, share)))
    grouped = checkpointed(distinct.join(joined.withColumnRenamed("id", "vec_id"), "vec_id").select("component", "vec_id", "copies", "vector"))
    groups = (
        distinct.select("copy", "vec_id", "copies").join(_partners(grouped, least, share), "vec_id", "left")
        .join(grouped.select("vec_id", "component"), "vec_id", "left")
        .select("copy", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    found = usable.select("vec_id", "copy").join(groups, "copy").drop("copy")
    return rows.select("vec_id").join(found, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
