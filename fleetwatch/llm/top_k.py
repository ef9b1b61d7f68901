"""Exact nearest vectors by inner product, in three phases with one cutoff for each query.

Vectors are split into segments, and each segment scores its own part.

1. Each segment lists its best candidates for each query. Their full scores give a
   cutoff that the true best ones reach.
2. A candidate that reaches the cutoff reaches an equal share of it in one segment at
   least. Segments collect all entries with that share.
3. The full scores of the candidates collected decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.near_vectors import valid
from fleetwatch.llm.row_keys import distinct_ids, original_ids
from fleetwatch.llm.shared_files import checkpointed

SEGMENTS = 2
#: Vectors of either side that one task compares at a time.
QUERIES, CANDIDATES = 1024, 8192


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where no sum can lose a digit."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if bound < 2**53 else a @ b.T


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    found = np.zeros((len(column), size), np.int64)
    found[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def top_k(embeddings: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest score for each row where ``is_query`` holds: query_id, rank, vec_id, score.

    Each number x of a vector counts as floor(scale * x), and the score is the inner product of these. A
    row is not its own result, ties go to the smaller vec_id, and a query gets fewer results only where there are fewer
    rows. Vectors that are null or hold null or non-finite numbers take no part; the shorter of two vectors
    counts as ending in zeros. Rows that repeat a vec_id, or have none, are separate vectors, and come after
    all others where scores are equal. Other columns are ignored.
    """
    rows, replaced = distinct_ids(embeddings.select("vec_id", "embedding", is_query.alias("asks")), "vec_id", "embedding")
    return original_ids(_top_k(rows, k, scale), replaced, "query_id", "vec_id")


def _top_k(embeddings: DataFrame, k: int, scale: int) -> DataFrame:
    whole = lambda x: F.floor(scale * x.cast("double")).cast("long")
    rows = checkpointed(embeddings.where(valid(F.col("embedding"))).select("vec_id", F.transform("embedding", whole).alias("vector"), "asks"))
    # of equal vectors, no query needs more than the k + 1 with the smallest ids
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = rows.withColumn("place", place).where(F.col("place") <= k + 1).select("vec_id", "vector")
    queries = rows.where("asks").select("vec_id", "vector")
    size, n_queries, n_rows = rows.agg(F.max(F.size("vector")), F.count_if("asks"), F.count("*")).first()
    size, width = size or 1, -(-(size or 1) // SEGMENTS)
    blocks = lambda n, most: max(1, -(-n // most))
    n_q, n_c = blocks(n_queries, QUERIES), blocks(n_rows, CANDIDATES)
    segments = F.explode(F.transform(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)), lambda s: F.struct(s.alias("segment"), F.slice("vector", s * width + 1, width).alias("part"))))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = ["segment", "q_block", "c_block"]
    spread = lambda t, *more: t.select("vec_id", "q_block", "c_block", *more, segments.alias("s")).select("vec_id", "q_block", "c_block", *more, "s.*")
    right = spread(candidates.withColumn("c_block", block(n_c)).withColumn("q_block", every(n_q)))

    def search(asked: DataFrame, pick) -> DataFrame:
        """Pairs of a query and a candidate that ``pick`` selects from the scores of each segment and block."""

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
            found = []
            if len(ids) and len(others):
                scores = _products(_matrix(left.column("part"), width), _matrix(right.column("part"), width))
                own = ids[:, None] == others[None, :]
                i, j = pick(scores, own, left.column("cutoff").to_numpy(zero_copy_only=False))
                found = [ids[i], others[j]]
            return pa.table({"query_id": pa.array(found[0] if found else [], pa.int64()), "vec_id": pa.array(found[1] if found else [], pa.int64())})

        left = spread(asked.withColumn("q_block", block(n_q)).withColumn("c_block", every(n_c)), "cutoff")
        return left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(run, "query_id long, vec_id long").distinct()

    def best(scores, own, _):
        """The k best candidates of each query; ties fall either way."""
        scores = np.where(own, np.iinfo(np.int64).min, scores)
        n = min(k, scores.shape[1])
        j = np.argpartition(-scores, n - 1, axis=1)[:, :n]
        i = np.repeat(np.arange(len(scores)), n)
        keep = ~own[i, j.ravel()]
        return i[keep], j.ravel()[keep]

    def share(scores, own, cutoff):
        """Entries with at least an equal share of the cutoff."""
        return np.nonzero((scores * SEGMENTS >= cutoff[:, None]) & ~own)

    def scored(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("asked", "vector", lambda x, y: F.coalesce(x * y, F.lit(0))), F.lit(0).cast("long"), lambda a, x: a + x)
        asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
        return pairs.join(asked, "query_id").join(candidates, "vec_id").select("query_id", "vec_id", product.alias("score"))

    ranked = lambda pairs: pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    lowest = F.lit(-(1 << 62))
    lists = ranked(scored(search(queries.withColumn("cutoff", lowest), best)))
    cutoffs = lists.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    cut = checkpointed(queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)))
    return ranked(scored(search(cut, share))).select("query_id", "rank", "vec_id", "score")
