"""Operations on embeddings against brute force over small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm.near_vectors import BLOCK, near_vectors, passes_for
from fleetwatch.llm.top_k import top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score long, copy int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    found = [rng.normal(size=16) for _ in range(150)]
    found += [found[i] + rng.normal(scale=0.02, size=16) for i in range(40) for _ in range(2)]
    found += [found[0]] * 60
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 7 > 5), 1, 1) for i, v in enumerate(found)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    return rows + [(1000 + i, v, 0, 1, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, 1, 1)]


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def test_near_vectors(spark, rows):
    links, group = {r[0]: set() for r in rows}, {r[0]: r[0] for r in rows}
    good = [(i, np.array(v, float), k) for i, v, k, *_ in rows if k is not None and usable(v) and any(v)]
    for i, a, k in good:
        for j, b, other in good:
            if i != j and k == other and a @ b >= 0.98 * np.sqrt((a @ a) * (b @ b)):
                links[i].add(j)
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {x: new if g == old else g for x, g in group.items()}
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (len(links[i]), group[i]) for i in links}
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"block": 64, "share": 150}])
def test_large_group_of_near_copies_keeps_all_links(spark, sizes):
    rng = np.random.default_rng(8)
    middle = rng.normal(size=16)
    vectors = np.array([middle, *(middle + rng.normal(scale=0.13, size=(1500, 16))), *rng.normal(size=(300, 16))], np.float32).astype(float)
    lengths = np.sqrt((vectors * vectors).sum(1))
    near = vectors @ vectors.T >= 0.98 * np.outer(lengths, lengths)
    group = np.arange(len(near))
    while (group != (least := np.where(near, group, len(near)).min(1))).any():
        group = least
    records = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(records)
    spark.conf.set(records, "100")
    try:
        rows = spark.createDataFrame([(i, v.tolist(), 0, 1, 1) for i, v in enumerate(vectors)], SCHEMA)
        found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(rows, **sizes).collect()}
    finally:
        spark.conf.set(records, before)
    assert found == {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(near))}


def test_passes_bring_pairs_of_a_large_label_together():
    rng, largest = np.random.default_rng(9), 10_000_000
    a, b = rng.normal(size=(2, 20_000, 64))
    a /= np.sqrt((a * a).sum(1))[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * b / np.sqrt((b * b).sum(1))[:, None]
    missed = np.ones(len(a), bool)
    for _ in range(passes_for(largest, 0.98)):
        directions = rng.normal(size=(64, int(np.ceil(np.log2(largest / BLOCK)))))
        missed &= ((a @ directions > 0) != (b @ directions > 0)).any(1)
    assert missed.sum() <= 10  # 12 passes miss about 35


def test_top_k_is_exact(spark, rows):
    good = [(i, np.floor(256 * np.array((v + [0.0] * 16)[:16], float)).astype(int)) for i, v, *_ in rows if usable(v)]
    want = []
    for i, a in good:
        if i % 10 == 0:
            best = sorted((-int(a @ b), j) for j, b in good if j != i)[:5]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    asks = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, top_k(spark.createDataFrame(rows, SCHEMA), asks).collect())) == sorted(want)
    assert top_k(spark.createDataFrame([], SCHEMA), asks).count() == 0
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert top_k(few, asks).count() == 2
