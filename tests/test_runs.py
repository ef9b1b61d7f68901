"""Restartable runs and idempotent merges."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fleetwatch.plans import nightly, requests, runs
from fleetwatch.plans.matrix import prepare_matrix, read_sources
from fleetwatch.plans.utilization import merge_utilization
from fleetwatch.sources import read_utilization, work_path
from tests.conftest import as_multiset, data_dir, duck


def test_nightly_run_resumes_a_stopped_run(spark):
    folder = data_dir("sf0.001")
    runs_dir = work_path(spark, folder, "nightly")
    # a run that stopped right after writing its matrix
    stopped = runs.new_run(spark, runs_dir)
    prepare_matrix(*read_sources(spark, folder), stopped, split=True)
    runs.mark_step(spark, stopped, "matrix")
    scores = nightly.nightly_run(spark, folder)
    assert runs.latest_committed(spark, runs_dir) == stopped
    assert {"matrix", "model", "scores", runs.COMMITTED} <= runs.completed_steps(spark, stopped)
    want = duck(folder).sql(requests.REQUEST_STATUS_SQL).fetchall()
    assert as_multiset((r.request_id, r.aircraft_id, r.day, r.status) for r in scores.collect()) == as_multiset(want)
    # the next run starts fresh and rebuilds the same matrix
    nightly.nightly_run(spark, folder)
    newest = runs.latest_committed(spark, runs_dir)
    assert newest != stopped
    first = spark.read.parquet(f"{stopped}/matrix").drop("part").collect()
    second = spark.read.parquet(f"{newest}/matrix").drop("part").collect()
    assert as_multiset(first) == as_multiset(second)


def test_utilization_merge_is_idempotent_and_order_independent(spark):
    util = read_utilization(spark, data_dir("odd"))
    store_a = tempfile.mkdtemp(prefix="fleetwatch-store-")
    store_b = tempfile.mkdtemp(prefix="fleetwatch-store-")
    once = merge_utilization(spark, util, store_a).collect()
    twice = merge_utilization(spark, util, store_a).collect()
    assert as_multiset(once) == as_multiset(twice)
    stored = spark.read.parquet(f"{store_a}/rows")
    assert stored.count() == stored.drop("batch").distinct().count()
    late = util.where(F.col("loaded_at") >= F.lit("2016-06-01").cast("timestamp_ntz"))
    early = util.where(F.col("loaded_at") < F.lit("2016-06-01").cast("timestamp_ntz"))
    merge_utilization(spark, late, store_b)
    in_parts = merge_utilization(spark, early, store_b).collect()
    assert as_multiset(in_parts) == as_multiset(once)
