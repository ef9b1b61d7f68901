"""Scoring jobs: statuses, row coverage and consistency with the saved model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import model
from fleetwatch.plans import matrix, nightly, requests, score, train
from fleetwatch.sources import work_path
from tests.conftest import as_multiset, data_dir, duck

LABELS = {"Maintenance", "NoMaintenance"}


def test_score_requests_statuses_match_their_sql(spark):
    folder = data_dir("odd")
    rows = score.score_requests(spark, folder).collect()
    want = duck(folder).sql(requests.REQUEST_STATUS_SQL).fetchall()
    assert as_multiset((r.request_id, r.aircraft_id, r.day, r.status) for r in rows) == as_multiset(want)
    for r in rows:
        assert (r.predicted_label in LABELS) if r.status == "ok" else r.predicted_label is None


def test_scoring_each_key_once_answers_every_request_alike(spark):
    folder = data_dir("odd")
    assert as_multiset(score.score_requests_dedup(spark, folder).collect()) == as_multiset(score.score_requests(spark, folder).collect())


def test_score_all_days_and_fleet_risk(spark):
    folder = data_dir("sf0.01")
    scored = score.score_all_days(spark, folder).collect()
    feats = duck(folder).sql(matrix.DAILY_FEATURES_SQL).fetchall()
    assert len(scored) == len(feats)
    assert as_multiset((r.aircraft_id, r.day, r.FC, r.DM) for r in scored) == \
        as_multiset((f[0], f[1], f[3], f[4]) for f in feats)
    assert {r.predicted_label for r in scored} <= LABELS
    brute = {}
    for r in scored:
        seen, flagged = brute.setdefault(r.day, (set(), set()))
        seen.add(r.aircraft_id)
        if r.predicted_label == "Maintenance":
            flagged.add(r.aircraft_id)
    risk = {r.day: (r.aircraft, r.flagged) for r in score.fleet_daily_risk(spark, folder).collect()}
    assert risk == {d: (len(s), len(f)) for d, (s, f) in brute.items()}


def test_predict_matrix_is_consistent(spark):
    folder = data_dir("sf0.01")
    rows = train.predict_matrix(spark, folder).collect()
    assert len(rows) == len(duck(folder).sql(matrix.TRAINING_MATRIX_SQL).fetchall())
    for r in rows:
        assert 0.0 <= r.p_maintenance <= 1.0
        assert r.predicted_label == ("Maintenance" if r.p_maintenance > 0.5 else "NoMaintenance")


def test_hash_split_run_measures_its_held_out_rows(spark):
    folder = data_dir("sf0.01")
    measured = {(r.metric, r.label): r.value for r in train.train_with_hash_split(spark, folder).collect()}
    run = train.runs.latest_committed(spark, train.training_runs_dir(spark, folder, train.HASH))
    fitted = model.load_model(train.saved_by(spark, run)[0])
    keyed = spark.read.parquet(f"{run}/matrix")
    test = model.split_by_key_hash(keyed).where(F.col("part") == "test")
    preds = model.predict(fitted, test).select("Label", "predicted_label").collect()
    correct = sum(1 for p in preds if p.Label == p.predicted_label)
    assert measured[("accuracy", None)] == pytest.approx(correct / len(preds))
    buckets = model.split_by_key_hash(keyed).select("bucket", "part").distinct().collect()
    assert all((b.part == "train") == (b.bucket < 70) for b in buckets)


def test_request_status_starts_no_job_and_moves_no_file_text(spark):
    from fleetwatch.operators import requests as req
    from fleetwatch.sources import read_requests, read_sensor_files, read_utilization

    folder = data_dir("odd")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    found = req.request_status(read_requests(spark, folder), read_utilization(spark, folder), read_sensor_files(spark, folder))
    assert set(tracker.getJobIdsForGroup()) == before
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("content" in line for line in exchanges)


def test_scoring_takes_the_model_of_a_nightly_run(spark):
    folder = data_dir("sf0.001")
    scored = as_multiset(nightly.nightly_run(spark, folder).collect())
    newest = train.runs.latest_committed(spark, work_path(spark, folder, "nightly"))
    assert train.runs.served(spark, train.model_path(spark, folder)) == train.saved_by(spark, newest)[0]
    assert as_multiset(score.score_requests(spark, folder).collect()) == scored
