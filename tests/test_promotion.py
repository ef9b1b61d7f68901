"""One path serves the model: trainings and promotions replace it, all scoring reads it (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetwatch.plans import promote, runs, score, train
from fleetwatch.sources.matrix_csv import write_matrix_csv
from tests.builders import files, interruptions, requests, sensor_file, utilization


def write_tables(folder, util, sensor, events, reqs):
    for name, table in zip(("aircraft_utilization", "sensor_files", "operation_interruption", "scoring_requests"), (util, sensor, events, reqs)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """In 2019, interruptions fall on days with many cycles; from 2020 on, on days with few."""
    days = [dt.date(2019, 7, 1) + dt.timedelta(weeks=2 * i) for i in range(50)]
    util, sensor, events = [], [], []
    for i, day in enumerate(days):
        for k, aircraft in enumerate(("XY-AAA", "XY-BBB")):
            busy = (i + k) % 2 == 0
            util.append((aircraft, day.isoformat(), 5.0, 9 if busy else 1, 0))
            sensor.append(sensor_file(f"{day:%d%m%y}-ABC-DEF-0001-{aircraft}.csv", [1, 2, 3, 4]))
            if busy == (day.year == 2019):
                events.append((len(events), aircraft, f"{day} 12:00:00", "3453", "Delay"))
    reqs = requests(spark, (1, "XY-AAA", f"{days[-1]:%d%m%y}"), (2, "XY-BBB", f"{days[-1]:%d%m%y}"))
    return write_tables(tmp_path_factory.mktemp("fleet") / "t", utilization(spark, *util), files(spark, *sensor), interruptions(spark, *events), reqs)


def answers(spark, fleet, **path):
    return {r.request_id: r.predicted_label for r in score.score_requests(spark, fleet, **path).collect()}


def test_promotion_replaces_the_model_that_scoring_reads(spark, fleet):
    old = promote.retrain_and_promote(spark, fleet, None, "2019-12-31", "2019-09-30", "2020-06-01").collect()
    assert [r.model for r in old if r.kept] == ["current"]  # both are wrong alike
    before = answers(spark, fleet)
    new = {r.model: r for r in promote.retrain_and_promote(spark, fleet, None, "2019-12-25", "2020-12-31", "2021-01-01").collect()}
    assert [(r.train_rows, r.test_rows, r.accuracy, r.kept) for r in (new["current"], new["candidate"])] == [(26, 20, 0.0, False), (80, 20, 1.0, True)]
    after = answers(spark, fleet)
    assert set(before.values()) == set(after.values()) == {"Maintenance", "NoMaintenance"}
    assert all(before[i] != after[i] for i in before)


def test_missing_models_and_missing_test_rows(spark, fleet, tmp_path):
    path = str(tmp_path / "model")
    assert promote.retrain_and_promote(spark, fleet, path, "2018-01-01", "2018-01-01").count() == 0
    assert runs.served(spark, path) is None
    (only,) = promote.retrain_and_promote(spark, fleet, path, "2018-01-01", "2020-01-01", "2030-01-01").collect()
    assert (only.model, only.test_rows, only.accuracy, only.kept) == ("candidate", 0, None, True)
    both = promote.retrain_and_promote(spark, fleet, path, "2019-09-30", "2020-12-31", "2030-01-01").collect()
    assert [(r.model, r.accuracy, r.kept) for r in both] == [("current", None, True), ("candidate", None, False)]


def test_training_on_an_exported_matrix_replaces_model_and_metrics(spark, fleet, tmp_path):
    matrix = spark.createDataFrame([(float(i % 9), 1, 0, 1.5, "Maintenance" if i % 9 > 4 else "NoMaintenance") for i in range(300)], "FH double, FC int, DM int, SensorAVG double, Label string")
    csv, to_model, to_metrics = (str(tmp_path / name) for name in ("csv", "model", "metrics"))
    write_matrix_csv(matrix, csv)
    first = train.train_and_evaluate(spark, fleet, csv, to_model, to_metrics)
    assert {r.metric: r.value for r in first.collect()}["accuracy"] == 1.0
    assert set(answers(spark, fleet, model_path=to_model).values()) == {"Maintenance"}  # 5 flight hours
    former = runs.served(spark, to_model)
    write_matrix_csv(matrix.replace({"Maintenance": "NoMaintenance", "NoMaintenance": "Maintenance"}, subset="Label"), csv)
    train.train_and_evaluate(spark, fleet, csv, to_model, to_metrics)
    assert runs.served(spark, to_model) != former
    assert set(answers(spark, fleet, model_path=to_model).values()) == {"NoMaintenance"}
    assert spark.read.parquet(runs.served(spark, to_metrics)).count() == 5
    assert set(answers(spark, fleet, model_path=former).values()) == {"Maintenance"}  # still there for going back
