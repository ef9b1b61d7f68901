"""Labels, feature joins and request handling on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import features, interruptions, labels, matrix, requests, utilization
from tests.builders import files, interruptions as events, requests as reqs, sensor_file, utilization as util

D = dt.date.fromisoformat


def test_horizon_covers_event_day_and_six_before(spark):
    ev = events(spark, (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay"))
    days = sorted(r.day for r in interruptions.horizon_marks(ev).collect())
    assert days == [D("2020-01-04") + dt.timedelta(days=i) for i in range(7)]


def test_event_late_in_the_evening_keeps_its_wall_clock_day(spark):
    ev = events(spark, (1, "XY-ABC", "2020-01-10 23:30:00", "3453", "Delay"))
    assert [r.event_day for r in interruptions.qualifying_interruptions(ev).collect()] == [D("2020-01-10")]


def test_only_exact_subsystem_and_kind_qualify(spark):
    ev = events(
        spark,
        (1, "XY-ABC", "2020-01-10 09:00:00", "2100", "Delay"),
        (2, "XY-ABC", "2020-01-10 09:00:00", "3453", "delay"),
        (3, "XY-ABC", "2020-01-10 09:00:00", "3453", None),
        (4, "XY-ABC", "2020-01-10 09:00:00", " 3453", "Delay "),
        (5, "XY-ABC", None, "3453", "Delay"),
    )
    assert interruptions.qualifying_interruptions(ev).count() == 0
    near = {r.interruption_id: r.field for r in interruptions.qualifying_near_misses(ev).collect()}
    assert near == {2: "kind", 4: "both"}


def test_overlapping_events_copy_rows_unless_one_row_per_key(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10))
    f = files(spark, sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [10, 20, 99], day="2020-01-08"))
    ev = events(
        spark,
        (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay"),
        (2, "XY-ABC", "2020-01-12 09:00:00", "3453", "Safety"),
        (3, "XY-ABC", "2020-01-16 09:00:00", "3453", "Safety"),  # too far ahead
    )
    rows = matrix.training_matrix(u, f, ev).collect()
    assert [r.Label for r in rows] == ["Maintenance", "Maintenance"]
    rows = matrix.training_matrix(u, f, ev, one_row_per_key=True).collect()
    assert [r.Label for r in rows] == ["Maintenance"]
    rows = matrix.training_matrix(u, f, events(spark, (9, "XY-ABC", "2020-01-07 09:00:00", "3453", "Delay"))).collect()
    assert [r.Label for r in rows] == ["NoMaintenance"]


def test_one_sided_keys_drop_out_of_features(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10), ("XY-ABC", "2020-01-09", 1.0, 1, 1))
    f = files(
        spark,
        sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [10, 20, 99]),
        sensor_file("100120-AAA-BBB-0001-XY-ABC.csv", [10, 20, 99]),
    )
    got = [(r.aircraft_id, r.day) for r in features.daily_features(u, f).collect()]
    assert got == [("XY-ABC", D("2020-01-08"))]
    cov = {r.day: r.status for r in features.feature_coverage(u, f).collect()}
    assert cov == {D("2020-01-08"): "ok", D("2020-01-09"): "missing_sensor", D("2020-01-10"): "missing_utilization"}


def test_narrowing_to_float(spark):
    df = spark.createDataFrame([(0.1, 2, 3, 0.1)], "FH double, FC int, DM int, SensorAVG double")
    row = features.narrow_features(df).select(F.col("FH").cast("double"), F.col("SensorAVG").cast("double")).first()
    assert row.FH == pytest.approx(0.10000000149011612, abs=0)
    assert row.SensorAVG == 0.10000000149011612


def test_null_kpis_are_set_aside_with_first_null_column(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", None, None, 1), ("XY-ABC", "2020-01-09", 1.0, 1, None))
    reasons = sorted(r.reason for r in utilization.utilization_quarantine(u).collect())
    assert reasons == ["null_delayedminutes", "null_flighthours"]
    assert utilization.keyed_kpis(u).count() == 0


def test_current_version_prefers_latest_then_most_complete(spark):
    t1, t2 = dt.datetime(2020, 1, 9), dt.datetime(2020, 1, 10)
    u = util(
        spark,
        ("XY-ABC", "2020-01-08", 1.0, 1, 1, t1),
        ("XY-ABC", "2020-01-08", 1.0, 1, 1, t1),  # exact repeat
        ("XY-ABC", "2020-01-08", None, 2, 2, t2),
        ("XY-ABC", "2020-01-08", 3.0, 2, 2, t2),
    )
    row = utilization.current_utilization(u).first()
    assert (row.flighthours, row.versions) == (3.0, 3)
    # the result depends only on the set of rows, not their order or repetition
    again = utilization.current_utilization(u.union(u).orderBy(F.rand(7))).first()
    assert again == row


def test_request_days_and_status(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10), ("XY-DEF", "2020-01-08", 2.5, 2, 10))
    f = files(spark, sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [10, 20, 99]))
    r = reqs(
        spark,
        (1, "XY-ABC", "080120"),
        (2, "xy-abc", "080120"),  # case matters
        (3, "XY-DEF", "080120"),
        (4, "XY-ABC", "080120 "),  # padding makes the day invalid
        (5, None, "080120"),
        (6, "XY-ABC", "010168"),
    )
    got = {x.request_id: x.status for x in requests.request_status(r, u, f).collect()}
    assert got == {1: "ok", 2: "missing_utilization", 3: "missing_sensor", 4: "invalid_request",
                   5: "invalid_request", 6: "missing_utilization"}
    days = {x.request_id: x.day for x in requests.parse_request_day(r).collect()}
    assert days[6] == D("2068-01-01") and days[4] is None


def test_lookup_sensor_files_matches_prefix_and_suffix_exactly(spark):
    f = files(
        spark,
        sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [1]),
        sensor_file("080120-AAA-BBB-0002-XY-ABD.csv", [1]),
        sensor_file("090120-AAA-BBB-0001-XY-ABC.csv", [1]),
    )
    r = reqs(spark, (1, "XY-ABC", "080120"), (2, "ABC", "0801"), (3, "XY-ABC", ""), (4, "xy-abc", "080120"),
             (5, "1-XY-ABC", "080120-AAA-BBB-000"))
    got = sorted((x.request_id, x.path[-30:-4]) for x in requests.lookup_sensor_files(r, f).collect())
    brute = sorted(
        (rid, p[-30:-4])
        for rid, a, d in [(1, "XY-ABC", "080120"), (2, "ABC", "0801"), (3, "XY-ABC", ""), (4, "xy-abc", "080120"),
                          (5, "1-XY-ABC", "080120-AAA-BBB-000")]
        for p in [x.path for x in f.collect()]
        if p[-30:-4].startswith(d) and p[-30:-4].endswith(a)
    )
    assert got == brute
    assert (5, "080120-AAA-BBB-0001-XY-ABC") in got


def test_day_labels_count_marks(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", None, 2, 10))
    ev = events(spark, (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay"),
                (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay"))
    row = labels.day_labels(u, ev).first()
    assert (row.n_marks, row.Label) == (2, "Maintenance")


def test_score_one_request_with_typed_texts(spark):
    from fleetwatch.plans import score
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    row = spark.read.parquet(f"{folder}/scoring_requests.parquet").orderBy("request_id").first()
    typed = score.score_one_request(spark, folder, row.aircraft, row.day_text).collect()
    default = score.score_one_request(spark, folder).collect()
    assert len(typed) == len(default) == 1
    assert typed[0] == default[0]
    missing = score.score_one_request(spark, folder, "ZZ-ZZZ", "010116").collect()
    assert [(r.status, r.predicted_label) for r in missing] == [("missing_utilization", None)]
    bad = score.score_one_request(spark, folder, "ZZ-ZZZ", "310216").collect()
    assert [(r.day, r.status) for r in bad] == [(None, "invalid_request")]


def test_invalid_rows_can_fail_the_job(spark):
    from fleetwatch.operators import sensors

    u = util(spark, ("XY-ABC", "2020-01-08", None, 2, 10))
    with pytest.raises(Exception, match="null KPI"):
        utilization.keyed_kpis(u, on_invalid="error").collect()
    assert utilization.keyed_kpis(u).count() == 0
    f = files(spark, sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [1, "x", 3, 4]))
    with pytest.raises(Exception, match="bad_value"):
        sensors.good_files(f, on_invalid="error").collect()
    assert sensors.good_files(f).count() == 0


def test_streamed_scores_see_only_data_that_had_arrived(spark):
    from fleetwatch.operators import model, sensors
    from fleetwatch.streaming.jobs import score_as_of
    from tests.builders import T0

    day = dt.timedelta(days=1)
    u = util(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10, T0 + 2 * day))
    f = spark.createDataFrame(
        [("landing/sensors/080120-AAA-BBB-0001-XY-ABC.csv", sensor_file("x", [10, 20, 99])[1], T0 + 4 * day)],
        "path string, content string, arrived_at timestamp_ntz",
    )
    training = spark.createDataFrame([(2.5, 2, 10, 15.0, "Maintenance"), (1.0, 1, 1, 5.0, "NoMaintenance")],
                                     "FH double, FC int, DM int, SensorAVG double, Label string")
    indexer = model.fit_label_indexer(training)
    fitted = model.fit_tree(indexer.transform(training), indexer)
    asked = spark.createDataFrame(
        [(1, "XY-ABC", "080120", T0 + day), (2, "XY-ABC", "080120", T0 + 3 * day), (3, "XY-ABC", "080120", T0 + 5 * day)],
        "request_id long, aircraft string, day_text string, requested_at timestamp_ntz",
    )
    sums = sensors.good_files(f).select("aircraft_id", "day", "arrived_at", "total", "n")
    got = {r.request_id: (r.status, r.predicted_label) for r in score_as_of(fitted, asked, utilization.keyed_kpis(u), sums).collect()}
    assert got == {1: ("missing_utilization", None), 2: ("missing_sensor", None), 3: ("ok", "Maintenance")}


def test_strict_matrix_fails_on_bad_input(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10))
    good = files(spark, sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [10, 20, 99]))
    bad = files(spark, sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [10, "-", 20, 99]))
    ev = events(spark, (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay"))
    assert matrix.training_matrix(u, good, ev, on_invalid="error").count() == 1
    with pytest.raises(Exception, match="bad_value"):
        matrix.training_matrix(u, bad, ev, on_invalid="error").collect()
    assert matrix.training_matrix(u, bad, ev).count() == 0


def test_point_in_time_counts_same_day_files_by_time(spark):
    from fleetwatch.operators import sensors
    from fleetwatch.streaming.jobs import as_of_features

    u = util(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10, dt.datetime(2020, 1, 8, 23, 0)))
    at = lambda h: dt.datetime(2020, 1, 12, h, 0)
    f = spark.createDataFrame(
        [
            ("a/080120-AAA-BBB-0001-XY-ABC.csv", sensor_file("x", [10, 20, 99])[1], dt.datetime(2020, 1, 10, 8, 0)),
            ("a/080120-AAA-BBB-0002-XY-ABC.csv", sensor_file("x", [40, 99])[1], at(9)),
            ("a/080120-AAA-BBB-0003-XY-ABC.csv", sensor_file("x", [100, 99])[1], at(15)),
        ],
        "path string, content string, arrived_at timestamp_ntz",
    )
    asked = spark.createDataFrame(
        [(1, "XY-ABC", "080120", at(12)), (2, "XY-ABC", "080120", at(16)), (3, "XY-ABC", "080120", dt.datetime(2020, 1, 11))],
        "request_id long, aircraft string, day_text string, requested_at timestamp_ntz",
    )
    sums = sensors.good_files(f).select("aircraft_id", "day", "arrived_at", "total", "n")
    got = {r.request_id: r.SensorAVG for r in as_of_features(asked, utilization.keyed_kpis(u), sums).collect()}
    assert got == {1: pytest.approx(70 / 3), 2: pytest.approx(170 / 4), 3: pytest.approx(15.0)}
