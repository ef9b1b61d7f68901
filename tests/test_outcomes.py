"""Warnings, worklists and late answers against results worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetwatch import schemas
from fleetwatch.operators import outcomes
from fleetwatch.plans import outcomes as jobs
from fleetwatch.plans import score
from tests.builders import files, interruptions, sensor_file, utilization
from tests.conftest import as_multiset, data_dir, duck

D = dt.date.fromisoformat


def scored(spark, *rows):
    """Rows ``(aircraft_id, 'yyyy-mm-dd', p_maintenance)``."""
    return outcomes.scored_days(spark.createDataFrame([(a, D(d), p) for a, d, p in rows], "aircraft_id string, day date, p_maintenance double"))


def test_worklist_counts_runs_and_shares_positions(spark):
    days = scored(
        spark,
        # a day without data does not break the run; the greatest of a day's rows counts
        ("XY-RUN", "2020-01-01", 0.9), ("XY-RUN", "2020-01-02", 0.5), ("XY-RUN", "2020-01-03", 0.6), ("XY-RUN", "2020-01-09", 0.1), ("XY-RUN", "2020-01-09", 0.8),
        ("XY-END", "2020-01-08", 0.9), ("XY-END", "2020-01-09", 0.2),
        ("XY-ALL", "2020-01-01", 0.7), ("XY-ALL", "2020-01-04", 0.8),
        ("XY-LOW", "2020-02-01", 0.0),
    )
    got = {r.aircraft_id: (r.position, r.day, r.p_maintenance, r.flagged_days) for r in outcomes.inspection_worklist(days).collect()}
    assert got == {
        "XY-RUN": (1, D("2020-01-09"), 0.8, 2), "XY-ALL": (1, D("2020-01-04"), 0.8, 2),
        "XY-END": (3, D("2020-01-09"), 0.2, 0), "XY-LOW": (4, D("2020-02-01"), 0.0, 0),
    }


def test_lead_time_keeps_interruptions_without_warning(spark):
    days = scored(spark, ("XY-ABC", "2020-01-03", 0.9), ("XY-ABC", "2020-01-04", 0.9), ("XY-ABC", "2020-01-06", 0.4), ("XY-ABC", "2020-01-09", 0.7), ("XY-DEF", "2020-02-01", 0.1))
    events = interruptions(
        spark,
        (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay"), (2, "XY-ABC", "2020-01-10 19:00:00", "3453", "Safety"),
        (3, "XY-DEF", "2020-02-01 09:00:00", "3453", "Delay"), (4, "XY-NEW", "2020-02-01 09:00:00", "3453", "Delay"),
        (5, "XY-NEW", "2020-03-01 09:00:00", "3453", "delay"),
    )
    got = {(r.aircraft_id, str(r.event_day)): (r.scored_days, r.flagged_days, r.lead_days) for r in outcomes.warning_lead_time(events, days).collect()}
    assert got == {("XY-ABC", "2020-01-10"): (3, 2, 6), ("XY-DEF", "2020-02-01"): (1, 0, None), ("XY-NEW", "2020-02-01"): (0, 0, None)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_signal_equals_a_plain_loop(spark, folder):
    con = duck(data_dir(folder))
    feats = con.sql(jobs.SIGNAL_BEFORE_INTERRUPTION_SQL.split(",\nahead AS")[0] + "SELECT aircraft_id, day, FH, FC, DM, SensorAVG FROM feats").fetchall()
    starts = con.sql("SELECT aircraftregistration, CAST(starttime AS DATE) FROM operation_interruption WHERE subsystem = '3453' AND kind IN ('Delay', 'Safety', 'AircraftOnGround') AND starttime IS NOT NULL").fetchall()
    groups = {}
    for aircraft, day, *values in feats:
        gaps = [(d - day).days for a, d in starts if a == aircraft and d >= day]
        groups.setdefault(min(gaps, default=None), []).append((aircraft, values))
    want = [(gap, len(rows), len({a for a, _ in rows}), *(sum(v[i] for _, v in rows) / len(rows) for i in range(4))) for gap, rows in groups.items()]
    got = jobs.signal_before_interruption(spark, data_dir(folder)).collect()
    assert None in groups and as_multiset(got) == as_multiset(want)
    assert as_multiset(con.sql(jobs.SIGNAL_BEFORE_INTERRUPTION_SQL).fetchall()) == as_multiset(want)


def test_requests_at_the_very_moment_are_not_late(spark):
    at = lambda h: dt.datetime(2020, 1, 9, h)
    util = utilization(spark, ("XY-ABC", "2020-01-08", None, 1, 1, at(1)), ("XY-ABC", "2020-01-08", 2.0, 1, 1, at(5)), ("XY-ABC", "2020-01-08", 2.5, 1, 1, at(9)))
    name = "080120-AAA-BBB-000{}-XY-ABC.csv"
    texts = [(1, [99], 2), (2, [4, 99], 7), (3, [8, 99], 8)]  # the first has no reading that counts
    landed = files(spark, *[(*sensor_file(name.format(i), values)[:2], at(h)) for i, values, h in texts])
    asked = spark.createDataFrame([(h, "XY-ABC", "080120", at(h)) for h in (4, 5, 6, 7, 8)] + [(20, "XY-ABC", "8.1.20", at(1)), (21, None, "080120", at(1)), (22, "XY-abc", "080120", at(1))], schemas.REQUESTS)
    got = {r.request_id: (r.status_then, r.answerable_at, r.SensorAVG) for r in outcomes.late_requests(asked, util, landed).collect()}
    assert got == {4: ("missing_utilization", at(7), 6.0), 5: ("missing_sensor", at(7), 6.0), 6: ("missing_sensor", at(7), 6.0)}


def test_late_answers_are_those_of_request_scoring(spark):
    folder = data_dir("sf0.01")
    known = {r.request_id: r for r in score.score_requests(spark, folder).collect()}
    late = jobs.answer_pending_requests(spark, folder).collect()
    assert late
    for r in late:
        assert (known[r.request_id].status, known[r.request_id].aircraft_id, known[r.request_id].day) == ("ok", r.aircraft_id, r.day)


def test_measured_requests_add_up(spark):
    folder = data_dir("sf0.01")
    rows = jobs.measure_request_scoring(spark, folder).collect()
    ok = score.score_requests(spark, folder).where(F.col("status") == "ok").count()
    assert sum(r.requests for r in rows) == ok and len({(r.aircraft_id, r.day) for r in rows}) == len(rows)
    marked = {tuple(r) for r in duck(folder).sql("SELECT aircraftregistration, CAST(CAST(starttime AS DATE) - CAST(o AS INT) AS DATE) FROM operation_interruption, range(7) t(o) WHERE subsystem = '3453' AND kind IN ('Delay', 'Safety', 'AircraftOnGround')").fetchall()}
    assert all((r.observed_label == "Maintenance") == ((r.aircraft_id, r.day) in marked) for r in rows)
    measured = {(r.metric, r.label): r.value for r in jobs.request_scoring_metrics(spark, folder).collect()}
    assert len(measured) == 5
    assert measured["accuracy", None] == pytest.approx(sum(r.predicted_label == r.observed_label for r in rows) / len(rows))


def test_whole_jobs_cover_the_fleet(spark):
    folder = data_dir("sf0.01")
    scored_rows = score.score_all_days(spark, folder).select("aircraft_id").distinct().count()
    assert jobs.inspection_worklist(spark, folder).count() == scored_rows
    events = duck(folder).sql("SELECT DISTINCT aircraftregistration, CAST(starttime AS DATE) FROM operation_interruption WHERE subsystem = '3453' AND kind IN ('Delay', 'Safety', 'AircraftOnGround') AND starttime IS NOT NULL").fetchall()
    assert as_multiset((r.aircraft_id, r.event_day) for r in jobs.warning_lead_time(spark, folder).collect()) == as_multiset(events)
