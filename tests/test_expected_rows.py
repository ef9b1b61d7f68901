"""Jobs over repeats, ties and nulls, against results worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fleetwatch.operators import interruptions, labels, matrix, model, requests, sensors, trends, utilization
from tests.builders import T0, files, interruptions as events, requests as reqs, sensor_file, utilization as util

D = dt.date.fromisoformat
LATER = T0 + dt.timedelta(days=1)
MORNING = "2020-01-10 09:00:00"


def rows(table, *columns):
    return sorted(map(tuple, table.select(*columns).collect()), key=str)


def test_double_reports_collapse_to_the_smallest_id(spark):
    ev = events(
        spark,
        (7, "XY-ABC", MORNING, "3453", "Delay", LATER),
        (3, "XY-ABC", MORNING, "3453", "Delay", LATER),
        (9, "XY-ABC", MORNING, "3453", "Delay", T0),
        (4, "XY-ABC", MORNING, "3453", "delay"),
        (5, None, None, None, None),
        (5, None, None, None, None),
    )
    found = rows(interruptions.dedupe_interruptions(ev), "interruption_id", "reported_at", "copies")
    assert found == [(3, T0, 3), (4, T0, 1), (5, T0, 2)]


def test_resent_events_load_once_and_missing_starts_are_set_aside(spark):
    sent = (1, "XY-ABC", "2020-01-10 23:59:59", "3453", "Delay")
    usable, rejected = interruptions.load_interruptions(events(spark, sent, sent, (2, "XY-ABC", None, "3453", "Delay")))
    assert rows(usable, "interruption_id", "event_day") == [(1, D("2020-01-10"))]
    assert rows(rejected, "interruption_id", "reason") == [(2, "null_starttime")]


def test_overlapping_weeks_mark_a_day_once(spark):
    first = (1, "XY-ABC", MORNING, "3453", "Delay")
    ev = events(spark, first, first, (2, "XY-ABC", "2020-01-12 09:00:00", "3453", "Safety"), (3, "XY-DEF", MORNING, "2100", "Delay"))
    found = rows(interruptions.interruption_marks_per_aircraft(ev), "aircraft_id", "events", "distinct_ids", "marked_days")
    assert found == [("XY-ABC", 3, 2, 9)]  # January 4 to 12


def test_versions_tell_repeats_from_corrections(spark):
    u = util(
        spark,
        ("XY-ABC", "2020-01-08", 2.5, 2, 10),
        ("XY-ABC", "2020-01-08", 2.5, 2, 10),
        ("XY-ABC", "2020-01-09", None, 1, 0),
        ("XY-ABC", "2020-01-09", 1.5, 1, 0, LATER),
        ("XY-ABC", "2020-01-10", 9.0, 1, 0),
    )
    found = rows(utilization.utilization_versions(u), "timeid", "rows", "distinct_rows", "changed", "fh_first", "fh_last")
    assert found == [(D("2020-01-08"), 2, 1, False, 2.5, 2.5), (D("2020-01-09"), 2, 2, True, None, 1.5)]


def test_repeated_requests_name_the_smallest_id_of_a_tie(spark):
    r = reqs(spark, (8, "XY-ABC", "080120"), (6, "XY-ABC", "080120"), (1, "xy-abc", "080120"), (2, "XY-ABC", "080120\n"), (3, None, "080120"))
    found = rows(requests.repeated_requests(r), "aircraft", "day", "requests", "first_request_id")
    assert found == [("XY-ABC", D("2020-01-08"), 2, 6), ("xy-abc", D("2020-01-08"), 1, 1)]


def test_lookup_returns_every_loaded_row(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10), ("XY-ABC", "2020-01-08", 2.5, 2, 10), ("XY-ABC", "2020-01-09", 1.0, 1, 1))
    r = reqs(spark, (1, "XY-ABC", "080120"), (2, "XY-ABC", "310220"), (3, None, "080120"))
    assert rows(requests.lookup_utilization(r, u), "request_id", "flighthours") == [(1, 2.5), (1, 2.5)]


def test_interruption_rate_counts_corrected_hours_and_each_event_once(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", 100.0, 2, 10), ("XY-ABC", "2020-01-08", 4.0, 2, 10, LATER), ("XY-DEF", "2020-01-09", 6.0, 1, 1))
    sent = (1, "XY-ABC", MORNING, "3453", "Delay")
    ev = events(spark, sent, sent, (2, "XY-ABC", "2020-02-01 00:00:00", "3453", "Delay"))
    found = trends.interruption_rate(u, ev).orderBy("month").collect()
    assert [(r.flight_hours, r.aircraft, r.interruptions, r.per_1000_fh) for r in found] == [(10.0, 2, 1, 100.0), (0.0, 0, 1, None)]


def test_file_means_leave_out_the_last_reading_and_bad_files(spark):
    name = "080120-AAA-BBB-000{}-XY-ABC.csv"
    landed = files(spark, sensor_file(name.format(1), [1, 2, 6, 99]), sensor_file(name.format(2), ["+4", 99], crlf=True), sensor_file(name.format(3), [1, "x", 99]), sensor_file(name.format(4), [99]))
    found = rows(sensors.file_sensor_mean(landed), "path", "aircraft_id", "day", "mean", "n")
    day = D("2020-01-08")
    assert found == [(f"landing/sensors/{name.format(i)}", "XY-ABC", day, mean, n) for i, mean, n in ((1, 3.0, 3), (2, 4.0, 1))]


def test_features_are_packed_in_order_and_narrowed(spark):
    u = util(spark, ("XY-ABC", "2020-01-08", 0.1, 2, 10))
    m = matrix.training_matrix(u, files(spark, sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [20, 20.5, 99])), events(spark))
    (found,) = model.assemble_features(m).collect()
    assert (found.features, found.Label) == ([0.10000000149011612, 2.0, 10.0, 20.25], "NoMaintenance")


def test_readings_of_the_next_day_are_off_day(spark):
    name = "080120-AAA-BBB-0001-XY-ABC.csv"
    text = "date;series;value\n2020-01-08 23:58:00.000;eventData;1\n2020-01-09 00:03:00.000;eventData;2\nnever;eventData;3\n2020-01-09 00:08:00.000;eventData;4\n"
    (found,) = sensors.off_day_readings(files(spark, (name, text, T0))).collect()
    assert (found.off_day, found.total, found.first_off_ts) == (1, 3, dt.datetime(2020, 1, 9, 0, 3))


def test_labels_change_only_for_days_without_an_earlier_report(spark):
    u = util(spark, *[("XY-ABC", f"2020-01-{d:02d}", 1.0, 1, 1) for d in (3, 4, 9, 10, 12)])
    ev = events(spark, (1, "XY-ABC", MORNING, "3453", "Delay", T0), (2, "XY-ABC", "2020-01-12 09:00:00", "3453", "Delay", LATER), (3, "XY-ABC", "2020-01-12 10:00:00", "3453", "Safety", LATER))
    found = rows(labels.relabel_on_late_interruptions(u, ev, T0), "day", "label_at_cutoff", "label_final", "late_events")
    assert found == [(D("2020-01-12"), "NoMaintenance", "Maintenance", 2)]


def test_a_series_goes_on_while_each_event_follows_within_a_week(spark):
    at = lambda i, start, kind="Delay", subsystem="2100": (i, "XY-ABC", start, subsystem, kind)
    ev = events(
        spark,
        at(1, "2020-01-01 23:00:00"), at(2, "2020-01-07 01:00:00"), at(2, "2020-01-07 01:00:00"), at(3, "2020-01-07 01:00:00", "AircraftOnGround"), at(4, "2020-01-13 05:00:00"),
        at(5, "2020-01-20 05:00:00"), at(6, "2020-01-21 05:00:00", "Inspection"), at(7, "2020-01-21 05:00:00", subsystem="2100 "), at(8, "2020-01-21 05:00:00", subsystem=None),
        at(9, "2020-03-01 01:00:00", "Safety"), at(10, "2020-03-01 02:00:00", "Safety"),
    )
    T = dt.datetime.fromisoformat
    found = rows(interruptions.chronic_defects(ev), "subsystem", "first_start", "last_start", "events", "grounded")
    assert found == [("2100", T("2020-01-01 23:00:00"), T("2020-01-13 05:00:00"), 3, True), ("2100", T("2020-03-01 01:00:00"), T("2020-03-01 02:00:00"), 2, False)]
