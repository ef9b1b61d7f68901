"""Sensor reading rules on hand-made files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import sensors
from tests.builders import files, sensor_file

NAME = "020120-AAA-BBB-0001-XY-ABC.csv"


def daily(spark, rule, *rows):
    return {(r.aircraft_id, r.day): r for r in sensors.daily_sensor_mean(files(spark, *rows), rule).collect()}


def test_last_reading_is_dropped_by_default(spark):
    got = daily(spark, sensors.DEFAULT_RULE, sensor_file(NAME, [10, 20, 90]))
    assert got[("XY-ABC", dt.date(2020, 1, 2))].SensorAVG == pytest.approx(15.0)
    got = daily(spark, sensors.ALL_LINES_RULE, sensor_file(NAME, [10, 20, 90]))
    assert got[("XY-ABC", dt.date(2020, 1, 2))].SensorAVG == pytest.approx(40.0)


def test_unterminated_file_loses_two_readings(spark):
    got = daily(spark, sensors.DEFAULT_RULE, sensor_file(NAME, [10, 20, 90], terminated=False))
    assert got[("XY-ABC", dt.date(2020, 1, 2))].SensorAVG == pytest.approx(10.0)
    got = daily(spark, sensors.ALL_LINES_RULE, sensor_file(NAME, [10, 20, 90], terminated=False))
    assert got[("XY-ABC", dt.date(2020, 1, 2))].SensorAVG == pytest.approx(40.0)


def test_crlf_file_behaves_as_lf(spark):
    got = daily(spark, sensors.DEFAULT_RULE, sensor_file(NAME, [10, 20, 90], crlf=True))
    assert got[("XY-ABC", dt.date(2020, 1, 2))].SensorAVG == pytest.approx(15.0)


def test_files_weigh_by_reading_count(spark):
    got = daily(
        spark,
        sensors.DEFAULT_RULE,
        sensor_file(NAME, [10, 20, 99]),
        sensor_file("020120-AAA-BBB-0002-XY-ABC.csv", [60, 99]),
    )
    row = got[("XY-ABC", dt.date(2020, 1, 2))]
    assert row.SensorAVG == pytest.approx(30.0)
    assert (row.n_readings, row.n_files) == (3, 2)


def test_readings_dated_next_day_count_for_the_name_day(spark):
    got = daily(spark, sensors.DEFAULT_RULE, sensor_file(NAME, [10, 20, 99], day="2020-01-03"))
    assert list(got) == [("XY-ABC", dt.date(2020, 1, 2))]


def test_resent_copy_counts_again(spark):
    got = daily(
        spark,
        sensors.DEFAULT_RULE,
        sensor_file(NAME, [10, 20, 99]),
        sensor_file(NAME, [10, 20, 99], folder="landing/sensors/resent"),
    )
    assert got[("XY-ABC", dt.date(2020, 1, 2))].n_files == 2


def test_bad_files_are_quarantined_with_reason(spark):
    df = files(
        spark,
        sensor_file("310215-AAA-BBB-0001-XY-ABC.csv", [1, 2, 3]),  # impossible day
        sensor_file("020120-AAA-BBB-0002-XY-ABC.csv", [5]),  # one reading: nothing kept
        sensor_file("020120-AAA-BBB-0003-XY-ABC.csv", [1, "x", 3, 4]),  # unreadable value
        sensor_file("020120-AAA-BBB-0004-XY-ABC.csv", [1, "41,7", 3, 4]),
        sensor_file("020120-AAA-BBB-0005-XY-ABC.csv", [1, "1.5d", 3, 4]),  # a Java-only number form
        ("landing/sensors/020120-AAA-BBB-0006-XY-ABC.csv", "", None),  # empty file
        sensor_file("020120-AAA-BBB-0007-XY-ABC.csv", [1, " 2 ", 3]),  # padded value is fine
    )
    got = {r.path.rsplit("/", 1)[-1][:25]: (r.reason, r.bad_line) for r in sensors.sensor_file_quarantine(df).collect()}
    assert got == {
        "310215-AAA-BBB-0001-XY-AB": ("bad_day", None),
        "020120-AAA-BBB-0002-XY-AB": ("no_readings", None),
        "020120-AAA-BBB-0003-XY-AB": ("bad_value", 2),
        "020120-AAA-BBB-0004-XY-AB": ("bad_value", 2),
        "020120-AAA-BBB-0005-XY-AB": ("bad_value", 2),
        "020120-AAA-BBB-0006-XY-AB": ("no_readings", None),
    }
    means = sensors.daily_sensor_mean(df).collect()
    assert [(r.n_files, r.n_readings) for r in means] == [(1, 2)]


def test_century_rule_of_file_days(spark):
    df = files(
        spark,
        sensor_file("010168-AAA-BBB-0001-XY-ABC.csv", [1, 2]),
        sensor_file("010169-AAA-BBB-0001-XY-ABC.csv", [1, 2]),
    )
    got = sorted(r.day for r in sensors.sensor_file_keys(df).collect())
    assert got == [dt.date(1969, 1, 1), dt.date(2068, 1, 1)]


def test_stem_ignores_folder_and_extension_case(spark):
    df = files(
        spark,
        sensor_file("020120-AAA-BBB-0001-xy-abc.CSV", [1, 2]),
        sensor_file("020120-AAA-BBB-0001-xy-abc.CSV", [1, 2], folder="landing/sensors/resent"),
    )
    keys = {(r.aircraft_id, r.day, r.valid) for r in sensors.sensor_file_keys(df).collect()}
    assert keys == {("xy-abc", dt.date(2020, 1, 2), True)}


def test_readings_keep_line_numbers(spark):
    df = files(spark, sensor_file(NAME, [10, 20, 30, 40]))
    got = [(r.line_no, r.value) for r in sensors.sensor_readings(df).orderBy("line_no").collect()]
    assert got == [(1, 10.0), (2, 20.0), (3, 30.0)]
    got = [(r.line_no, r.value) for r in sensors.sensor_readings(df, sensors.ALL_LINES_RULE).orderBy("line_no").collect()]
    assert got == [(1, 10.0), (2, 20.0), (3, 30.0), (4, 40.0)]


def test_late_files(spark):
    on_time = ("landing/sensors/020120-AAA-BBB-0001-XY-ABC.csv", "h\n", dt.datetime(2020, 1, 3, 23, 59))
    late = ("landing/sensors/020120-AAA-BBB-0002-XY-ABC.csv", "h\n", dt.datetime(2020, 1, 4, 0, 0))
    later = ("landing/sensors/020120-AAA-BBB-0003-XY-ABC.csv", "h\n", dt.datetime(2020, 1, 10, 12, 0))
    got = {r.path[-30:-4]: r.days_late for r in sensors.late_sensor_files(files(spark, on_time, late, later)).collect()}
    assert got == {"020120-AAA-BBB-0002-XY-ABC": 1, "020120-AAA-BBB-0003-XY-ABC": 7}


def test_approx_quantiles_are_within_one_percent_of_rank(spark):
    values = list(range(1, 402))
    df = files(spark, sensor_file(NAME, values + [0]))
    row = sensors.approx_sensor_quantiles(df).collect()[0]
    n = row.n
    assert n == len(values)
    for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        rank = sum(1 for x in values if x <= v)
        assert abs(rank - q * n) <= 0.01 * n


def test_gaps_between_consecutive_readings(spark):
    text = "\n".join([
        "date;series;value",
        "2020-01-02 10:00:00.000;eventData;1",
        "2020-01-02 10:05:00.000;eventData;2",
        "2020-01-02 10:20:00.500;eventData;3",
        "bad-time;eventData;4",
        "2020-01-02 10:30:00.000;eventData;5",
        "2020-01-02 10:35:00.000;eventData;6",
    ]) + "\n"
    df = files(spark, ("landing/sensors/" + NAME, text, None))
    row = sensors.sensor_gaps(df).first()
    # kept readings: lines 1-5; the unreadable timestamp breaks two pairs
    assert (row.files, row.pairs, row.long_gaps, row.max_gap_s) == (1, 2, 1, 900.5)


def test_number_forms_read_like_plain_decimal_text(spark):
    from fleetwatch.functions.text import third_field_number

    # made-up reading lines covering accepted and rejected number forms
    forms = {"1.5": 1.5, " 2 ": 2.0, "3\r": 3.0, "1_000": 1000.0, ".5": 0.5, "5.": 5.0, "+1e2": 100.0,
             "-inf": float("-inf"), "x": None, "41,7": None, "-": None, "": None, "1.5d": None, "0x10": None,
             "1__0": None}
    rows = [(f"2020-01-02 10:00:00.000;eventData;{k}",) for k in forms]
    got = {r.line.split(";")[2]: r.v for r in
           spark.createDataFrame(rows, "line string").select("line", third_field_number(F.col("line")).alias("v")).collect()}
    assert got == forms
    nan = spark.createDataFrame([("a;b;-nan",)], "line string").select(third_field_number(F.col("line")).alias("v")).first()
    assert nan.v != nan.v


def test_small_group_percentiles_take_the_nearest_rank(spark):
    # 24 readings in one file, the last one dropped: 23 kept readings 1..23
    df = files(spark, sensor_file(NAME, list(range(1, 25))))
    row = sensors.approx_fleet_reading_quantiles(df).first()
    assert row.n == 23
    # 0.05 * 23 = 1.15 -> rank 1; 0.5 * 23 = 11.5 -> rank 12; 0.95 * 23 = 21.85 -> rank 22
    assert (row.p05, row.p50, row.p95) == (1.0, 12.0, 22.0)
