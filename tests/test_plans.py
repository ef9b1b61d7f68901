"""Plan shape of the main jobs: JVM-only evaluation, equi-joins, pushed filters, pruned columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import features, matrix, requests, sensors
from fleetwatch.sources import read_interruptions, read_requests, read_sensor_files, read_utilization
from fleetwatch.streaming import jobs as streams
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark):
    folder = data_dir("sf0.01")
    return (read_utilization(spark, folder), read_sensor_files(spark, folder), read_interruptions(spark, folder),
            read_requests(spark, folder))


def jobs(sources):
    util, files, events, reqs = sources
    return {
        "training_matrix": matrix.training_matrix(util, files, events),
        "daily_features": features.daily_features(util, files),
        "request_status": requests.request_status(reqs, util, files),
        "lookup_sensor_files": requests.lookup_sensor_files(reqs, files),
        "sensor_readings": sensors.sensor_readings(files),
    }


@pytest.mark.parametrize("name", ["training_matrix", "daily_features", "request_status", "lookup_sensor_files",
                                  "sensor_readings"])
def test_no_python_evaluation_or_pairwise_joins(sources, name):
    text = plan_text(jobs(sources)[name])
    for node in FORBIDDEN:
        assert node not in text


def test_filters_and_columns_reach_the_scans(sources):
    text = plan_text(jobs(sources)["training_matrix"])
    assert "EqualTo(subsystem,3453)" in text
    assert "IsNotNull(flighthours)" in text
    # remarks are kilobytes of free text: never read for the matrix
    assert "remarks" not in text
    assert "loaded_at" not in text


def test_sensor_text_is_parsed_once_per_file(sources):
    text = plan_text(jobs(sources)["daily_features"])
    assert text.count("split(content") == 1


@pytest.mark.parametrize("most_paths", [0, 1000])
def test_taking_in_files_moves_no_text(spark, sources, tmp_path, most_paths):
    files, out = sources[1], str(tmp_path)
    taken = files.where(F.crc32("path") % 3 == 0)
    streams.write_readings_batch(taken, 0, out)
    limits = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold",)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for parse in (sensors.parse_files, lambda f: sensors.good_files(f).select("path", "total", "n")):
            new = streams.parse_unseen(files, 1, out, parse, most_paths)
            assert not [line for line in plan_text(new).splitlines() if "Exchange" in line and "content" in line]
            assert ("Exchange hashpartitioning(path" in plan_text(new)) == (most_paths == 0)
            below = plan_text(new).split("Exchange hashpartitioning(path")[1:2]
            assert not below or "split(content" in below[0]  # parsed before it is shuffled
            want = parse(files).select("path").subtract(taken.select("path"))
            assert sorted(new.select("path").collect()) == sorted(want.collect())
    finally:
        for name, value in limits.items():
            spark.conf.set(name, value)
