"""Sources and sinks: landing folders, the CSV export, JDBC read options."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetwatch.__main__ import main
from fleetwatch.operators import matrix
from fleetwatch.plans import sensors as sensor_jobs
from fleetwatch.sources import landing, matrix_csv, work_path
from fleetwatch.sources.jdbc import read_jdbc_table
from tests.builders import files, interruptions, sensor_file, utilization


def test_landing_folder_reads_every_file_with_relative_path(spark, tmp_path):
    rows = [
        sensor_file("020120-AAA-BBB-0001-XY-ABC.csv", [1, 2, 3], folder="landing/sensors/2020/01"),
        sensor_file("020120-AAA-BBB-0001-XY-ABC.csv", [1, 2, 3], folder="landing/sensors/resent"),
        sensor_file("030120-AAA-BBB-0002-xy-abc.CSV", [4, 5], folder="landing/sensors/2020/01", crlf=True),
        ("landing/sensors/2020/01/030120-AAA-BBB-0003-XY-ABC.csv", "", None),
        ("landing/sensors/resent/030120-AAA-BBB-0003-XY-ABC.csv", "", None),
        ("030120-AAA-BBB-0004-XY-ABC.csv", "date;series;value\n", None),
    ]
    stamp = dt.datetime(2020, 1, 4, 6, 30, 0)
    for path, content, _ in rows:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode())
        os.utime(target, (stamp.replace(tzinfo=dt.timezone.utc).timestamp(), stamp.replace(tzinfo=dt.timezone.utc).timestamp()))
    read = landing.read_landing_folder(spark, str(tmp_path))
    got = {r.path: r.content for r in read.collect()}
    assert got == {p: c for p, c, _ in rows}
    keyed = sensor_jobs.load_landing_folder(spark, str(tmp_path)).collect()
    assert {(r.aircraft_id, r.day) for r in keyed} == {("XY-ABC", dt.date(2020, 1, 2)), ("xy-abc", dt.date(2020, 1, 3)), ("XY-ABC", dt.date(2020, 1, 3))}
    assert {r.arrived_at for r in keyed} == {stamp}


@pytest.mark.parametrize("folders_here", [1, 64])
def test_empty_files_are_found_at_every_level(spark, tmp_path, folders_here):
    visible = ["top.csv", "a/one.csv", "a/b c/d/two.csv", "e/three.csv"]
    for path in [*visible, ".hidden", "_spark/x.csv", "a/_temporary"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    (tmp_path / "a/full.csv").write_text("x")
    assert {r.path for r in landing.empty_files(spark, str(tmp_path), folders_here).collect()} == set(visible)


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    for i in range(40 * spark.sparkContext.defaultParallelism):
        (tmp_path / f"{i % 3}").mkdir(exist_ok=True)
        (tmp_path / f"{i % 3}" / f"{i}+1.csv").write_text(str(i))
    read = landing.read_landing_folder(spark, str(tmp_path))
    assert read.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted((r.path, r.content) for r in read.collect()) == sorted((f"{i % 3}/{i}+1.csv", str(i)) for i in range(40 * spark.sparkContext.defaultParallelism))


def test_the_files_of_a_landing_folder_are_listed_in_tasks(spark, tmp_path, monkeypatch):
    (tmp_path / "a/b").mkdir(parents=True)
    (tmp_path / "a/b/full.csv").write_text("x")
    (tmp_path / "a/empty.csv").touch()
    monkeypatch.setattr(landing.fs, "FileSystem", None)  # in this process only
    assert {(r.path, r.size) for r in landing.list_files(spark, str(tmp_path)).collect()} == {("a/b/full.csv", 1), ("a/empty.csv", 0)}


def test_the_matrix_from_a_landing_folder(spark, tmp_path):
    tables, root = tmp_path / "tables", tmp_path / "landing"
    utilization(spark, ("XY-ABC", "2020-01-08", 2.5, 2, 10), ("XY-ABC", "2020-01-09", None, 1, 3)).write.parquet(f"{tables}/aircraft_utilization.parquet")
    interruptions(spark, (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay")).write.parquet(f"{tables}/operation_interruption.parquet")
    name = "080120-AAA-BBB-0001-XY-ABC.csv"
    for folder, text in (("first", sensor_file(name, [1, 2, 99])[1]), ("resent", sensor_file(name, [6, 99])[1]), ("empty", ""), ("header", "date;series;value\n")):
        (root / folder).mkdir(parents=True)
        (root / folder / name).write_text(text)
    out = str(tmp_path / "out")
    main(["prepare", str(tables), "--landing", str(root), "--out", out])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("XY-ABC", dt.date(2020, 1, 8), 2.5, 2, 10, 3.0, "Maintenance")]
    aside = spark.read.parquet(f"{work_path(spark, str(tables), 'landing_matrix')}/quarantine/sensor_files")
    assert {(r.path, r.reason) for r in aside.collect()} == {(f"{f}/{name}", "no_readings") for f in ("empty", "header")}


def test_matrix_csv_round_trip_and_overwrite(spark, tmp_path):
    u = utilization(spark, ("XY-ABC", "2020-01-08", 2.35, 2, 10), ("XY-ABC", "2020-01-09", 0.1, 1, 3))
    f = files(
        spark,
        sensor_file("080120-AAA-BBB-0001-XY-ABC.csv", [10.123456789012345, 20.5, 99]),
        sensor_file("090120-AAA-BBB-0001-XY-ABC.csv", [0.1, 0.2, 99]),
    )
    ev = interruptions(spark, (1, "XY-ABC", "2020-01-10 09:00:00", "3453", "Delay"))
    m = matrix.training_matrix(u, f, ev)
    path = str(tmp_path / "export")
    matrix_csv.write_matrix_csv(m.limit(1), path)
    matrix_csv.write_matrix_csv(m, path)  # replaces the first export entirely
    header = [ln for p in sorted(os.listdir(path)) if p.endswith(".csv")
              for ln in open(os.path.join(path, p)).read().splitlines()[:1]]
    assert set(header) == {"FH,FC,DM,SensorAVG,Label"}
    back = matrix_csv.read_matrix_csv_as_double(spark, path)
    key = lambda r: repr(tuple(r))
    assert sorted(back.collect(), key=key) == sorted(m.select("FH", "FC", "DM", "SensorAVG", "Label").collect(), key=key)
    typed = matrix_csv.read_matrix_csv(spark, path)
    assert dict(typed.dtypes) == {"FH": "float", "FC": "int", "DM": "int", "SensorAVG": "float", "Label": "string"}


def test_unreadable_csv_fields_become_null(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # a made-up export with one malformed line
    (path / "part-0.csv").write_text("FH,FC,DM,SensorAVG,Label\n1.5,2,3,4.5,Maintenance\nx,2.5,,y,NoMaintenance\n")
    rows = matrix_csv.read_matrix_csv(spark, str(path)).orderBy(F.col("Label")).collect()
    assert (rows[0].FH, rows[0].FC, rows[0].SensorAVG) == (1.5, 2, 4.5)
    assert (rows[1].FH, rows[1].FC, rows[1].DM, rows[1].SensorAVG) == (None, None, None, None)


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none", "t", partition_column="timeid", num_partitions=4)


def test_an_empty_first_load_gives_an_empty_table(spark, tmp_path):
    from fleetwatch.plans.utilization import merge_utilization
    from fleetwatch.sources import read_utilization
    from tests.conftest import data_dir

    empty = read_utilization(spark, data_dir("sf0.001")).limit(0)
    assert merge_utilization(spark, empty, f"{tmp_path}/store").collect() == []
