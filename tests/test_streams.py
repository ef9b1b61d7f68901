"""Streaming jobs: final tables equal the batch results; restarts neither lose nor repeat input."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetwatch.plans import matrix, sensors, streams, utilization
from fleetwatch.streaming import jobs
from tests.conftest import as_multiset, data_dir, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.ingest_sensor_readings, streams.INGEST_SENSOR_READINGS_SQL),
        (streams.stream_sensor_readings, streams.STREAM_SENSOR_READINGS_SQL),
        (streams.stream_daily_sensor_mean, sensors.DAILY_SENSOR_MEAN_SQL),
        (streams.stream_utilization_upsert, utilization.UPSERT_UTILIZATION_SQL),
        (streams.stream_qualifying_interruptions, streams.STREAM_QUALIFYING_INTERRUPTIONS_SQL),
        (streams.stream_training_matrix, matrix.TRAINING_MATRIX_ONE_ROW_PER_KEY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_equals_batch_and_reruns_change_nothing(spark, job, sql):
    folder = data_dir("odd")
    want = as_multiset(duck(folder).sql(sql).fetchall())
    assert as_multiset(job(spark, folder).collect()) == want
    assert as_multiset(job(spark, folder).collect()) == want


def split_table(src: str, dst_dir: str, order_column: str, parts: int) -> None:
    """Copy a table as several Parquet files in arrival order, as it would land over time."""
    table = pq.read_table(src).sort_by(order_column)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/part-{i:03d}.parquet")


def test_landing_in_batches_with_restart(spark):
    landing = tempfile.mkdtemp(prefix="fleetwatch-landing-")
    work = tempfile.mkdtemp(prefix="fleetwatch-stream-")
    try:
        src = data_dir("sf0.01")
        table_dir = f"{landing}/sensor_files.parquet"
        os.makedirs(table_dir)
        split_table(f"{src}/sensor_files.parquet", table_dir, "arrived_at", 4)
        # first run sees only part of the files: one per trigger, stopped after two batches
        files = jobs.table_stream(spark, landing, "sensor_files", max_files_per_trigger=1)
        q = jobs.start_daily_sensor_mean(files, work, f"{work}/checkpoint", trigger={"processingTime": "0 seconds"})
        while len(q.recentProgress) < 2:
            q.awaitTermination(0.5)
        q.stop()
        # restart: the checkpoint resumes after the committed batches
        files = jobs.table_stream(spark, landing, "sensor_files")
        jobs.start_daily_sensor_mean(files, work, f"{work}/checkpoint").awaitTermination()
        got = as_multiset(jobs.daily_sensor_table(spark, work).collect())
        assert got == as_multiset(duck(src).sql(sensors.DAILY_SENSOR_MEAN_SQL).fetchall())
    finally:
        shutil.rmtree(landing)
        shutil.rmtree(work)


def test_score_stream_statuses(spark):
    folder = data_dir("sf0.01")
    rows = streams.stream_score_requests(spark, folder).collect()
    assert len({r.request_id for r in rows}) == len(rows) == duck(folder).sql("SELECT count(*) FROM scoring_requests").fetchall()[0][0]
    for r in rows:
        assert r.status in {"invalid_request", "missing_utilization", "missing_sensor", "ok"}
        assert (r.predicted_label is not None) == (r.status == "ok")
        if r.predicted_label is not None:
            assert r.predicted_label in {"Maintenance", "NoMaintenance"}



def test_matrix_merges_late_arrivals_wave_by_wave(spark):
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="fleetwatch-landing-")
    store = tempfile.mkdtemp(prefix="fleetwatch-matrix-")
    try:
        order = {"aircraft_utilization": "loaded_at", "sensor_files": "arrived_at",
                 "operation_interruption": "reported_at"}
        tables = {name: pq.read_table(f"{src}/{name}.parquet").sort_by(col) for name, col in order.items()}
        for name in order:
            os.makedirs(f"{landing}/{name}.parquet")
        for wave in (0, 1):
            for name, table in tables.items():
                half = table.num_rows // 2
                part = table.slice(0, half) if wave == 0 else table.slice(half)
                pq.write_table(part, f"{landing}/{name}.parquet/wave-{wave}.parquet")
            queries = jobs.start_matrix_sources(
                jobs.table_stream(spark, landing, "aircraft_utilization"),
                jobs.table_stream(spark, landing, "sensor_files"),
                jobs.table_stream(spark, landing, "operation_interruption"),
                store,
            )
            for q in queries:
                q.awaitTermination()
            got = jobs.refresh_matrix(spark, store).collect()
        want = duck(src).sql(matrix.TRAINING_MATRIX_ONE_ROW_PER_KEY_SQL).fetchall()
        assert as_multiset(got) == as_multiset(want)
    finally:
        shutil.rmtree(landing)
        shutil.rmtree(store)


AS_OF_SQL = """
WITH k AS (
  SELECT aircraftid AS aircraft_id, timeid AS day, loaded_at FROM aircraft_utilization
  WHERE flighthours IS NOT NULL AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL
),
r AS (
  SELECT request_id, aircraft, requested_at,
         CASE WHEN regexp_full_match(coalesce(day_text, ''), '[0-9]{6}') THEN
           try_strptime(substr(day_text, 1, 4) || CASE WHEN CAST(substr(day_text, 5, 2) AS INT) <= 68
                        THEN '20' ELSE '19' END || substr(day_text, 5, 2), '%d%m%Y')::DATE END AS day
  FROM scoring_requests
),
s AS (
  SELECT r.request_id, sum(f.total) / sum(f.n) AS avg, sum(f.n) AS n
  FROM r JOIN file_sums f ON f.aircraft_id = r.aircraft AND f.day = r.day AND f.arrived_at <= r.requested_at
  GROUP BY r.request_id
)
SELECT r.request_id,
  CASE WHEN r.aircraft IS NULL OR r.day IS NULL THEN 'invalid_request'
       WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.aircraft_id = r.aircraft AND k.day = r.day
                        AND k.loaded_at <= r.requested_at) THEN 'missing_utilization'
       WHEN s.n IS NULL THEN 'missing_sensor' ELSE 'ok' END AS status,
  s.avg
FROM r LEFT JOIN s USING (request_id)
"""


def test_point_in_time_features_equal_brute_force(spark):
    from fleetwatch.operators import sensors, utilization
    from fleetwatch.sources import read_requests, read_sensor_files, read_utilization

    folder = data_dir("odd")
    sums = sensors.good_files(read_sensor_files(spark, folder)).select("aircraft_id", "day", "arrived_at", "total", "n")
    feats = jobs.as_of_features(read_requests(spark, folder), utilization.keyed_kpis(read_utilization(spark, folder)),
                                sums)
    got = feats.select("request_id", "status", F.when(F.col("status") == "ok", F.col("SensorAVG"))).collect()
    con = duck(folder)
    con.register("file_sums", sums.toPandas())
    want = con.sql(AS_OF_SQL.replace("s.avg", "CASE WHEN s.n IS NOT NULL AND EXISTS (SELECT 1 FROM k WHERE "
                                     "k.aircraft_id = r.aircraft AND k.day = r.day AND k.loaded_at <= r.requested_at) "
                                     "AND r.day IS NOT NULL THEN s.avg END")).fetchall()
    assert as_multiset(got) == as_multiset(want)


def test_readings_ingest_survives_a_stop(spark):
    src = data_dir("sf0.01")
    landing = tempfile.mkdtemp(prefix="fleetwatch-landing-")
    work = tempfile.mkdtemp(prefix="fleetwatch-ingest-")
    try:
        table_dir = f"{landing}/sensor_files.parquet"
        os.makedirs(table_dir)
        split_table(f"{src}/sensor_files.parquet", table_dir, "arrived_at", 5)
        files = jobs.table_stream(spark, landing, "sensor_files", max_files_per_trigger=1)
        q = jobs.start_sensor_readings(files, f"{work}/out", f"{work}/checkpoint", trigger={"processingTime": "0 seconds"})
        while len(q.recentProgress) < 2:
            q.awaitTermination(0.5)
        q.stop()
        jobs.start_sensor_readings(jobs.table_stream(spark, landing, "sensor_files"), f"{work}/out",
                                   f"{work}/checkpoint").awaitTermination()
        got = jobs.readings_table(spark, f"{work}/out").collect()
        assert as_multiset(got) == as_multiset(duck(src).sql(streams.INGEST_SENSOR_READINGS_SQL).fetchall())
    finally:
        shutil.rmtree(landing)
        shutil.rmtree(work)


def test_a_rewritten_table_repeats_and_loses_no_sensor_file(spark):
    src = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="fleetwatch-landing-")
    try:
        table = f"{landing}/sensor_files.parquet"
        whole = spark.read.parquet(f"{src}/sensor_files.parquet")
        want = as_multiset(duck(src).sql(streams.INGEST_SENSOR_READINGS_SQL).fetchall())
        whole.where("hash(path) % 2 = 0").coalesce(1).write.parquet(table)
        assert len(streams.ingest_sensor_readings(spark, landing).collect()) < len(want)
        whole.repartition(3).write.mode("overwrite").parquet(table)
        assert as_multiset(streams.ingest_sensor_readings(spark, landing).collect()) == want
        assert as_multiset(streams.ingest_sensor_readings(spark, landing).collect()) == want
    finally:
        shutil.rmtree(landing)


def test_a_lost_month_of_the_matrix_comes_back_whole(spark):
    """A write that stopped after removing a month is replayed with one changed aircraft-day."""
    from tests import builders as b

    store = tempfile.mkdtemp(prefix="fleetwatch-matrix-")
    try:
        days = ["2020-01-02", "2020-01-09", "2020-02-03"]
        jobs.write_kpi_batch(b.utilization(spark, *(("XY-ABC", d, 1.0, 2, 3) for d in days)), 0, store)
        names = [f"{d[8:]}{d[5:7]}{d[2:4]}-AAA-BBB-0001-XY-ABC.csv" for d in days]
        jobs.write_sensor_batch(b.files(spark, *(b.sensor_file(n, [10, 20, 99]) for n in names)), 0, store)
        jobs.write_mark_batch(b.interruptions(spark, (1, "XY-ABC", "2020-01-10 08:00:00", "3453", "Delay")), 0, store)
        jobs.refresh_matrix(spark, store)
        want = [("2020-01-02", 15.0, "NoMaintenance"), ("2020-01-09", 15.0, "Maintenance"), ("2020-02-03", 15.0, "NoMaintenance")]
        found = lambda: sorted((str(r.day), r.SensorAVG, r.Label) for r in jobs.matrix_table(spark, store).collect())
        assert found() == want
        shutil.rmtree(f"{store}/matrix/month=2020-01-01")
        spark.catalog.clearCache()
        assert len(found()) == 1
        one = spark.createDataFrame([("XY-ABC", "2020-01-09")], "aircraft_id string, d string").selectExpr("aircraft_id", "date(d) AS day")
        jobs.rebuild_matrix_months(spark, store, one)
        assert found() == want
    finally:
        shutil.rmtree(store)
