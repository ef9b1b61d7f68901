"""Streaming jobs over the source tables, run until all available input is processed.

Each job streams its tables with ``availableNow`` (process what has landed,
then stop), keeps its checkpoint and output under the shared work folder of
those tables, and returns the table it maintains. Running a job again picks
up only files that landed since, so a rerun over unchanged tables changes
nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import sensors, utilization
from fleetwatch.plans.sql_fragments import kept_readings_cte, with_ctes
from fleetwatch.plans.train import saved_model
from fleetwatch.plans.utilization import current_table
from fleetwatch.sources import read_sensor_files, read_utilization, work_path
from fleetwatch.streaming import jobs


def _base(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_path(spark, tables_dir, "streams", name)


def _readings(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    base = _base(spark, tables_dir, name)
    files = jobs.table_stream(spark, tables_dir, "sensor_files")
    jobs.start_sensor_readings(files, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return jobs.readings_table(spark, f"{base}/out")


def ingest_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every sensor file once into the readings table, quarantining bad files.

    Files are told apart by their path, so a rerun takes in only what is new, however
    the table has been split or rewritten meanwhile. A run that stops is redone as a whole.
    """
    out = f"{_base(spark, tables_dir, 'ingest_sensor_readings')}/out"
    jobs.write_readings_batch(read_sensor_files(spark, tables_dir), jobs.next_batch_id(spark, out), out)
    return jobs.readings_table(spark, out)


INGEST_SENSOR_READINGS_SQL = with_ctes(kept_readings_cte()) + """
SELECT path, CAST(line_no AS INT) AS line_no, aircraft_id, day,
       try_strptime(trim(split_part(piece, ';', 1)), '%Y-%m-%d %H:%M:%S.%g') AS ts, value
FROM sf_readings
"""


def stream_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _readings(spark, tables_dir, "sensor_readings")


STREAM_SENSOR_READINGS_SQL = INGEST_SENSOR_READINGS_SQL


def stream_daily_sensor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _base(spark, tables_dir, "daily_sensor_mean")
    files = jobs.table_stream(spark, tables_dir, "sensor_files")
    jobs.start_daily_sensor_mean(files, base, f"{base}/checkpoint").awaitTermination()
    return jobs.daily_sensor_table(spark, base)


def stream_utilization_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _base(spark, tables_dir, "utilization_upsert")
    util = jobs.table_stream(spark, tables_dir, "aircraft_utilization")
    jobs.start_utilization_upsert(util, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    return current_table(spark, f"{base}/store")


def stream_qualifying_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _base(spark, tables_dir, "qualifying_interruptions")
    events = jobs.table_stream(spark, tables_dir, "operation_interruption")
    jobs.start_qualifying_interruptions(events, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(
        "interruption_id long, aircraft_id string, event_day date, reported_at timestamp_ntz"
    ).parquet(f"{base}/out")


STREAM_QUALIFYING_INTERRUPTIONS_SQL = """
SELECT DISTINCT interruption_id, aircraftregistration AS aircraft_id, CAST(starttime AS DATE) AS event_day, reported_at
FROM operation_interruption
WHERE subsystem = '3453' AND kind IN ('Delay', 'Safety', 'AircraftOnGround') AND starttime IS NOT NULL
"""


def stream_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the three sources into compact stores, then rebuild the months of the matrix that changed."""
    base = _base(spark, tables_dir, "training_matrix")
    queries = jobs.start_matrix_sources(
        jobs.table_stream(spark, tables_dir, "aircraft_utilization"),
        jobs.table_stream(spark, tables_dir, "sensor_files"),
        jobs.table_stream(spark, tables_dir, "operation_interruption"),
        base,
    )
    for q in queries:
        q.awaitTermination()
    return jobs.refresh_matrix(spark, base)


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests as a stream, each against the data that had arrived when it was made."""
    base = _base(spark, tables_dir, "score_requests")
    fitted = saved_model(spark, tables_dir)
    jobs.visible_kpis(utilization.keyed_kpis(read_utilization(spark, tables_dir))).write.mode("overwrite").parquet(f"{base}/kpis")
    kpis = spark.read.parquet(f"{base}/kpis")
    sums = sensors.good_files(read_sensor_files(spark, tables_dir)).select(
        "aircraft_id", "day", "arrived_at", "total", "n"
    )
    sums.write.mode("overwrite").parquet(f"{base}/file_sums")
    file_sums = spark.read.parquet(f"{base}/file_sums").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        requests = jobs.table_stream(spark, tables_dir, "scoring_requests")
        jobs.start_score_requests(requests, fitted, kpis, file_sums, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    finally:
        file_sums.unpersist()
    return jobs.scores_table(spark, f"{base}/out")
