"""Jobs over the landed sensor files: keys, readings, means, audits.

Every job takes ``(spark, tables_dir)`` and reads the ``sensor_files`` table
there with its declared schema. The ``*_SQL`` constants state each result in
DuckDB SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import sensors
from fleetwatch.plans.sql_fragments import SENSOR_FILES_CTE, kept_readings_cte, with_ctes
from fleetwatch.sources import landing, read_sensor_files


def sensor_file_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_file_keys(read_sensor_files(spark, tables_dir))


SENSOR_FILE_KEYS_SQL = with_ctes(SENSOR_FILES_CTE) + """
SELECT path, aircraft_id, day, day IS NOT NULL AS valid FROM sf_files
"""


def load_sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.load_sensor_files(read_sensor_files(spark, tables_dir))


def load_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files as they lie under a landing folder, subfolders included, with their name keys."""
    return sensors.load_sensor_files(landing.read_landing_folder(spark, folder))


LOAD_SENSOR_FILES_SQL = with_ctes(SENSOR_FILES_CTE) + """
SELECT path, file_name, day_text, day, aircraft_id, CAST(octet_length(encode(content)) AS BIGINT) AS n_bytes,
       arrived_at
FROM sf_files
"""


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_readings(read_sensor_files(spark, tables_dir))


SENSOR_READINGS_SQL = with_ctes(kept_readings_cte()) + """
SELECT path, CAST(line_no AS INT) AS line_no, aircraft_id, day, value FROM sf_readings
"""


def sensor_readings_all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_readings(read_sensor_files(spark, tables_dir), sensors.ALL_LINES_RULE)


SENSOR_READINGS_ALL_LINES_SQL = with_ctes(kept_readings_cte(all_lines=True)) + """
SELECT path, CAST(line_no AS INT) AS line_no, aircraft_id, day, value FROM sf_readings
"""


def file_sensor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.file_sensor_mean(read_sensor_files(spark, tables_dir))


FILE_SENSOR_MEAN_SQL = with_ctes(kept_readings_cte()) + """
SELECT path, any_value(aircraft_id) AS aircraft_id, any_value(day) AS day,
       avg(value) AS mean, count(*) AS n
FROM sf_readings GROUP BY path
"""


def daily_sensor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.daily_sensor_mean(read_sensor_files(spark, tables_dir))


DAILY_SENSOR_MEAN_SQL = with_ctes(kept_readings_cte()) + """
SELECT aircraft_id, day, SensorAVG, CAST(n_readings AS BIGINT) AS n_readings, CAST(n_files AS INT) AS n_files
FROM sf_daily
"""


def daily_sensor_mean_all_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.daily_sensor_mean(read_sensor_files(spark, tables_dir), sensors.ALL_LINES_RULE)


DAILY_SENSOR_MEAN_ALL_READINGS_SQL = with_ctes(kept_readings_cte(all_lines=True)) + """
SELECT aircraft_id, day, SensorAVG, CAST(n_readings AS BIGINT) AS n_readings, CAST(n_files AS INT) AS n_files
FROM sf_daily
"""


def sensor_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_file_quarantine(read_sensor_files(spark, tables_dir))


SENSOR_FILE_QUARANTINE_SQL = with_ctes(kept_readings_cte()) + """,
per_file AS (
  SELECT f.path, f.day, count(p.line_no) AS n, min(CASE WHEN p.value IS NULL THEN p.line_no END) AS bad_line
  FROM sf_files f LEFT JOIN sf_pieces p ON f.path = p.path
  GROUP BY f.path, f.day
)
SELECT path,
       CASE WHEN day IS NULL THEN 'bad_day' WHEN n = 0 THEN 'no_readings' ELSE 'bad_value' END AS reason,
       CAST(CASE WHEN day IS NOT NULL AND n > 0 THEN bad_line END AS INT) AS bad_line
FROM per_file
WHERE day IS NULL OR n = 0 OR bad_line IS NOT NULL
"""


def off_day_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.off_day_readings(read_sensor_files(spark, tables_dir))


OFF_DAY_READINGS_SQL = with_ctes(kept_readings_cte()) + """,
r AS (
  SELECT aircraft_id, day,
         try_strptime(trim(split_part(piece, ';', 1)), '%Y-%m-%d %H:%M:%S.%g') AS ts
  FROM sf_readings
)
SELECT aircraft_id, day,
       CAST(count(*) FILTER (WHERE CAST(ts AS DATE) <> day) AS BIGINT) AS off_day,
       CAST(count(*) AS BIGINT) AS total,
       min(ts) FILTER (WHERE CAST(ts AS DATE) <> day) AS first_off_ts
FROM r GROUP BY aircraft_id, day
HAVING count(*) FILTER (WHERE CAST(ts AS DATE) <> day) > 0
"""


def late_sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.late_sensor_files(read_sensor_files(spark, tables_dir))


LATE_SENSOR_FILES_SQL = with_ctes(SENSOR_FILES_CTE) + """
SELECT path, aircraft_id, day, arrived_at,
       CAST(floor(epoch(arrived_at - CAST(day + 1 AS TIMESTAMP)) / 86400) AS INT) AS days_late
FROM sf_files
WHERE day IS NOT NULL AND arrived_at >= CAST(day + 2 AS TIMESTAMP)
"""


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.approx_sensor_quantiles(read_sensor_files(spark, tables_dir))


def approx_fleet_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.approx_fleet_reading_quantiles(read_sensor_files(spark, tables_dir))


def approx_aircraft_days_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.approx_aircraft_days_per_month(read_sensor_files(spark, tables_dir))


def sensor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.sensor_gaps(read_sensor_files(spark, tables_dir))


SENSOR_GAPS_SQL = with_ctes(kept_readings_cte()) + """,
r AS (
  SELECT path, line_no, aircraft_id, day,
         try_strptime(trim(split_part(piece, ';', 1)), '%Y-%m-%d %H:%M:%S.%g') AS ts
  FROM sf_readings
),
g AS (
  SELECT path, aircraft_id, day,
         epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY path ORDER BY line_no)) AS gap_us,
         row_number() OVER (PARTITION BY path ORDER BY line_no) AS pos
  FROM r
),
f AS (
  SELECT path, aircraft_id, day,
         count(*) FILTER (WHERE pos > 1 AND gap_us IS NOT NULL) AS pairs,
         count(*) FILTER (WHERE pos > 1 AND gap_us / 1e6 > 300) AS long_gaps,
         max(CASE WHEN pos > 1 THEN gap_us / 1e6 END) AS max_gap_s
  FROM g GROUP BY path, aircraft_id, day
)
SELECT aircraft_id, day, CAST(count(*) AS INT) AS files, CAST(sum(pairs) AS BIGINT) AS pairs,
       CAST(sum(long_gaps) AS BIGINT) AS long_gaps, max(max_gap_s) AS max_gap_s
FROM f GROUP BY aircraft_id, day
"""
