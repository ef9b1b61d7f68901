"""Jobs over the scoring requests: typed days, grouping, lookups and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import requests as req
from fleetwatch.plans.sql_fragments import KPIS_CTE, SENSOR_FILES_CTE, kept_readings_cte, parse_ddmmyy_sql, with_ctes
from fleetwatch.sources import read_requests, read_sensor_files, read_utilization

REQUEST_DAY_SQL = parse_ddmmyy_sql("day_text")


def parse_request_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.parse_request_day(read_requests(spark, tables_dir))


PARSE_REQUEST_DAY_SQL = f"""
SELECT request_id, day_text, {REQUEST_DAY_SQL} AS day, ({REQUEST_DAY_SQL}) IS NOT NULL AS valid
FROM scoring_requests
"""


def repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.repeated_requests(read_requests(spark, tables_dir))


REPEATED_REQUESTS_SQL = f"""
WITH v AS (
  SELECT request_id, aircraft, {REQUEST_DAY_SQL} AS day, requested_at FROM scoring_requests
)
SELECT aircraft, day, CAST(count(*) AS BIGINT) AS requests,
       arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM v WHERE aircraft IS NOT NULL AND day IS NOT NULL
GROUP BY aircraft, day
"""


def request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.request_status(
        read_requests(spark, tables_dir), read_utilization(spark, tables_dir), read_sensor_files(spark, tables_dir)
    )


REQUEST_STATUS_CTE = f"""
rq AS (
  SELECT request_id, aircraft, {REQUEST_DAY_SQL} AS day FROM scoring_requests
),
st AS (
  SELECT rq.*,
    CASE WHEN aircraft IS NULL OR day IS NULL THEN 'invalid_request'
         WHEN NOT EXISTS (SELECT 1 FROM kpis k WHERE k.aircraft_id = rq.aircraft AND k.day = rq.day)
           THEN 'missing_utilization'
         WHEN NOT EXISTS (SELECT 1 FROM sf_daily s WHERE s.aircraft_id = rq.aircraft AND s.day = rq.day)
           THEN 'missing_sensor'
         ELSE 'ok' END AS status
  FROM rq
)"""

REQUEST_STATUS_SQL = with_ctes(kept_readings_cte(), KPIS_CTE, REQUEST_STATUS_CTE) + """
SELECT request_id, aircraft, day, status FROM st
"""


def lookup_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.lookup_utilization(read_requests(spark, tables_dir), read_utilization(spark, tables_dir))


LOOKUP_UTILIZATION_SQL = f"""
SELECT r.request_id, u.aircraftid, u.timeid, u.flighthours, u.flightcycles, u.delayedminutes, u.loaded_at
FROM (SELECT request_id, aircraft, {REQUEST_DAY_SQL} AS day FROM scoring_requests) r
JOIN aircraft_utilization u ON u.aircraftid = r.aircraft AND u.timeid = r.day
"""


def lookup_sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.lookup_sensor_files(read_requests(spark, tables_dir), read_sensor_files(spark, tables_dir))


LOOKUP_SENSOR_FILES_SQL = with_ctes(SENSOR_FILES_CTE) + """
SELECT r.request_id, f.path
FROM scoring_requests r JOIN sf_files f
  ON starts_with(f.stem, r.day_text) AND ends_with(f.stem, r.aircraft)
WHERE r.aircraft IS NOT NULL AND r.day_text IS NOT NULL
"""
