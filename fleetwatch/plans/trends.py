"""Trend jobs: rolling per-aircraft sensor means and monthly interruption rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import trends
from fleetwatch.plans.sql_fragments import kept_readings_cte, with_ctes
from fleetwatch.sources import read_interruptions, read_sensor_files, read_utilization


def sensor_trend_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sensor_trend(read_sensor_files(spark, tables_dir))


SENSOR_TREND_7D_SQL = with_ctes(kept_readings_cte()) + """,
d AS (SELECT aircraft_id, day, sum(value) AS total, count(*) AS n FROM sf_readings GROUP BY aircraft_id, day)
SELECT a.aircraft_id, a.day, a.total / a.n AS SensorAVG,
       sum(b.total) / sum(b.n) AS SensorAVG_7d, CAST(sum(b.n) AS BIGINT) AS readings_7d,
       CAST(count(*) AS INT) AS days_7d
FROM d a JOIN d b ON a.aircraft_id = b.aircraft_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.aircraft_id, a.day, a.total, a.n
"""


def interruption_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.interruption_rate(read_utilization(spark, tables_dir), read_interruptions(spark, tables_dir))


INTERRUPTION_RATE_SQL = """
WITH d AS (
  SELECT DISTINCT aircraftid, timeid, flighthours, flightcycles, delayedminutes, loaded_at FROM aircraft_utilization
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY aircraftid, timeid
      ORDER BY loaded_at DESC NULLS LAST,
               (CASE WHEN flighthours IS NULL THEN 0 ELSE 1 END + CASE WHEN flightcycles IS NULL THEN 0 ELSE 1 END
                + CASE WHEN delayedminutes IS NULL THEN 0 ELSE 1 END) DESC,
               flighthours DESC NULLS LAST, flightcycles DESC NULLS LAST, delayedminutes DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1
),
h AS (SELECT date_trunc('month', timeid)::DATE AS month, sum(flighthours) AS flight_hours,
             count(DISTINCT aircraftid) AS aircraft FROM cur GROUP BY 1),
q AS (SELECT DISTINCT interruption_id, starttime FROM operation_interruption
      WHERE subsystem = '3453' AND kind IN ('Delay', 'Safety', 'AircraftOnGround') AND starttime IS NOT NULL),
c AS (SELECT date_trunc('month', CAST(starttime AS DATE))::DATE AS month, count(*) AS interruptions FROM q GROUP BY 1)
SELECT coalesce(h.month, c.month) AS month, coalesce(h.flight_hours, 0.0) AS flight_hours,
       CAST(coalesce(h.aircraft, 0) AS BIGINT) AS aircraft, CAST(coalesce(c.interruptions, 0) AS BIGINT) AS interruptions,
       CASE WHEN h.flight_hours IS NULL OR h.flight_hours = 0 THEN NULL
            ELSE coalesce(c.interruptions, 0) * 1000.0 / h.flight_hours END AS per_1000_fh
FROM h FULL OUTER JOIN c ON h.month = c.month
"""
