"""Jobs over the interruption log: loading, de-duplication, qualifying events, marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import interruptions
from fleetwatch.plans.sql_fragments import QUALIFYING_CTE, WS, with_ctes
from fleetwatch.sources import read_interruptions, work_path


def load_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the event table (each id once) and the rows without start time; return the events."""
    usable, rejected = interruptions.load_interruptions(read_interruptions(spark, tables_dir))
    out = work_path(spark, tables_dir, "interruptions")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    usable.write.mode("overwrite").parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


LOAD_INTERRUPTIONS_SQL = """
SELECT DISTINCT interruption_id, aircraftregistration, starttime, CAST(starttime AS DATE) AS event_day,
       subsystem, kind, duration_min, departure, remarks, reported_at
FROM operation_interruption WHERE starttime IS NOT NULL
"""


def dedupe_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interruptions.dedupe_interruptions(read_interruptions(spark, tables_dir))


DEDUPE_INTERRUPTIONS_SQL = """
WITH g AS (
  SELECT *,
    row_number() OVER (PARTITION BY aircraftregistration, starttime, subsystem, kind ORDER BY interruption_id) AS rn,
    min(reported_at) OVER (PARTITION BY aircraftregistration, starttime, subsystem, kind) AS first_reported,
    count(*) OVER (PARTITION BY aircraftregistration, starttime, subsystem, kind) AS copies
  FROM operation_interruption
)
SELECT interruption_id, aircraftregistration, starttime, subsystem, kind, duration_min, departure, remarks,
       first_reported AS reported_at, CAST(copies AS INT) AS copies
FROM g WHERE rn = 1
"""


def qualifying_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interruptions.qualifying_interruptions(read_interruptions(spark, tables_dir))


QUALIFYING_INTERRUPTIONS_SQL = with_ctes(QUALIFYING_CTE) + "SELECT aircraft_id, event_day FROM qualifying\n"


def qualifying_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interruptions.qualifying_near_misses(read_interruptions(spark, tables_dir))


QUALIFYING_NEAR_MISSES_SQL = f"""
WITH f AS (
  SELECT *,
    coalesce(subsystem = '3453', false) AS sub_exact,
    coalesce(kind IN ('Delay', 'Safety', 'AircraftOnGround'), false) AS kind_exact,
    coalesce(lower(trim(subsystem, {WS})) = '3453', false) AS sub_loose,
    coalesce(lower(trim(kind, {WS})) IN ('delay', 'safety', 'aircraftonground'), false) AS kind_loose
  FROM operation_interruption WHERE starttime IS NOT NULL
)
SELECT interruption_id, aircraftregistration, starttime, subsystem, kind,
       CASE WHEN NOT sub_exact AND NOT kind_exact THEN 'both'
            WHEN NOT sub_exact THEN 'subsystem' ELSE 'kind' END AS field
FROM f WHERE sub_loose AND kind_loose AND NOT (sub_exact AND kind_exact)
"""


def horizon_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interruptions.horizon_marks(read_interruptions(spark, tables_dir))


HORIZON_MARKS_SQL = with_ctes(QUALIFYING_CTE) + 'SELECT aircraft_id, day, "offset" FROM marks\n'


def interruption_marks_per_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interruptions.interruption_marks_per_aircraft(read_interruptions(spark, tables_dir))


INTERRUPTION_MARKS_PER_AIRCRAFT_SQL = with_ctes(QUALIFYING_CTE) + """,
e AS (SELECT aircraft_id, count(*) AS events, count(DISTINCT interruption_id) AS distinct_ids
      FROM qualifying GROUP BY aircraft_id),
m AS (SELECT aircraft_id, count(DISTINCT day) AS marked_days FROM marks GROUP BY aircraft_id)
SELECT e.aircraft_id, CAST(events AS BIGINT) AS events, CAST(distinct_ids AS BIGINT) AS distinct_ids,
       CAST(marked_days AS BIGINT) AS marked_days
FROM e JOIN m USING (aircraft_id)
"""


def chronic_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interruptions.chronic_defects(read_interruptions(spark, tables_dir))


CHRONIC_DEFECTS_SQL = """
WITH once AS (
  SELECT aircraftregistration AS aircraft_id, subsystem, starttime, bool_or(kind = 'AircraftOnGround') AS grounded
  FROM operation_interruption
  WHERE kind IN ('Delay', 'Safety', 'AircraftOnGround') AND starttime IS NOT NULL AND subsystem IS NOT NULL
  GROUP BY ALL
),
begun AS (
  SELECT *, CASE WHEN CAST(starttime AS DATE) - CAST(lag(starttime) OVER w AS DATE) <= 6 THEN 0 ELSE 1 END AS begins
  FROM once WINDOW w AS (PARTITION BY aircraft_id, subsystem ORDER BY starttime)
),
series AS (
  SELECT *, sum(begins) OVER (PARTITION BY aircraft_id, subsystem ORDER BY starttime) AS series FROM begun
)
SELECT aircraft_id, subsystem, min(starttime) AS first_start, max(starttime) AS last_start,
       CAST(count(*) AS BIGINT) AS events, bool_or(grounded) AS grounded
FROM series GROUP BY aircraft_id, subsystem, series HAVING count(*) > 1
"""
