"""Jobs over the warehouse utilization table: keyed KPIs, rejects, current versions."""

from __future__ import annotations

import datetime
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetwatch import schemas
from fleetwatch.operators import utilization
from fleetwatch.plans.sql_fragments import KPIS_CTE, with_ctes
from fleetwatch.sources import read_utilization, work_path


def load_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the keyed KPI table and the rejected rows; return the keyed table."""
    util = read_utilization(spark, tables_dir)
    out = work_path(spark, tables_dir, "utilization")
    utilization.utilization_quarantine(util).write.mode("overwrite").parquet(f"{out}/rejected")
    utilization.keyed_kpis(util).write.mode("overwrite").parquet(f"{out}/keyed")
    return spark.read.parquet(f"{out}/keyed")


LOAD_UTILIZATION_SQL = with_ctes(KPIS_CTE) + "SELECT * FROM kpis\n"


def utilization_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.utilization_quarantine(read_utilization(spark, tables_dir))


UTILIZATION_QUARANTINE_SQL = """
SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, loaded_at,
       CASE WHEN flighthours IS NULL THEN 'null_flighthours'
            WHEN flightcycles IS NULL THEN 'null_flightcycles'
            ELSE 'null_delayedminutes' END AS reason
FROM aircraft_utilization
WHERE flighthours IS NULL OR flightcycles IS NULL OR delayedminutes IS NULL
"""


def merge_utilization(spark: SparkSession, incoming: DataFrame, store_dir: str) -> DataFrame:
    """Merge utilization rows into the persistent store at ``store_dir``; return the current table.

    The store keeps every distinct row ever seen under ``store_dir/rows``,
    appended in batches and partitioned by year of ``timeid``. Only rows not
    already stored are appended (a null-safe anti-join on all columns against
    the stored rows of the same years), so merging the same load twice, or
    re-running after a stop, adds nothing. The current table -- one row per
    aircraft-day with its winning version and number of distinct versions --
    lives in ``store_dir/current``, partitioned the same way; a merge
    re-derives only the years its rows fall in and replaces just those
    partitions. The result never depends on arrival order or batching.
    Utilization holds one row per aircraft and day, so a year is a modest
    partition even for a large fleet, and a daily load touches one.
    """
    rows_dir = f"{store_dir}/rows"
    cols = list(utilization.SOURCE_COLUMNS)
    new = incoming.select(*cols).dropDuplicates().withColumn("year", F.year("timeid"))
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        years = new.select("year").distinct()
        stored = _read_store(spark, rows_dir)
        if stored is not None:
            same_years = stored.join(years, "year", "left_semi")
            cond = [new[c].eqNullSafe(same_years[c]) for c in cols]
            fresh = new.join(same_years, cond, "left_anti")
        else:
            fresh = new
        batch = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        fresh.write.mode("overwrite").partitionBy("year").parquet(f"{rows_dir}/batch={batch}")
        stored = _read_store(spark, rows_dir)
        if stored is None:  # nothing has ever been loaded
            return spark.createDataFrame([], incoming.select(*cols).schema)
        affected = stored.join(years, "year", "left_semi")
        current = utilization.current_utilization(affected).withColumn("year", F.year("timeid"))
        (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(f"{store_dir}/current"))
    finally:
        new.unpersist()
    return current_table(spark, store_dir)


def current_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current utilization table kept by :func:`merge_utilization`."""
    try:
        return spark.read.parquet(f"{store_dir}/current").drop("year")
    except AnalysisException:
        return spark.createDataFrame([], schemas.SOURCES["aircraft_utilization"])


def _read_store(spark: SparkSession, rows_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(rows_dir).select(*utilization.SOURCE_COLUMNS, "year")
    except AnalysisException:
        return None


def upsert_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = work_path(spark, tables_dir, "utilization_store")
    return merge_utilization(spark, read_utilization(spark, tables_dir), store)


UPSERT_UTILIZATION_SQL = """
WITH d AS (
  SELECT DISTINCT aircraftid, timeid, flighthours, flightcycles, delayedminutes, loaded_at FROM aircraft_utilization
),
r AS (
  SELECT *, count(*) OVER (PARTITION BY aircraftid, timeid) AS versions,
         row_number() OVER (
           PARTITION BY aircraftid, timeid
           ORDER BY loaded_at DESC NULLS LAST,
                    (CASE WHEN flighthours IS NULL THEN 0 ELSE 1 END
                     + CASE WHEN flightcycles IS NULL THEN 0 ELSE 1 END
                     + CASE WHEN delayedminutes IS NULL THEN 0 ELSE 1 END) DESC,
                    flighthours DESC NULLS LAST, flightcycles DESC NULLS LAST, delayedminutes DESC NULLS LAST
         ) AS rn
  FROM d
)
SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, loaded_at, CAST(versions AS INT) AS versions
FROM r WHERE rn = 1
"""


def utilization_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.utilization_versions(read_utilization(spark, tables_dir))


UTILIZATION_VERSIONS_SQL = """
WITH d AS (
  SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, loaded_at, count(*) AS copies
  FROM aircraft_utilization GROUP BY ALL
),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY aircraftid, timeid ORDER BY loaded_at ASC, flighthours DESC NULLS LAST) AS rf,
    row_number() OVER (PARTITION BY aircraftid, timeid ORDER BY loaded_at DESC, flighthours DESC NULLS LAST) AS rl
  FROM d
)
SELECT aircraftid, timeid,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded,
       count(DISTINCT {'fh': flighthours, 'fc': flightcycles, 'dm': delayedminutes}) > 1 AS changed,
       max(CASE WHEN rf = 1 THEN flighthours END) AS fh_first,
       max(CASE WHEN rl = 1 THEN flighthours END) AS fh_last
FROM o GROUP BY aircraftid, timeid
HAVING sum(copies) > 1
"""
