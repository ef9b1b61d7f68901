"""Jobs building the labelled training matrix and the audits built on it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import features, labels, matrix, model, sensors, utilization
from fleetwatch.plans.sql_fragments import (
    KPIS_CTE,
    QUALIFYING_CTE,
    kept_readings_cte,
    matrix_ctes,
    matrix_sql,
    with_ctes,
)
from fleetwatch.sources import landing, read_interruptions, read_sensor_files, read_utilization, work_path
from fleetwatch.sources.matrix_csv import read_matrix_csv, read_matrix_csv_as_double, write_matrix_csv


def read_sources(spark: SparkSession, tables_dir: str):
    """Utilization, sensor files and interruptions of ``tables_dir``, with declared schemas."""
    return (
        read_utilization(spark, tables_dir),
        read_sensor_files(spark, tables_dir),
        read_interruptions(spark, tables_dir),
    )


def prepare_matrix(util: DataFrame, files: DataFrame, events: DataFrame, out_dir: str, drop_last_reading: bool = True,
                   one_row_per_key: bool = False, split: bool = False) -> DataFrame:
    """Build the matrix from its three sources and write it with its side outputs.

    The sources may come from tables, a database or a landing folder. With ``split``, each row also
    gets its ``part`` (train or test) of a random split, and the export has a folder for each part.

    Writes, each replacing an earlier version:

    * ``out_dir/matrix`` -- the keyed matrix (Parquet), which also cuts the
      lineage for everything downstream;
    * ``out_dir/csv`` -- the export ``FH,FC,DM,SensorAVG,Label`` with a header;
    * ``out_dir/quarantine/sensor_files`` and ``.../utilization`` -- the
      sensor files and utilization rows set aside, with their reasons;
    * ``out_dir/sensor_daily`` -- the aircraft-day sensor means, so later
      steps of the same run (scoring) never parse the files again.

    The files are parsed once: a narrow per-file summary (keys, count, sum,
    reason -- no reading text) is persisted and feeds both the quarantine
    and the aircraft-day means.
    """
    spark = util.sparkSession
    rule = sensors.DEFAULT_RULE if drop_last_reading else sensors.ALL_LINES_RULE
    summary = sensors.parse_files(files, rule).drop("readings", "arrived_at").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sensors.quarantine_of_parsed(summary).write.mode("overwrite").parquet(f"{out_dir}/quarantine/sensor_files")
        utilization.utilization_quarantine(util).write.mode("overwrite").parquet(f"{out_dir}/quarantine/utilization")
        sensors.daily_mean_of_good(summary.where(F.col("reason").isNull())).write.mode("overwrite").parquet(
            f"{out_dir}/sensor_daily"
        )
        means = spark.read.parquet(f"{out_dir}/sensor_daily")
        built = matrix.training_matrix(util, files, events, drop_last_reading, one_row_per_key, sensor_means=means)
        built = model.split_random(built) if split else built
        built.write.mode("overwrite").parquet(f"{out_dir}/matrix")
    finally:
        summary.unpersist()
    result = spark.read.parquet(f"{out_dir}/matrix")
    write_matrix_csv(result, f"{out_dir}/csv", *(["part"] if split else []))
    return result


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default matrix: one row per feature row and covering interruption."""
    return prepare_matrix(*read_sources(spark, tables_dir), work_path(spark, tables_dir, "training_matrix"))


TRAINING_MATRIX_SQL = matrix_sql()


def prepare_from_landing_folder(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The default matrix from sensor files as they lie in a landing folder; the other sources are tables.

    Writes the same export and quarantines as :func:`training_matrix`. Files without readings,
    empty ones included, are set aside.
    """
    util, events = read_utilization(spark, tables_dir), read_interruptions(spark, tables_dir)
    return prepare_matrix(util, landing.read_landing_folder(spark, folder), events, work_path(spark, tables_dir, "landing_matrix"))


def training_matrix_one_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, tables_dir, "training_matrix_one_row_per_key")
    return prepare_matrix(*read_sources(spark, tables_dir), out, one_row_per_key=True)


TRAINING_MATRIX_ONE_ROW_PER_KEY_SQL = matrix_sql(one_row_per_key=True)


def training_matrix_all_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, files, events = read_sources(spark, tables_dir)
    return matrix.training_matrix(util, files, events, drop_last_reading=False)


TRAINING_MATRIX_ALL_READINGS_SQL = matrix_sql(all_lines=True)


def training_matrix_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, tables_dir, "training_matrix_corrected")
    return prepare_matrix(*read_sources(spark, tables_dir), out, drop_last_reading=False, one_row_per_key=True)


TRAINING_MATRIX_CORRECTED_SQL = matrix_sql(all_lines=True, one_row_per_key=True)


def training_matrix_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per aircraft-day from current utilization versions, written as a keyed table."""
    util, files, events = read_sources(spark, tables_dir)
    out = work_path(spark, tables_dir, "training_matrix_current")
    matrix.training_matrix_current(util, files, events).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


TRAINING_MATRIX_CURRENT_SQL = with_ctes(kept_readings_cte(), QUALIFYING_CTE) + """,
d AS (
  SELECT DISTINCT aircraftid, timeid, flighthours, flightcycles, delayedminutes, loaded_at FROM aircraft_utilization
),
r AS (
  SELECT *, row_number() OVER (
           PARTITION BY aircraftid, timeid
           ORDER BY loaded_at DESC NULLS LAST,
                    (CASE WHEN flighthours IS NULL THEN 0 ELSE 1 END
                     + CASE WHEN flightcycles IS NULL THEN 0 ELSE 1 END
                     + CASE WHEN delayedminutes IS NULL THEN 0 ELSE 1 END) DESC,
                    flighthours DESC NULLS LAST, flightcycles DESC NULLS LAST, delayedminutes DESC NULLS LAST) AS rn
  FROM d
),
cur AS (
  SELECT aircraftid AS aircraft_id, timeid AS day, flighthours AS FH, CAST(flightcycles AS INT) AS FC,
         CAST(delayedminutes AS INT) AS DM
  FROM r WHERE rn = 1 AND flighthours IS NOT NULL AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL
)
SELECT c.aircraft_id, c.day, c.FH, c.FC, c.DM, s.SensorAVG,
       CASE WHEN m.n_marks IS NOT NULL THEN 'Maintenance' ELSE 'NoMaintenance' END AS Label
FROM cur c JOIN sf_daily s USING (aircraft_id, day) LEFT JOIN mark_counts m USING (aircraft_id, day)
"""


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, files, _ = read_sources(spark, tables_dir)
    return features.daily_features(util, files)


DAILY_FEATURES_SQL = with_ctes(kept_readings_cte(), KPIS_CTE) + """
SELECT k.aircraft_id, k.day, k.FH, k.FC, k.DM, s.SensorAVG
FROM kpis k JOIN sf_daily s USING (aircraft_id, day)
"""


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, files, _ = read_sources(spark, tables_dir)
    return features.feature_coverage(util, files)


FEATURE_COVERAGE_SQL = with_ctes(kept_readings_cte(), KPIS_CTE) + """,
keys AS (
  SELECT aircraftid AS aircraft_id, timeid AS day FROM aircraft_utilization
  UNION SELECT aircraft_id, day FROM sf_daily
),
f AS (
  SELECT k.aircraft_id, k.day,
         EXISTS (SELECT 1 FROM kpis u WHERE u.aircraft_id = k.aircraft_id AND u.day = k.day) AS has_utilization,
         EXISTS (SELECT 1 FROM sf_daily s WHERE s.aircraft_id = k.aircraft_id AND s.day = k.day) AS has_sensor
  FROM keys k
)
SELECT aircraft_id, day, has_utilization, has_sensor,
       CASE WHEN NOT has_utilization THEN 'missing_utilization'
            WHEN NOT has_sensor THEN 'missing_sensor' ELSE 'ok' END AS status
FROM f
"""


def duplicated_matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, files, events = read_sources(spark, tables_dir)
    return matrix.duplicated_matrix_rows(util, files, events)


DUPLICATED_MATRIX_ROWS_SQL = matrix_ctes() + """,
c AS (SELECT aircraft_id, day, count(*) AS copies FROM tm GROUP BY aircraft_id, day HAVING count(*) > 1),
mk AS (SELECT aircraft_id, day, count(*) AS marks FROM marks GROUP BY aircraft_id, day),
u AS (SELECT aircraft_id, day, count(*) AS util_rows FROM kpis GROUP BY aircraft_id, day)
SELECT c.aircraft_id, c.day, CAST(c.copies AS BIGINT) AS copies, CAST(coalesce(mk.marks, 0) AS BIGINT) AS marks,
       CAST(u.util_rows AS BIGINT) AS util_rows
FROM c LEFT JOIN mk USING (aircraft_id, day) LEFT JOIN u USING (aircraft_id, day)
"""


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, files, events = read_sources(spark, tables_dir)
    return matrix.label_balance(matrix.training_matrix(util, files, events))


LABEL_BALANCE_SQL = matrix_ctes() + """,
g AS (SELECT date_trunc('month', day)::DATE AS month, Label, count(*) AS rows, count(DISTINCT aircraft_id) AS aircraft
      FROM tm GROUP BY 1, 2)
SELECT month, Label, CAST(rows AS BIGINT) AS rows, CAST(aircraft AS BIGINT) AS aircraft,
       rows / sum(rows) OVER (PARTITION BY month) AS share
FROM g
"""


def typed_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, files, events = read_sources(spark, tables_dir)
    return matrix.typed_feature_matrix(matrix.training_matrix(util, files, events))


TYPED_FEATURE_MATRIX_SQL = matrix_ctes() + """
SELECT CAST(FH AS FLOAT) AS FH, FC, DM, CAST(SensorAVG AS FLOAT) AS SensorAVG, Label FROM tm
"""


def export_path(spark: SparkSession, tables_dir: str) -> str:
    return work_path(spark, tables_dir, "exports", "training_matrix_csv")


def write_training_matrix_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the default matrix as CSV (replacing the folder) and return the text read back."""
    util, files, events = read_sources(spark, tables_dir)
    path = export_path(spark, tables_dir)
    write_matrix_csv(matrix.training_matrix(util, files, events), path)
    return read_matrix_csv_as_double(spark, path)


WRITE_TRAINING_MATRIX_CSV_SQL = matrix_ctes() + """
SELECT FH, FC, DM, SensorAVG, Label FROM tm
"""


def read_training_matrix_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the default matrix, then read the export typed for the model."""
    write_training_matrix_csv(spark, tables_dir)
    return read_matrix_csv(spark, export_path(spark, tables_dir))


READ_TRAINING_MATRIX_CSV_SQL = TYPED_FEATURE_MATRIX_SQL


def day_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, _, events = read_sources(spark, tables_dir)
    return labels.day_labels(util, events)


DAY_LABELS_SQL = with_ctes(QUALIFYING_CTE) + """
SELECT u.aircraft_id, u.day, CAST(coalesce(m.n_marks, 0) AS BIGINT) AS n_marks,
       CASE WHEN m.n_marks > 0 THEN 'Maintenance' ELSE 'NoMaintenance' END AS Label
FROM (SELECT DISTINCT aircraftid AS aircraft_id, timeid AS day FROM aircraft_utilization) u
LEFT JOIN mark_counts m USING (aircraft_id, day)
"""

# Interruptions reported after this moment count as late for the relabel audit.
RELABEL_CUTOFF = "2017-01-01 00:00:00"


def relabel_on_late_interruptions(spark: SparkSession, tables_dir: str, cutoff: str = RELABEL_CUTOFF) -> DataFrame:
    util, _, events = read_sources(spark, tables_dir)
    return labels.relabel_on_late_interruptions(util, events, cutoff)


RELABEL_ON_LATE_INTERRUPTIONS_SQL = with_ctes(QUALIFYING_CTE) + f""",
lm AS (
  SELECT aircraft_id, CAST(event_day - CAST(o AS INTEGER) AS DATE) AS day, reported_at > TIMESTAMP '{RELABEL_CUTOFF}' AS late
  FROM qualifying, range(0, 7) t(o)
),
c AS (
  SELECT aircraft_id, day, count(*) FILTER (WHERE NOT late) AS early, count(*) FILTER (WHERE late) AS late_events
  FROM lm GROUP BY aircraft_id, day
)
SELECT u.aircraft_id, u.day, 'NoMaintenance' AS label_at_cutoff, 'Maintenance' AS label_final,
       CAST(c.late_events AS BIGINT) AS late_events
FROM (SELECT DISTINCT aircraftid AS aircraft_id, timeid AS day FROM aircraft_utilization) u
JOIN c USING (aircraft_id, day)
WHERE c.early = 0 AND c.late_events > 0
"""
