"""Jobs that judge the saved model's answers and turn them into work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import features, labels, metrics, model, outcomes
from fleetwatch.operators import requests as req
from fleetwatch.plans import runs
from fleetwatch.plans.sql_fragments import FEATS_CTE, KPIS_CTE, QUALIFYING_CTE, kept_readings_cte, with_ctes
from fleetwatch.plans.train import saved_model
from fleetwatch.sources import read_interruptions, read_requests, read_sensor_files, read_utilization, work_path


def signal_before_interruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How utilization and sensor readings change as an interruption draws near."""
    return outcomes.signal_before_interruption(_features(spark, tables_dir), read_interruptions(spark, tables_dir))


SIGNAL_BEFORE_INTERRUPTION_SQL = with_ctes(kept_readings_cte(), QUALIFYING_CTE, KPIS_CTE, FEATS_CTE) + """,
ahead AS (
  SELECT f.*, (SELECT min(q.event_day) FROM qualifying q WHERE q.aircraft_id = f.aircraft_id AND q.event_day >= f.day) AS next
  FROM feats f
)
SELECT CAST(next - day AS INT) AS days_to_next, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT aircraft_id) AS BIGINT) AS aircraft, avg(FH) AS mean_flighthours,
       avg(FC) AS mean_flightcycles, avg(DM) AS mean_delayedminutes, avg(SensorAVG) AS mean_sensor
FROM ahead GROUP BY 1
"""


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.daily_features(read_utilization(spark, tables_dir), read_sensor_files(spark, tables_dir))


def _scored_days(spark: SparkSession, tables_dir: str, model_path: str | None) -> DataFrame:
    return outcomes.scored_days(model.predict(saved_model(spark, tables_dir, model_path), _features(spark, tables_dir)))


def inspection_worklist(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The fleet's aircraft, those most likely to need unscheduled maintenance first."""
    return outcomes.inspection_worklist(_scored_days(spark, tables_dir, model_path))


def warning_lead_time(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """For each unscheduled interruption, whether and how many days ahead the model warned of it."""
    return outcomes.warning_lead_time(read_interruptions(spark, tables_dir), _scored_days(spark, tables_dir, model_path))


def answer_pending_requests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Answers to the requests that lacked data when they were made and have it now."""
    late = outcomes.late_requests(read_requests(spark, tables_dir), read_utilization(spark, tables_dir), read_sensor_files(spark, tables_dir))
    answered = model.predict(saved_model(spark, tables_dir, model_path), late)
    return answered.select("request_id", "aircraft_id", "day", "status_then", "answerable_at", "predicted_label")


def measure_request_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Answers for requested aircraft-days beside what really followed.

    Each distinct aircraft-day that can be scored is one row, with the number of ``requests`` for
    it. The rows and the quality figures over them are kept together; :func:`request_scoring_metrics`
    reads the newest figures.
    """
    asked = read_requests(spark, tables_dir)
    found = req.key_availability(asked, read_utilization(spark, tables_dir), read_sensor_files(spark, tables_dir))
    times = req.repeated_requests(asked).select(F.col("aircraft").alias("aircraft_id"), "day", "requests")
    scored = model.predict(saved_model(spark, tables_dir, model_path), found.where("has_utilization and has_sensor"))
    observed = labels.attach_labels(scored.select("aircraft_id", "day", "predicted_label"), read_interruptions(spark, tables_dir), one_row_per_key=True)
    rows = observed.join(times, ["aircraft_id", "day"]).select("aircraft_id", "day", "requests", "predicted_label", F.col("Label").alias("observed_label"))
    run = runs.new_version(spark, work_path(spark, tables_dir, "request_scoring"))
    rows.write.parquet(f"{run}/scores")
    kept = spark.read.parquet(f"{run}/scores")
    metrics.evaluation_metrics(kept, "observed_label", "predicted_label").write.parquet(f"{run}/metrics")
    runs.serve(spark, run)
    return kept


def request_scoring_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, recall and precision of the newest :func:`measure_request_scoring`."""
    run = runs.served(spark, work_path(spark, tables_dir, "request_scoring"))
    if run is None:
        raise ValueError("request scoring has not been measured yet")
    return spark.read.parquet(f"{run}/metrics")
