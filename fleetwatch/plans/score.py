"""Scoring with the saved model: request tables, one typed request, every aircraft-day."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import features, model
from fleetwatch.operators import requests as req
from fleetwatch.plans.train import saved_model
from fleetwatch.sources import read_requests, read_sensor_files, read_utilization, work_path

SCORE_COLUMNS = ["request_id", "aircraft_id", "day", "status", "predicted_label"]


def score_request_table(fitted: PipelineModel, requests: DataFrame, util: DataFrame, files: DataFrame | None,
                        sensor_means: DataFrame | None = None) -> DataFrame:
    """One row per request: its key, status and, when ``ok``, the model's label.

    Each request joins one availability row of its exact key (one KPI row,
    any of a key's repeats, and the sensor mean). Every row goes through the
    model in the same pass -- rows that are not ``ok`` carry zero features --
    and the label is kept only for ``ok`` rows, so no branch of the plan is
    evaluated twice.
    """
    return predict_requests(fitted, req.with_status(requests, req.key_availability(requests, util, files, sensor_means)))


def predict_requests(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """The model's label for requests that already have their features and status."""
    ok = F.col("status") == req.OK
    filled = rows.withColumns({c: F.when(ok, F.col(c)).otherwise(F.lit(0)) for c in ("FH", "FC", "DM", "SensorAVG")})
    scored = model.predict(fitted, filled)
    return scored.select(
        "request_id",
        F.col("aircraft").alias("aircraft_id"),
        "day",
        "status",
        F.when(ok, F.col("predicted_label")).alias("predicted_label"),
    )


def score_requests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every request with the model at ``model_path``, or the one served over these tables."""
    fitted = saved_model(spark, tables_dir, model_path)
    return score_request_table(
        fitted, read_requests(spark, tables_dir), read_utilization(spark, tables_dir),
        read_sensor_files(spark, tables_dir),
    )


def score_requests_dedup(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """As :func:`score_requests`, with each distinct requested aircraft-day going through the model once."""
    asked = read_requests(spark, tables_dir)
    keys = req.key_availability(asked, read_utilization(spark, tables_dir), read_sensor_files(spark, tables_dir))
    usable = F.col("has_utilization") & F.col("has_sensor")
    filled = keys.withColumns({c: F.when(usable, F.col(c)).otherwise(F.lit(0)) for c in ("FH", "FC", "DM", "SensorAVG")})
    answered = model.predict(saved_model(spark, tables_dir, model_path), filled)
    rows = req.with_status(asked, answered)
    label = F.when(F.col("status") == req.OK, F.col("predicted_label")).alias("predicted_label")
    return rows.select("request_id", F.col("aircraft").alias("aircraft_id"), "day", "status", label)


def score_one_request(spark: SparkSession, tables_dir: str, aircraft: str | None = None,
                      day_text: str | None = None, model_path: str | None = None) -> DataFrame:
    """Interactive form: one typed registration and ``ddmmyy`` day, exactly one result row.

    Without arguments the earliest request of the request table is taken as
    the typed input. The status is settled first; the model is loaded and
    applied only when the data is there.
    """
    if aircraft is None and day_text is None:
        typed = (
            read_requests(spark, tables_dir)
            .orderBy("request_id")
            .limit(1)
            .select(F.lit(0).cast("long").alias("request_id"), "aircraft", "day_text")
        )
    else:
        typed = spark.createDataFrame([(0, aircraft, day_text)], "request_id long, aircraft string, day_text string")
    util, files = read_utilization(spark, tables_dir), read_sensor_files(spark, tables_dir)
    if aircraft is not None and day_text is not None:
        # one literal key: the utilization filter reaches the scan, and only files
        # whose path carries the typed texts are parsed
        util = util.where(F.col("aircraftid") == aircraft)
        files = files.where(F.col("path").contains(day_text) & F.col("path").contains(aircraft))
    rows = req.with_status(typed, req.key_availability(typed, util, files))
    found = spark.createDataFrame(rows.collect(), rows.schema)  # one row: the files are parsed once
    if found.where(F.col("status") == req.OK).isEmpty():
        return found.select(F.col("aircraft").alias("aircraft_id"), "day", "status", F.lit(None).cast("string").alias("predicted_label"))
    fitted = saved_model(spark, tables_dir, model_path)
    return predict_requests(fitted, found).select("aircraft_id", "day", "status", "predicted_label")


def score_all_days(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every aircraft-day with features and write the scored table."""
    fitted = saved_model(spark, tables_dir, model_path)
    rows = features.narrow_features(
        features.daily_features(read_utilization(spark, tables_dir), read_sensor_files(spark, tables_dir))
    )
    scored = model.predict(fitted, rows).select(
        "aircraft_id", "day", "FH", "FC", "DM", "SensorAVG", "predicted_label"
    )
    out = work_path(spark, tables_dir, "scores", "all_days")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fleet_daily_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: aircraft scored and aircraft flagged for likely unscheduled maintenance."""
    scored = score_all_days(spark, tables_dir)
    flagged = F.when(F.col("predicted_label") == model.POSITIVE_LABEL, F.col("aircraft_id"))
    return scored.groupBy("day").agg(
        F.count_distinct("aircraft_id").alias("aircraft"),
        F.count_distinct(flagged).alias("flagged"),
    ).select("day", F.col("aircraft").cast("long"), F.col("flagged").cast("long"))
