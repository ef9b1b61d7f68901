"""The nightly run: prepare, train, score -- restartable, never mixing two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import model
from fleetwatch.plans import runs
from fleetwatch.plans.score import score_request_table
from fleetwatch.plans.train import RANDOM, metrics_path, model_path, run_training, saved_by, serve_run
from fleetwatch.sources import read_interruptions, read_requests, read_sensor_files, read_utilization, work_path


def nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the matrix, train and measure the model, score all requests.

    Outputs go into one run folder: ``utilization`` as it was at the start, from which the
    run also scores when it is resumed later, ``matrix`` and ``csv`` (with the
    quarantines), ``scores``. Its model and metrics replace the served ones when the run commits. Each step marks its
    completion; a rerun after a stop resumes the newest unfinished run at its
    first unfinished step, redoing that step in place, so the run's matrix,
    model, metrics and scores always come from the same run. Returns the
    scored requests of the committed run.
    """
    runs_dir = work_path(spark, tables_dir, "nightly")
    run = runs.resume_or_start(spark, runs_dir)
    done = runs.completed_steps(spark, run)
    if "utilization" not in done:
        read_utilization(spark, tables_dir).write.mode("overwrite").parquet(f"{run}/utilization")
        runs.mark_step(spark, run, "utilization")
    util = spark.read.parquet(f"{run}/utilization")
    sources = util, read_sensor_files(spark, tables_dir), read_interruptions(spark, tables_dir)
    run_training(sources, run, (model_path(spark, tables_dir), metrics_path(spark, tables_dir)), RANDOM, done)
    if "scores" not in done:
        fitted = model.load_model(saved_by(spark, run)[0])
        # the run's own aircraft-day means: the sensor files are parsed once per run
        scored = score_request_table(
            fitted, read_requests(spark, tables_dir), util, None,
            sensor_means=spark.read.parquet(f"{run}/sensor_daily"),
        )
        scored.write.mode("overwrite").parquet(f"{run}/scores")
        runs.mark_step(spark, run, "scores")
    serve_run(spark, run)
    return spark.read.parquet(f"{run}/scores")
