"""Retraining over time: a newer model takes over only where it proves better on days neither has seen."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import matrix, metrics, model
from fleetwatch.operators.features import narrow_features
from fleetwatch.plans import runs
from fleetwatch.plans.matrix import read_sources
from fleetwatch.plans.train import model_path
from fleetwatch.sources import work_path

CURRENT, CANDIDATE = "current", "candidate"

# Last training day of each model, and the first day on which both are compared. Labels look
# six days ahead, so training ends a week before the days that follow it.
CURRENT_UNTIL = "2016-12-25"
CANDIDATE_UNTIL = "2017-06-24"
COMPARED_FROM = "2017-07-01"

COMPARISON = (
    "model string, train_rows long, test_rows long, tn long, fp long, fn long, tp long, accuracy double, kept boolean"
)


def fit_until(rows: DataFrame, last_day: str) -> tuple[PipelineModel, int] | None:
    """A classifier of all matrix rows up to a day, with their number; None without rows."""
    training = rows.where(F.col("day") <= F.lit(last_day).cast("date"))
    n = training.count()
    if not n:
        return None
    indexer = model.fit_label_indexer(training)
    return model.fit_tree(indexer.transform(training), indexer, tree_seed=model.SPLIT_SEED), n


def retrain_and_promote(spark: SparkSession, tables_dir: str, to_model: str | None = None, current_until: str = CURRENT_UNTIL,
                        candidate_until: str = CANDIDATE_UNTIL, compared_from: str = COMPARED_FROM) -> DataFrame:
    """Train a candidate on newer days than its predecessor, and serve whichever predicts later days better.

    Returns a row for each model with its training and test rows, confusion counts and accuracy;
    ``kept`` marks the one that now answers at ``to_model``, or at the path of these tables. The
    candidate has to be strictly more accurate. A model without training rows is left out; if
    neither has any, the served model stays.
    """
    run = runs.new_run(spark, work_path(spark, tables_dir, "promotion"))
    matrix.training_matrix(*read_sources(spark, tables_dir)).write.parquet(f"{run}/matrix")
    rows = narrow_features(spark.read.parquet(f"{run}/matrix"))
    later = rows.where(F.col("day") >= F.lit(compared_from).cast("date"))
    found = []
    for name, last_day in ((CURRENT, current_until), (CANDIDATE, candidate_until)):
        if fitted := fit_until(rows, last_day):
            counts = metrics.confusion_counts(model.predict(fitted[0], later), "Label", "predicted_label").first()
            found.append((name, *fitted, counts))
    if not found:
        return spark.createDataFrame([], COMPARISON)
    kept = max(found, key=lambda m: m[3].tn + m[3].tp)  # of equals the first, and both saw the same test rows
    version = runs.new_version(spark, to_model or model_path(spark, tables_dir))
    model.save_model(kept[1], version)
    runs.serve(spark, version)
    compared = []
    for name, _, n, c in found:
        tested = c.tn + c.fp + c.fn + c.tp
        compared.append((name, n, tested, c.tn, c.fp, c.fn, c.tp, (c.tn + c.tp) / tested if tested else None, name == kept[0]))
    return spark.createDataFrame(compared, COMPARISON)
