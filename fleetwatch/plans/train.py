"""Training runs: prepare the matrix, fit the tree, measure it, save everything.

A training run writes into its own run folder (see :mod:`fleetwatch.plans.runs`):
the keyed matrix, the CSV export and the quarantines. Its model and metrics go to
two fixed paths, where they replace those of the run before. Every job that scores
loads the model from that path, whichever training, nightly run or promotion put it
there; without one, it trains one first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import matrix as matrix_ops
from fleetwatch.operators import metrics, model
from fleetwatch.operators.features import narrow_features
from fleetwatch.plans import runs
from fleetwatch.plans.matrix import prepare_matrix, read_sources
from fleetwatch.plans.sql_fragments import matrix_ctes
from fleetwatch.sources import work_path
from fleetwatch.sources.matrix_csv import read_matrix_csv_as_double

RANDOM = "random"
HASH = "hash"

# Day range of the default backtest.
BACKTEST_FROM = "2017-01-01"
BACKTEST_TO = "2017-12-31"


def train_and_measure(spark: SparkSession, typed: DataFrame, model_dir: str, metrics_dir: str, split: str = RANDOM) -> None:
    """Fit on the training part of ``typed``, save the model, write held-out metrics.

    ``typed`` carries FH, FC, DM, SensorAVG (narrowed) and Label, plus the
    keys for the hash split. The label indexer is fitted on all rows before
    the split. The random split reads ``part`` as the run has stored it. The rows are persisted
    (memory, spilling to disk) because the tree makes several passes over them.
    """
    indexer = model.fit_label_indexer(typed)
    indexed = indexer.transform(typed)
    parted = model.split_by_key_hash(indexed) if split == HASH else indexed
    parted = parted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = model.fit_tree(parted.where(F.col("part") == "train"), indexer, tree_seed=model.SPLIT_SEED)
        model.save_model(fitted, model_dir)
        scored = model.predict(fitted, parted.where(F.col("part") == "test"))
        measured = metrics.evaluation_metrics(
            scored.select(F.col("Label").alias("actual"), F.col("predicted_label").alias("predicted"))
        )
        measured.write.parquet(metrics_dir)
    finally:
        parted.unpersist()


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model over these tables is served from, unless a job is given another path."""
    return work_path(spark, tables_dir, "model")


def metrics_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the metrics of that model are served from."""
    return work_path(spark, tables_dir, "metrics")


def run_training(sources: tuple[DataFrame, DataFrame, DataFrame], run: str, served: tuple[str, str], split: str = RANDOM,
                 done: set[str] = frozenset()) -> None:
    """Run the missing steps of a training run: ``matrix``, then ``model`` (model and metrics).

    ``sources`` are utilization, sensor files and interruptions. ``served`` are the paths of the
    model and the metrics; they change once :func:`serve_run` has been called.
    """
    spark = sources[0].sparkSession
    if "matrix" not in done:
        prepare_matrix(*sources, run, split=split == RANDOM)
        runs.mark_step(spark, run, "matrix")
    if "model" not in done:
        if split == HASH:
            typed = narrow_features(spark.read.parquet(f"{run}/matrix"))
        else:
            typed = narrow_features(read_matrix_csv_as_double(spark, f"{run}/csv", "part"))
        _fit_run(typed, run, served, split)


def _fit_run(typed: DataFrame, run: str, served: tuple[str, str], split: str) -> None:
    spark = typed.sparkSession
    saved = [runs.new_version(spark, path) for path in served]
    train_and_measure(spark, typed, *saved, split)
    spark.createDataFrame([saved], "model string, metrics string").write.mode("overwrite").json(f"{run}/saved")
    runs.mark_step(spark, run, "model")


def saved_by(spark: SparkSession, run: str) -> tuple[str, str]:
    """The folders in which a run saved its model and its metrics."""
    return tuple(spark.read.schema("model string, metrics string").json(f"{run}/saved").first())


def serve_run(spark: SparkSession, run: str) -> None:
    """Commit a run: its model and metrics replace those served so far."""
    for version in saved_by(spark, run):
        runs.serve(spark, version)
    runs.mark_step(spark, run, runs.COMMITTED)


def training_runs_dir(spark: SparkSession, tables_dir: str, split: str = RANDOM) -> str:
    return work_path(spark, tables_dir, "training", split)


def new_training_run(spark: SparkSession, tables_dir: str, split: str = RANDOM, served: tuple[str, str] | None = None) -> str:
    run = runs.new_run(spark, training_runs_dir(spark, tables_dir, split))
    run_training(read_sources(spark, tables_dir), run, served or (model_path(spark, tables_dir), metrics_path(spark, tables_dir)), split)
    serve_run(spark, run)
    return run


def latest_training_run(spark: SparkSession, tables_dir: str, split: str = RANDOM) -> str:
    """The newest committed training run over these tables, training one if there is none."""
    run = runs.latest_committed(spark, training_runs_dir(spark, tables_dir, split))
    return run if run is not None else new_training_run(spark, tables_dir, split)


def saved_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> PipelineModel:
    """The model served from ``path``, or from the path of these tables, training one if there is none.

    ``path`` may also be a folder that holds a single saved model.
    """
    if path is None:
        path = model_path(spark, tables_dir)
        if runs.served(spark, path) is None:
            new_training_run(spark, tables_dir)
    return model.load_model(runs.served(spark, path) or path)


def train_and_evaluate(spark: SparkSession, tables_dir: str, matrix_csv: str | None = None, to_model: str | None = None,
                       to_metrics: str | None = None) -> DataFrame:
    """Train on a random 70% of the matrix read back from its CSV export; metrics of the rest.

    ``matrix_csv`` names an exported matrix to train on; without it, the matrix is built from
    the tables. The model and its metrics replace those served from ``to_model`` and
    ``to_metrics``, or from the paths of these tables.
    """
    served = to_model or model_path(spark, tables_dir), to_metrics or metrics_path(spark, tables_dir)
    if matrix_csv is None:
        run = new_training_run(spark, tables_dir, RANDOM, served)
    else:
        run = runs.new_run(spark, work_path(spark, tables_dir, "training", "exported"))
        model.split_random(read_matrix_csv_as_double(spark, matrix_csv)).write.parquet(f"{run}/matrix")
        _fit_run(narrow_features(spark.read.parquet(f"{run}/matrix")), run, served, RANDOM)
        serve_run(spark, run)
    return spark.read.parquet(saved_by(spark, run)[1])


def train_with_hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`train_and_evaluate`, with the reproducible key-hash split."""
    return spark.read.parquet(saved_by(spark, new_training_run(spark, tables_dir, HASH))[1])


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    util, files, events = read_sources(spark, tables_dir)
    return matrix_ops.training_matrix(util, files, events)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.assemble_features(_matrix(spark, tables_dir))


ASSEMBLE_FEATURES_SQL = matrix_ctes() + """
SELECT aircraft_id, day,
       [CAST(CAST(FH AS FLOAT) AS DOUBLE), CAST(FC AS DOUBLE), CAST(DM AS DOUBLE),
        CAST(CAST(SensorAVG AS FLOAT) AS DOUBLE)] AS features,
       Label
FROM tm
"""


def index_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, tables_dir, "indexed_matrix")  # read twice: for the labels present, then for the rows
    _matrix(spark, tables_dir).write.mode("overwrite").parquet(out)
    return model.index_label(spark.read.parquet(out))


INDEX_LABEL_SQL = matrix_ctes() + """,
present AS (SELECT Label, row_number() OVER (ORDER BY Label DESC) - 1 AS idx FROM (SELECT DISTINCT Label FROM tm))
SELECT tm.aircraft_id, tm.day, tm.Label, CAST(p.idx AS DOUBLE) AS label_index
FROM tm JOIN present p USING (Label)
"""


def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.split_random(_matrix(spark, tables_dir))


def split_by_key_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.split_by_key_hash(_matrix(spark, tables_dir))


SPLIT_BY_KEY_HASH_SQL = matrix_ctes() + """,
b AS (
  SELECT *, CAST(CAST(('0x' || substr(md5('123456|' || aircraft_id || '|' || strftime(day, '%Y-%m-%d')), 1, 8))
                 AS BIGINT) % 100 AS INT) AS bucket
  FROM tm
)
SELECT aircraft_id, day, FH, FC, DM, SensorAVG, Label, bucket,
       CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS part
FROM b
"""


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a run and describe its tree: one row per feature with its importance."""
    path, _ = saved_by(spark, new_training_run(spark, tables_dir, RANDOM))
    fitted = model.load_model(path)
    tree = fitted.stages[1]
    importances = tree.featureImportances.toArray().tolist()
    rows = [
        (path, name, float(importances[i]) if i < len(importances) else 0.0,
         int(tree.depth), int(tree.numNodes), int(tree.numClasses))
        for i, name in enumerate(model.FEATURE_COLUMNS)
    ]
    return spark.createDataFrame(
        rows, "model_path string, feature string, importance double, depth int, num_nodes int, num_classes int"
    )


def predict_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model applied to every row of the run's matrix."""
    run = latest_training_run(spark, tables_dir)
    fitted = model.load_model(saved_by(spark, run)[0])
    rows = spark.read.parquet(f"{run}/matrix")
    return model.predict(fitted, rows).select("aircraft_id", "day", "Label", "p_maintenance", "predicted_label")


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows of the newest training run, as its matrix marks them, with their true and predicted labels."""
    run = latest_training_run(spark, tables_dir)
    return _holdout(spark, run)


def _holdout(spark: SparkSession, run: str) -> DataFrame:
    fitted = model.load_model(saved_by(spark, run)[0])
    test = spark.read.parquet(f"{run}/matrix").where(F.col("part") == "test")
    return model.predict(fitted, test).select(
        "aircraft_id", "day", F.col("Label").alias("actual"), F.col("predicted_label").alias("predicted")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(holdout_predictions(spark, tables_dir))


def backtest_saved_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                         day_from: str = BACKTEST_FROM, day_to: str = BACKTEST_TO) -> DataFrame:
    """Metrics and confusion counts of a saved model over the matrix rows of a day range."""
    fitted = saved_model(spark, tables_dir, model_path)
    rows = _matrix(spark, tables_dir).where(F.col("day").between(F.lit(day_from).cast("date"), F.lit(day_to).cast("date")))
    scored = model.predict(fitted, rows)
    return metrics.evaluation_metrics(
        scored.select(F.col("Label").alias("actual"), F.col("predicted_label").alias("predicted")), with_counts=True
    )


def fleet_model_drift(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model's accuracy, recall, precision and counts per calendar month of the matrix.

    A drop in a month's metrics against the training run's held-out metrics
    signals that the relation between features and maintenance moved.
    """
    fitted = saved_model(spark, tables_dir, model_path)
    scored = model.predict(fitted, _matrix(spark, tables_dir)).select(
        F.trunc("day", "month").alias("month"),
        F.col("Label").alias("actual"),
        F.col("predicted_label").alias("predicted"),
    )
    return metrics.metrics_by(scored, ["month"])
