"""The maintenance classifier: features, label index, splits, fitting, prediction.

The model is an MLlib ``PipelineModel`` of three stages -- a vector
assembler packing FH, FC, DM and SensorAVG in that order, a decision tree and
a label decoder -- so a saved model turns feature rows straight into the
labels ``Maintenance`` / ``NoMaintenance``. Fitting runs distributed in the
JVM; no row passes through Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.features import narrow_features
from fleetwatch.settings import (
    FEATURE_COLUMNS,
    NEGATIVE_LABEL,
    POSITIVE_LABEL,
    SPLIT_SEED,
    SPLIT_WEIGHTS,
    TREE_PARAMS,
)

LABEL_INDEX = "label_index"


def assembler() -> VectorAssembler:
    # "keep" turns a missing value into NaN instead of failing a whole scoring job.
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="keep")


def assemble_features(matrix: DataFrame) -> DataFrame:
    """``aircraft_id, day, features, Label`` with features ``[FH, FC, DM, SensorAVG]`` as doubles."""
    packed = assembler().transform(narrow_features(matrix))
    return packed.select("aircraft_id", "day", vector_to_array("features").alias("features"), "Label")


def fit_label_indexer(matrix: DataFrame) -> StringIndexerModel:
    """Labels indexed in descending alphabetical order: NoMaintenance 0, Maintenance 1."""
    return StringIndexer(inputCol="Label", outputCol=LABEL_INDEX, stringOrderType="alphabetDesc").fit(matrix)


def index_label(matrix: DataFrame) -> DataFrame:
    """``aircraft_id, day, Label, label_index``; a lone label present gets 0.0."""
    return fit_label_indexer(matrix).transform(matrix).select("aircraft_id", "day", "Label", LABEL_INDEX)


def split_random(matrix: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``part`` (train/test): an unstratified seeded random split.

    Each row draws its own number, so copies of one aircraft-day may land on both
    sides. The draw follows the order of rows within partitions: write the
    result and read ``part`` from there wherever it is needed again.
    """
    share = weights[0] / sum(weights)
    return matrix.withColumn("part", F.when(F.rand(seed) < share, F.lit("train")).otherwise(F.lit("test")))


def hash_bucket(seed: int = SPLIT_SEED) -> F.Column:
    """First 8 hex digits of md5('<seed>|<aircraft_id>|<day>') as an integer, modulo 100."""
    text = F.concat_ws("|", F.lit(str(seed)), F.col("aircraft_id"), F.date_format("day", "yyyy-MM-dd"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_by_key_hash(matrix: DataFrame, train_share: int = 70, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` and ``part``: a reproducible split keeping an aircraft-day's copies together."""
    with_bucket = matrix.withColumn("bucket", hash_bucket(seed))
    return with_bucket.withColumn(
        "part", F.when(F.col("bucket") < train_share, F.lit("train")).otherwise(F.lit("test"))
    )


def fit_tree(train: DataFrame, indexer: StringIndexerModel, tree_seed: int | None = None) -> PipelineModel:
    """Fit assembler, decision tree and label decoder as one pipeline.

    ``train`` needs the four feature columns and ``label_index``. The decoder
    maps class indices back through the fitted indexer's labels, so a model
    trained on one label still decodes to that label.
    """
    tree = DecisionTreeClassifier(labelCol=LABEL_INDEX, featuresCol="features", **TREE_PARAMS)
    if tree_seed is not None:
        tree = tree.setSeed(tree_seed)
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=list(indexer.labels))
    return Pipeline(stages=[assembler(), tree, decoder]).fit(train)


def model_labels(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("the model has no label decoder stage")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply ``model`` to rows carrying FH, FC, DM, SensorAVG (narrowed to the model's types).

    Adds ``p_maintenance`` (the probability of ``Maintenance``) and
    ``predicted_label`` (``Maintenance`` when that probability exceeds 0.5).
    """
    labels = model_labels(model)
    scored = model.transform(narrow_features(rows))
    if POSITIVE_LABEL in labels:
        p = vector_to_array("probability")[labels.index(POSITIVE_LABEL)]
    else:
        p = F.lit(0.0)
    out = scored.withColumn("p_maintenance", p.cast("double"))
    out = out.withColumn(
        "predicted_label",
        F.when(F.col("p_maintenance") > 0.5, F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL)),
    )
    return out.drop("features", "rawPrediction", "probability", "prediction", "predictedLabel")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
