"""The training matrix as comma-separated text: FH,FC,DM,SensorAVG,Label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch import schemas

MATRIX_CSV_COLUMNS = ("FH", "FC", "DM", "SensorAVG", "Label")


def write_matrix_csv(matrix: DataFrame, path: str, *folders: str) -> None:
    """Write the matrix without keys as CSV with a header, replacing ``path``.

    Doubles are written by Spark in their shortest round-trip form, so reading
    the text back gives the same values. The write is distributed: every task
    writes its own part file. Columns named in ``folders`` are not in the text: each of
    their values gets a folder.
    """
    (
        matrix.select(*MATRIX_CSV_COLUMNS, *folders)
        .write.mode("overwrite")
        .partitionBy(*folders)
        .option("header", "true")
        .csv(path)
    )


def read_matrix_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The exported matrix as text columns, one row per data line."""
    return spark.read.schema(schemas.MATRIX_CSV_TEXT).option("header", "true").csv(path)


def read_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported matrix typed as the model consumes it.

    FH and SensorAVG become 32-bit floats, FC and DM integers, Label stays
    text; a field that does not read as its type becomes null.
    """
    return type_matrix_text(read_matrix_csv_text(spark, path))


def type_matrix_text(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("FH").try_cast("float").alias("FH"),
        F.col("FC").try_cast("int").alias("FC"),
        F.col("DM").try_cast("int").alias("DM"),
        F.col("SensorAVG").try_cast("float").alias("SensorAVG"),
        F.col("Label"),
    )


def read_matrix_csv_as_double(spark: SparkSession, path: str, *folders: str) -> DataFrame:
    """Read an exported matrix keeping FH and SensorAVG at double precision, with the columns it has as folders."""
    text = read_matrix_csv_text(spark, path)
    return text.select(
        F.col("FH").try_cast("double").alias("FH"),
        F.col("FC").try_cast("int").alias("FC"),
        F.col("DM").try_cast("int").alias("DM"),
        F.col("SensorAVG").try_cast("double").alias("SensorAVG"),
        F.col("Label"),
        *folders,
    )
