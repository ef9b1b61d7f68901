"""The labelled training matrix and the audits built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.days import month_start
from fleetwatch.operators import features, interruptions, labels, sensors, utilization
from fleetwatch.settings import HORIZON_DAYS

MATRIX_COLUMNS = ["aircraft_id", "day", "FH", "FC", "DM", "SensorAVG", "Label"]
KEY = ["aircraft_id", "day"]


def training_matrix(util: DataFrame, files: DataFrame, events: DataFrame,
                    drop_last_reading: bool = True, one_row_per_key: bool = False,
                    horizon_days: int = HORIZON_DAYS, sensor_means: DataFrame | None = None,
                    on_invalid: str = "drop") -> DataFrame:
    """Per aircraft-day KPIs, mean sensor reading and maintenance label.

    Features are every KPI-complete utilization row joined on the exact key
    to the aircraft-day sensor mean. ``drop_last_reading`` selects the
    default reading rule (each file's header, last reading and final empty
    piece dropped); ``False`` keeps every non-blank line. By default a row
    covered by several interruptions is repeated once per interruption;
    ``one_row_per_key=True`` labels it once instead. ``sensor_means`` may
    pass aircraft-day means computed already (from the same files and rule).
    Utilization rows with a missing KPI and unreadable sensor files are set
    aside (``on_invalid="drop"``) or fail the job (``on_invalid="error"``).
    """
    rule = sensors.DEFAULT_RULE if drop_last_reading else sensors.ALL_LINES_RULE
    if sensor_means is None:
        sensor_means = sensors.daily_sensor_mean(files, rule, on_invalid)
    feats = features.join_features(utilization.keyed_kpis(util, on_invalid), sensor_means)
    return labels.attach_labels(feats, events, one_row_per_key, horizon_days).select(*MATRIX_COLUMNS)


def training_matrix_current(util: DataFrame, files: DataFrame, events: DataFrame,
                            horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per aircraft-day, from the current utilization version of each key.

    Keys whose current version lacks a KPI are left out.
    """
    current = utilization.current_utilization(util).drop("versions")
    feats = features.join_features(utilization.keyed_kpis(current), sensors.daily_sensor_mean(files))
    return labels.attach_labels(feats, events, True, horizon_days).select(*MATRIX_COLUMNS)


def duplicated_matrix_rows(util: DataFrame, files: DataFrame, events: DataFrame) -> DataFrame:
    """Aircraft-days the default matrix holds more than once, and why.

    A key with ``util_rows`` KPI-complete rows and ``marks`` covering
    interruptions appears ``util_rows * max(marks, 1)`` times, so the counts
    come from the two inputs directly instead of from the multiplied rows.
    """
    feats = features.daily_features(util, files)
    per_key = feats.groupBy(*KEY).agg(F.count(F.lit(1)).alias("util_rows"))
    marks = interruptions.mark_counts(events)
    joined = per_key.join(marks, KEY, "left").withColumn("marks", F.coalesce(F.col("n_marks"), F.lit(0)))
    copies = F.col("util_rows") * F.greatest(F.col("marks"), F.lit(1))
    return joined.where(copies > 1).select(
        *KEY,
        copies.cast("long").alias("copies"),
        F.col("marks").cast("long").alias("marks"),
        F.col("util_rows").cast("long").alias("util_rows"),
    )


def label_balance(matrix: DataFrame) -> DataFrame:
    """Matrix rows per month and label, distinct aircraft, and the label's share of the month."""
    per = matrix.groupBy(month_start("day").alias("month"), "Label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("aircraft_id").alias("aircraft")
    )
    # The window runs over the aggregated rows: at most one per month and label.
    month_total = F.sum("rows").over(Window.partitionBy("month"))
    return per.select(
        "month",
        "Label",
        F.col("rows").cast("long").alias("rows"),
        F.col("aircraft").cast("long").alias("aircraft"),
        (F.col("rows") / month_total).alias("share"),
    )


def typed_feature_matrix(matrix: DataFrame) -> DataFrame:
    """The matrix without keys, FH and SensorAVG as 32-bit floats."""
    return features.narrow_features(matrix).select("FH", "FC", "DM", "SensorAVG", "Label")
