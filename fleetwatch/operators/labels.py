"""Maintenance labels: which aircraft-days an unscheduled interruption follows.

An aircraft-day is positive when a qualifying interruption of that aircraft
starts on that day or within the six days after. The range condition is
rewritten as an equi-join on ``(aircraft_id, day)`` against the interruption
marks (each event expanded to the seven days it covers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators import interruptions
from fleetwatch.settings import HORIZON_DAYS, NEGATIVE_LABEL, POSITIVE_LABEL

KEY = ["aircraft_id", "day"]


def label_of(n_marks: F.Column) -> F.Column:
    return F.when(n_marks > 0, F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL))


def attach_labels(rows: DataFrame, events: DataFrame, one_row_per_key: bool = False,
                  horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Label every row of ``rows`` (keyed by ``aircraft_id, day``).

    With ``one_row_per_key=False`` a row covered by n marks is repeated n
    times, each labelled ``Maintenance`` (the label join multiplies rows, one
    copy per covering interruption); an uncovered row appears once as
    ``NoMaintenance``. With ``one_row_per_key=True`` every row appears once.
    """
    marks = interruptions.mark_counts(events, horizon_days) if one_row_per_key else interruptions.horizon_marks(events, horizon_days)
    joined = rows.join(marks.select(*KEY, F.lit(1).alias("marked")), KEY, "left")
    return joined.withColumn("Label", label_of(F.coalesce(F.col("marked"), F.lit(0)))).drop("marked")


def day_labels(util: DataFrame, events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Label of each distinct utilization aircraft-day with the number of marks behind it."""
    keys = util.select(F.col("aircraftid").alias("aircraft_id"), F.col("timeid").alias("day")).distinct()
    marks = interruptions.mark_counts(events, horizon_days)
    return (
        keys.join(marks, KEY, "left")
        .select(*KEY, F.coalesce(F.col("n_marks"), F.lit(0)).cast("long").alias("n_marks"))
        .withColumn("Label", label_of(F.col("n_marks")))
    )


def relabel_on_late_interruptions(util: DataFrame, events: DataFrame, cutoff,
                                  horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Aircraft-days whose label turns positive once interruptions reported after ``cutoff`` count.

    ``label_at_cutoff`` uses qualifying rows reported at or before the
    cutoff, ``label_final`` all of them; ``late_events`` counts the covering
    rows reported after it.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    q = events.where(interruptions.qualifies()).select(
        F.col("aircraftregistration").alias("aircraft_id"),
        F.to_date("starttime").alias("event_day"),
        (F.col("reported_at") > c).alias("late"),
    )
    marks = (
        q.select("aircraft_id", "late", "event_day",
                 F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("o"))
        .select("aircraft_id", F.date_sub("event_day", F.col("o")).alias("day"), "late")
        .groupBy(*KEY)
        .agg(
            F.count_if(~F.col("late")).alias("early"),
            F.count_if(F.col("late")).alias("late_events"),
        )
        .where((F.col("early") == 0) & (F.col("late_events") > 0))
    )
    keys = util.select(F.col("aircraftid").alias("aircraft_id"), F.col("timeid").alias("day")).distinct()
    return keys.join(marks, KEY, "inner").select(
        *KEY,
        F.lit(NEGATIVE_LABEL).alias("label_at_cutoff"),
        F.lit(POSITIVE_LABEL).alias("label_final"),
        F.col("late_events").cast("long").alias("late_events"),
    )
