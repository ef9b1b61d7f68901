"""What the model's answers are worth: signals before interruptions, warnings, and the aircraft to inspect.

Windows over one aircraft hold one row for each calendar day, however many rows it has loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.days import parse_ddmmyy
from fleetwatch.operators import sensors, utilization
from fleetwatch.operators.interruptions import qualifying_interruptions
from fleetwatch.operators.requests import MISSING_SENSOR, MISSING_UTILIZATION
from fleetwatch.settings import FEATURE_COLUMNS, HORIZON_DAYS

KEY = ["aircraft_id", "day"]


def signal_before_interruption(features: DataFrame, events: DataFrame) -> DataFrame:
    """Means of the feature rows by the days from their day to the aircraft's next qualifying interruption.

    The next interruption may lie on the same day or any time later; ``days_to_next`` is null
    for rows that none follows.
    """
    sums = [F.sum(c).alias(c) for c in FEATURE_COLUMNS]
    days = features.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), *sums).withColumn("event_day", F.lit(None).cast("date"))
    starts = qualifying_interruptions(events).distinct().withColumn("day", F.col("event_day"))
    later = Window.partitionBy("aircraft_id").orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = days.unionByName(starts, allowMissingColumns=True).withColumn("next", F.min("event_day").over(later)).where("n is not null")
    n = F.sum("n")
    names = zip(("mean_flighthours", "mean_flightcycles", "mean_delayedminutes", "mean_sensor"), FEATURE_COLUMNS)
    return ahead.groupBy(F.datediff("next", "day").alias("days_to_next")).agg(
        n.alias("n_rows"), F.count_distinct("aircraft_id").alias("aircraft"), *[(F.sum(c) / n).alias(name) for name, c in names]
    )


def scored_days(scored: DataFrame) -> DataFrame:
    """Scored rows (aircraft_id, day, p_maintenance) as one row for each aircraft-day: its greatest probability, ``flagged`` above one half."""
    return scored.groupBy(*KEY).agg(F.max("p_maintenance").alias("p_maintenance")).withColumn("flagged", F.col("p_maintenance") > 0.5)


def inspection_worklist(days: DataFrame) -> DataFrame:
    """Aircraft ranked by the probability of maintenance on their latest scored day.

    ``days`` are the rows of :func:`scored_days`. ``flagged_days`` is the length of the run of flagged
    days that ends on that day; days without data do not break it. Equal probabilities share a position.
    """
    since = Window.partitionBy("aircraft_id").orderBy(F.col("day").desc())
    latest = (
        days.withColumn("clear", F.count_if(~F.col("flagged")).over(since))
        .groupBy("aircraft_id")
        .agg(F.max(F.struct("day", "p_maintenance")).alias("last"), F.count_if(F.col("clear") == 0).alias("flagged_days"))
        .select("aircraft_id", "last.*", "flagged_days")
    )
    # a tree gives each of its leaves one probability, so there are few values to rank
    above = Window.orderBy(F.col("p_maintenance").desc()).rowsBetween(Window.unboundedPreceding, -1)
    values = latest.groupBy("p_maintenance").count().select("p_maintenance", (F.coalesce(F.sum("count").over(above), F.lit(0)) + 1).alias("position"))
    return latest.join(values, "p_maintenance").select("position", "aircraft_id", "day", "p_maintenance", "flagged_days")


def warning_lead_time(events: DataFrame, days: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """For each aircraft and day of qualifying interruptions, how early the model warned.

    Of the days in the horizon, ``scored_days`` have data in ``days`` (see :func:`scored_days`) and
    ``flagged_days`` a warning; ``lead_days`` is the distance to the earliest warning, null without one.
    """
    window = qualifying_interruptions(events).distinct().select(
        "aircraft_id", "event_day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("ahead")
    )
    seen = window.withColumn("day", F.date_sub("event_day", F.col("ahead"))).join(days.select(*KEY, "flagged"), KEY, "left")
    return seen.groupBy("aircraft_id", "event_day").agg(
        F.count("flagged").cast("int").alias("scored_days"), F.count_if("flagged").cast("int").alias("flagged_days"),
        F.max(F.when(F.col("flagged"), F.col("ahead"))).alias("lead_days"),
    )


def late_requests(requests: DataFrame, util: DataFrame, files: DataFrame) -> DataFrame:
    """Requests that lacked data when they were made and have it now, with their features.

    An aircraft-day can be answered from ``answerable_at``, when both its first complete
    utilization row had loaded and its first readable sensor file had landed. ``status_then``
    is the first input that was still missing. Any one utilization row gives the features.
    """
    kpis = utilization.keyed_kpis(util).groupBy(*KEY).agg(F.min("loaded_at").alias("loaded_at"), F.min(F.struct("FH", "FC", "DM")).alias("kpis"))
    means = sensors.good_files(files).groupBy(*KEY).agg(F.min("arrived_at").alias("arrived_at"), (F.sum("total") / F.sum("n")).alias("SensorAVG"))
    ready = kpis.join(means, KEY).select(*KEY, "loaded_at", F.greatest("loaded_at", "arrived_at").alias("answerable_at"), "kpis.*", "SensorAVG")
    asked = requests.select("request_id", F.col("aircraft").alias("aircraft_id"), parse_ddmmyy("day_text").alias("day"), "requested_at")
    missing = F.when(F.col("loaded_at") > F.col("requested_at"), F.lit(MISSING_UTILIZATION)).otherwise(F.lit(MISSING_SENSOR))
    return asked.join(ready, KEY).where("requested_at < answerable_at").select(
        "request_id", *KEY, missing.alias("status_then"), "answerable_at", *FEATURE_COLUMNS
    )
