"""The interruption log: loading, de-duplication, qualifying events and marks.

An interruption *qualifies* when its subsystem is exactly the monitored code,
its kind exactly one of the unscheduled kinds (case and white space matter)
and its start time is known. It *marks* its aircraft on its event day and the
six days before: those aircraft-days get the ``Maintenance`` label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.settings import HORIZON_DAYS, MONITORED_SUBSYSTEM, UNSCHEDULED_KINDS

EVENT_COLUMNS = (
    "interruption_id",
    "aircraftregistration",
    "starttime",
    "subsystem",
    "kind",
    "duration_min",
    "departure",
    "remarks",
    "reported_at",
)


def qualifies(subsystem: str = MONITORED_SUBSYSTEM, kinds: tuple[str, ...] = UNSCHEDULED_KINDS) -> F.Column:
    """Exact-text filter for a qualifying interruption.

    Meant for ``where``: a null subsystem or kind makes the condition null,
    which drops the row, and the plain comparisons reach the Parquet scan as
    pushed filters (row groups without the monitored subsystem are skipped).
    """
    return (F.col("subsystem") == subsystem) & F.col("kind").isin(*kinds) & F.col("starttime").isNotNull()


def load_interruptions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each event id once, split into usable rows and rows without a start time.

    Resent copies repeat an id with identical content, so one row per id is
    kept. ``event_day`` is the wall-clock date of ``starttime``. Events
    reported twice under different ids stay two rows here.
    """
    once = events.select(*EVENT_COLUMNS).dropDuplicates(["interruption_id"])
    usable = once.where(F.col("starttime").isNotNull()).select(
        "interruption_id",
        "aircraftregistration",
        "starttime",
        F.to_date("starttime").alias("event_day"),
        "subsystem",
        "kind",
        "duration_min",
        "departure",
        "remarks",
        "reported_at",
    )
    rejected = once.where(F.col("starttime").isNull()).withColumn("reason", F.lit("null_starttime"))
    return usable, rejected


def dedupe_interruptions(events: DataFrame) -> DataFrame:
    """One row per event, collapsing resent copies and double reports.

    Rows are the same event when registration, start time, subsystem and kind
    are all equal (nulls equal, text exact). The survivor takes the smallest
    id and its other columns, the earliest ``reported_at``, and ``copies``
    counts the group's rows. A min over a struct led by the id picks the
    survivor with a partial aggregation, so no group is ever collected whole.
    """
    keys = ["aircraftregistration", "starttime", "subsystem", "kind"]
    survivor = F.struct("interruption_id", "duration_min", "departure", "remarks")
    agg = events.groupBy(*keys).agg(
        F.min(survivor).alias("s"),
        F.min("reported_at").alias("reported_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        F.col("s.interruption_id").alias("interruption_id"),
        *keys,
        F.col("s.duration_min").alias("duration_min"),
        F.col("s.departure").alias("departure"),
        F.col("s.remarks").alias("remarks"),
        "reported_at",
        F.col("copies").cast("int").alias("copies"),
    )


def qualifying_interruptions(events: DataFrame, subsystem: str = MONITORED_SUBSYSTEM,
                             kinds: tuple[str, ...] = UNSCHEDULED_KINDS) -> DataFrame:
    """Qualifying rows reduced to ``aircraft_id, event_day``; repeats stay."""
    return events.where(qualifies(subsystem, kinds)).select(
        F.col("aircraftregistration").alias("aircraft_id"),
        F.to_date("starttime").alias("event_day"),
    )


def qualifying_near_misses(events: DataFrame) -> DataFrame:
    """Rows that miss qualifying only through case or white space.

    ``field`` names what differs: ``subsystem``, ``kind`` or ``both``.
    """
    from fleetwatch.functions.text import strip_ws

    sub_exact = F.coalesce(F.col("subsystem") == MONITORED_SUBSYSTEM, F.lit(False))
    kind_exact = F.coalesce(F.col("kind").isin(*UNSCHEDULED_KINDS), F.lit(False))
    sub_loose = F.coalesce(F.lower(strip_ws(F.col("subsystem"))) == MONITORED_SUBSYSTEM.lower(), F.lit(False))
    kind_loose = F.coalesce(
        F.lower(strip_ws(F.col("kind"))).isin(*(k.lower() for k in UNSCHEDULED_KINDS)), F.lit(False)
    )
    field = (
        F.when(~sub_exact & ~kind_exact, F.lit("both"))
        .when(~sub_exact, F.lit("subsystem"))
        .otherwise(F.lit("kind"))
    )
    return events.where(
        F.col("starttime").isNotNull() & sub_loose & kind_loose & ~(sub_exact & kind_exact)
    ).select("interruption_id", "aircraftregistration", "starttime", "subsystem", "kind", field.alias("field"))


def horizon_marks(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each qualifying row expanded to the aircraft-days it marks.

    ``offset`` is event day minus day, 0 to ``horizon_days - 1``. Turning the
    range condition ``0 <= event_day - day < horizon`` into equality on
    ``(aircraft_id, day)`` lets every label lookup be a hash equi-join.
    """
    return (
        qualifying_interruptions(events)
        .select("aircraft_id", "event_day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("offset"))
        .select("aircraft_id", F.date_sub("event_day", F.col("offset")).alias("day"), F.col("offset").cast("int"))
    )


def mark_counts(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Number of marks per ``(aircraft_id, day)``, repeats counted.

    Counting before any join means the label join moves one row per marked
    aircraft-day, however many interruptions pile up on it.
    """
    return (
        horizon_marks(events, horizon_days)
        .groupBy("aircraft_id", "day")
        .agg(F.count(F.lit(1)).alias("n_marks"))
    )


def interruption_marks_per_aircraft(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per registration: qualifying rows, their distinct ids and the distinct days they mark."""
    q = events.where(qualifies()).select(
        F.col("aircraftregistration").alias("aircraft_id"), "interruption_id", F.to_date("starttime").alias("event_day")
    )
    per_aircraft = q.groupBy("aircraft_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("interruption_id").alias("distinct_ids")
    )
    marked = (
        q.select("aircraft_id", "event_day").distinct()
        .select("aircraft_id", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("o"), "event_day")
        .select("aircraft_id", F.date_sub("event_day", F.col("o")).alias("day"))
        .distinct()
        .groupBy("aircraft_id")
        .agg(F.count(F.lit(1)).alias("marked_days"))
    )
    return per_aircraft.join(marked, "aircraft_id").select(
        "aircraft_id",
        F.col("events").cast("long").alias("events"),
        F.col("distinct_ids").cast("long").alias("distinct_ids"),
        F.col("marked_days").cast("long").alias("marked_days"),
    )


def chronic_defects(events: DataFrame, within_days: int = HORIZON_DAYS) -> DataFrame:
    """Series of at least two unscheduled interruptions of one aircraft's subsystem, each less than ``within_days`` days after the last.

    Rows with equal registration, subsystem and start are one event. ``grounded`` tells
    whether any report of the series kept the aircraft on the ground.
    """
    key = [F.col("aircraftregistration").alias("aircraft_id"), "subsystem"]
    counted = events.where(F.col("kind").isin(*UNSCHEDULED_KINDS) & F.col("starttime").isNotNull() & F.col("subsystem").isNotNull())
    once = counted.groupBy(*key, "starttime").agg(F.max(F.col("kind") == "AircraftOnGround").alias("grounded"))
    in_order = Window.partitionBy("aircraft_id", "subsystem").orderBy("starttime")  # distinct starts of one subsystem
    gap = F.datediff("starttime", F.lag("starttime").over(in_order))
    series = once.withColumn("begins", F.when(gap < within_days, 0).otherwise(1)).withColumn("series", F.sum("begins").over(in_order))
    return (
        series.groupBy("aircraft_id", "subsystem", "series")
        .agg(F.min("starttime").alias("first_start"), F.max("starttime").alias("last_start"), F.count(F.lit(1)).alias("events"), F.max("grounded").alias("grounded"))
        .where("events > 1").drop("series")
    )
