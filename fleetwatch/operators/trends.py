"""Fleet trends over days and months: rolling sensor means and interruption rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.days import month_start
from fleetwatch.operators import interruptions, sensors, utilization


def sensor_trend(files: DataFrame, window_days: int = 7) -> DataFrame:
    """Reading-weighted mean of each aircraft's kept readings over the days ``day - window + 1 .. day``.

    One row per aircraft-day with kept readings. The rolling window is a
    range condition on days; it is evaluated as an equi-join instead of a
    window function: each aircraft-day's partial sums are sent to the
    ``window_days`` days they belong to and summed there, so an aircraft with
    a very long history is still spread over many aggregation groups.
    ``days`` counts the aircraft-days with data inside the window.
    """
    daily = sensors.good_files(files).groupBy("aircraft_id", "day").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    spread = daily.select(
        "aircraft_id",
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k"),
        "day",
        "total",
        "n",
    ).select("aircraft_id", F.date_add("day", F.col("k")).alias("day"), "total", "n")
    rolled = spread.groupBy("aircraft_id", "day").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("days")
    )
    return daily.select("aircraft_id", "day", (F.col("total") / F.col("n")).alias("SensorAVG")).join(
        rolled, ["aircraft_id", "day"]
    ).select(
        "aircraft_id",
        "day",
        "SensorAVG",
        (F.col("total") / F.col("n")).alias("SensorAVG_7d"),
        F.col("n").cast("long").alias("readings_7d"),
        F.col("days").cast("int").alias("days_7d"),
    )


def interruption_rate(util: DataFrame, events: DataFrame) -> DataFrame:
    """Per month: flight hours flown, qualifying interruptions, and interruptions per 1000 flight hours.

    Flight hours come from the current utilization version of each
    aircraft-day (repeats and superseded loads do not count twice);
    interruptions are qualifying rows, each interruption id once. A month
    appears when it has flight hours or interruptions; the rate is null
    without flight hours.
    """
    current = utilization.current_utilization(util)
    hours = current.groupBy(month_start("timeid").alias("month")).agg(
        F.sum("flighthours").alias("flight_hours"), F.count_distinct("aircraftid").alias("aircraft")
    )
    q = events.where(interruptions.qualifies()).dropDuplicates(["interruption_id"])
    counts = q.groupBy(month_start(F.to_date("starttime")).alias("month")).agg(
        F.count(F.lit(1)).alias("interruptions")
    )
    joined = hours.join(counts, "month", "full_outer")
    n = F.coalesce(F.col("interruptions"), F.lit(0)).cast("long")
    return joined.select(
        "month",
        F.coalesce(F.col("flight_hours"), F.lit(0.0)).alias("flight_hours"),
        F.coalesce(F.col("aircraft"), F.lit(0)).cast("long").alias("aircraft"),
        n.alias("interruptions"),
        F.try_divide(n * 1000.0, F.col("flight_hours")).alias("per_1000_fh"),
    )
