"""Model features per aircraft-day, shared by training and scoring.

Features join utilization KPIs to the aircraft-day sensor mean on the exact
key ``(aircraft_id, day)``. Both inputs are hash-aggregated or keyed on that
same pair, so the join reuses the sensor aggregation's partitioning instead
of shuffling the sensor side again; at run time adaptive execution turns the
join into a broadcast only when a side measures below the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators import sensors, utilization

KEY = ["aircraft_id", "day"]
FEATURE_OUTPUT = ["aircraft_id", "day", "FH", "FC", "DM", "SensorAVG"]


def join_features(kpis: DataFrame, sensor_means: DataFrame) -> DataFrame:
    """Inner equi-join of keyed KPI rows with aircraft-day sensor means.

    Keys on one side only drop out; repeated KPI rows give repeated output.
    """
    return kpis.join(sensor_means.select(*KEY, "SensorAVG"), KEY, "inner").select(*FEATURE_OUTPUT)


def daily_features(util: DataFrame, files: DataFrame, rule: str = sensors.DEFAULT_RULE) -> DataFrame:
    """Unlabelled features: every KPI-complete utilization row with a sensor mean."""
    return join_features(utilization.keyed_kpis(util), sensors.daily_sensor_mean(files, rule))


def feature_coverage(util: DataFrame, files: DataFrame) -> DataFrame:
    """Every aircraft-day seen in either input, with what it lacks.

    ``status`` is ``missing_utilization`` when no KPI-complete utilization row
    matches, else ``missing_sensor`` when there are no kept readings, else
    ``ok``. Both sides are reduced to distinct keys before the full outer join.
    """
    util_keys = (
        util.groupBy(F.col("aircraftid").alias("aircraft_id"), F.col("timeid").alias("day"))
        .agg(F.max(
            F.col("flighthours").isNotNull() & F.col("flightcycles").isNotNull() & F.col("delayedminutes").isNotNull()
        ).alias("has_utilization"))
    )
    sensor_keys = sensors.daily_sensor_mean(files).select(*KEY, F.lit(True).alias("has_sensor"))
    joined = util_keys.join(sensor_keys, KEY, "full_outer")
    has_u = F.coalesce(F.col("has_utilization"), F.lit(False))
    has_s = F.coalesce(F.col("has_sensor"), F.lit(False))
    status = F.when(~has_u, F.lit("missing_utilization")).when(~has_s, F.lit("missing_sensor")).otherwise(F.lit("ok"))
    return joined.select(*KEY, has_u.alias("has_utilization"), has_s.alias("has_sensor"), status.alias("status"))


def narrow_features(df: DataFrame) -> DataFrame:
    """FH and SensorAVG rounded to 32-bit floats, FC and DM integers, as the model reads them."""
    return df.withColumns({
        "FH": F.col("FH").cast("float"),
        "FC": F.col("FC").cast("int"),
        "DM": F.col("DM").cast("int"),
        "SensorAVG": F.col("SensorAVG").cast("float"),
    })
