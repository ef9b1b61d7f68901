"""Scoring requests: typed day parsing, grouping, data lookups and status.

A request names an aircraft and a day as a user typed them. Registrations are
compared as exact text (case and white space matter); the day is read only
when it is exactly six digits forming a valid ``ddmmyy`` date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.days import parse_ddmmyy
from fleetwatch.operators import sensors, utilization

INVALID_REQUEST = "invalid_request"
MISSING_UTILIZATION = "missing_utilization"
MISSING_SENSOR = "missing_sensor"
OK = "ok"


def parse_request_day(requests: DataFrame) -> DataFrame:
    """``request_id, day_text, day, valid`` for every request."""
    return requests.select(
        "request_id", "day_text", parse_ddmmyy("day_text").alias("day")
    ).withColumn("valid", F.col("day").isNotNull())


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Valid requests grouped by exact ``(aircraft, day)`` so each is scored once.

    ``first_request_id`` belongs to the earliest request (ties: smallest id).
    """
    valid = requests.select(
        "request_id", "aircraft", parse_ddmmyy("day_text").alias("day"), "requested_at"
    ).where(F.col("aircraft").isNotNull() & F.col("day").isNotNull())
    agg = valid.groupBy("aircraft", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min(F.struct("requested_at", "request_id")).alias("first"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    return agg.select(
        "aircraft",
        "day",
        F.col("requests").cast("long").alias("requests"),
        F.col("first.request_id").alias("first_request_id"),
        "first_at",
        "last_at",
    )


def key_availability(requests: DataFrame, util: DataFrame, files: DataFrame | None,
                     sensor_means: DataFrame | None = None) -> DataFrame:
    """Per requested aircraft-day: one KPI-complete utilization row (any) and the sensor mean.

    The distinct valid keys of ``requests`` are joined to each side, both reduced to one
    row per key before, so file texts are parsed where they are read and never move.
    ``has_utilization`` and ``has_sensor`` tell which side is present.
    ``sensor_means`` may pass aircraft-day means already computed from the
    files, in which case ``files`` is not read.
    """
    keys = requests.select(F.col("aircraft").alias("aircraft_id"), parse_ddmmyy("day_text").alias("day")).where(
        F.col("aircraft_id").isNotNull() & F.col("day").isNotNull()
    ).distinct()
    # any one KPI row per key: de-duplication keeps whole rows and runs as a
    # hash aggregation with map-side partial de-duplication
    kpis = utilization.keyed_kpis(util).select("aircraft_id", "day", "FH", "FC", "DM")
    one_util = kpis.dropDuplicates(["aircraft_id", "day"]).withColumn("_u", F.lit(True))
    if sensor_means is None:
        sensor_means = sensors.daily_sensor_mean(files)
    sensor = sensor_means.select("aircraft_id", "day", "SensorAVG")
    return keys.join(one_util, ["aircraft_id", "day"], "left").join(sensor, ["aircraft_id", "day"], "left").select(
        "aircraft_id",
        "day",
        "FH",
        "FC",
        "DM",
        "SensorAVG",
        F.col("_u").isNotNull().alias("has_utilization"),
        F.col("SensorAVG").isNotNull().alias("has_sensor"),
    )


def with_status(requests: DataFrame, availability: DataFrame) -> DataFrame:
    """Attach the features and the status of each request.

    ``status`` is the first that applies of ``invalid_request`` (null
    aircraft or day), ``missing_utilization``, ``missing_sensor`` and ``ok``.
    The join is one-to-one on the exact key, so every request stays one row;
    a key requested very often is split across tasks by adaptive skew-join
    handling rather than funnelled into one.
    """
    r = requests.select(
        "request_id",
        F.col("aircraft"),
        parse_ddmmyy("day_text").alias("day"),
        *[c for c in ("requested_at",) if c in requests.columns],
    )
    a = availability.withColumnRenamed("aircraft_id", "aircraft")
    joined = r.join(a, ["aircraft", "day"], "left")
    has_u = F.coalesce(F.col("has_utilization"), F.lit(False))
    has_s = F.coalesce(F.col("has_sensor"), F.lit(False))
    status = (
        F.when(F.col("aircraft").isNull() | F.col("day").isNull(), F.lit(INVALID_REQUEST))
        .when(~has_u, F.lit(MISSING_UTILIZATION))
        .when(~has_s, F.lit(MISSING_SENSOR))
        .otherwise(F.lit(OK))
    )
    return joined.withColumn("status", status)


def request_status(requests: DataFrame, util: DataFrame, files: DataFrame) -> DataFrame:
    """``request_id, aircraft, day, status`` for every request."""
    return with_status(requests, key_availability(requests, util, files)).select("request_id", "aircraft", "day", "status")


def lookup_utilization(requests: DataFrame, util: DataFrame) -> DataFrame:
    """Every utilization row (repeats and nulls included) of each valid request's key."""
    r = requests.select(
        "request_id", F.col("aircraft").alias("aircraftid"), parse_ddmmyy("day_text").alias("timeid")
    ).where(F.col("aircraftid").isNotNull() & F.col("timeid").isNotNull())
    return r.join(util, ["aircraftid", "timeid"], "inner").select(
        "request_id", *utilization.SOURCE_COLUMNS
    )


def lookup_sensor_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of a request and a file whose name stem starts with the request's
    ``day_text`` and ends with its ``aircraft`` (exact text).

    Everything is an equi-join. A file is keyed by the first and last six
    characters of its stem. A request is first matched to the distinct
    registrations and name days it can refer to -- one for a normal six
    character text, several when the typed text is shorter and so matches as
    a suffix or prefix -- and then joined to the files on those two keys; the
    exact start and end test runs last.
    """
    f = sensors.with_file_keys(files.select("path")).select(
        "path", "stem", F.left("stem", F.lit(6)).alias("d6"), F.right("stem", F.lit(6)).alias("r6")
    )
    span = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k")
    reg_keys = (
        f.select("r6").distinct().select("r6", span)
        .select("r6", "k", F.right("r6", F.col("k")).alias("suffix"))
    )
    day_keys = (
        f.select("d6").distinct().select("d6", span)
        .select("d6", F.col("k").alias("kd"), F.left("d6", F.col("k")).alias("prefix"))
    )
    r = requests.where(F.col("aircraft").isNotNull() & F.col("day_text").isNotNull()).select(
        "request_id",
        "aircraft",
        "day_text",
        F.least(F.length("aircraft"), F.lit(6)).alias("k"),
        F.least(F.length("day_text"), F.lit(6)).alias("kd"),
    )
    r = r.withColumn("suffix", F.right("aircraft", F.col("k"))).withColumn("prefix", F.left("day_text", F.col("kd")))
    candidates = r.join(reg_keys, ["k", "suffix"]).join(day_keys, ["kd", "prefix"])
    pairs = candidates.join(f, ["d6", "r6"])
    return pairs.where(
        F.col("stem").startswith(F.col("day_text")) & F.col("stem").endswith(F.col("aircraft"))
    ).select("request_id", "path")
