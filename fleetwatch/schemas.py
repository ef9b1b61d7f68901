"""Declared schemas of the raw sources and of the exported matrix.

Sources are always read with these schemas, never with inference, so a
changed upstream type fails loudly instead of silently changing results.
"""

from pyspark.sql import types as T

UTILIZATION = T.StructType([
    T.StructField("aircraftid", T.StringType()),
    T.StructField("timeid", T.DateType()),
    T.StructField("flighthours", T.DoubleType()),
    T.StructField("flightcycles", T.IntegerType()),
    T.StructField("delayedminutes", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

INTERRUPTIONS = T.StructType([
    T.StructField("interruption_id", T.LongType()),
    T.StructField("aircraftregistration", T.StringType()),
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("subsystem", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("duration_min", T.IntegerType()),
    T.StructField("departure", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

SENSOR_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("aircraft", T.StringType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# The exported training matrix is text; every column is read as a string
# and typed afterwards so that a malformed field becomes null, not an error.
MATRIX_CSV_TEXT = T.StructType([
    T.StructField("FH", T.StringType()),
    T.StructField("FC", T.StringType()),
    T.StructField("DM", T.StringType()),
    T.StructField("SensorAVG", T.StringType()),
    T.StructField("Label", T.StringType()),
])

SOURCES = {
    "aircraft_utilization": UTILIZATION,
    "operation_interruption": INTERRUPTIONS,
    "sensor_files": SENSOR_FILES,
    "scoring_requests": REQUESTS,
}
