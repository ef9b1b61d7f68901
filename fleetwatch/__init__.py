"""fleetwatch: fleet predictive maintenance on Spark.

The library turns three raw sources -- daily aircraft utilization, the
maintenance system's interruption log and landed sensor files -- into a
labelled training matrix (one row per aircraft-day: utilization KPIs, the
mean sensor reading, and whether an unscheduled interruption of the monitored
subsystem follows within a week), trains and evaluates a decision tree on it,
and scores whole tables of prediction requests with the saved model.

Layout:

* ``fleetwatch.sources``   -- declared-schema readers and writers (Parquet
  tables, landing folders, JDBC, the CSV matrix export).
* ``fleetwatch.functions`` -- Column expressions: day parsing, sensor-file
  name keys, reading extraction.
* ``fleetwatch.operators`` -- DataFrame -> DataFrame building blocks.
* ``fleetwatch.plans``     -- table-level jobs ``(spark, tables_dir)``.
* ``fleetwatch.streaming`` -- Structured Streaming versions of the jobs.
* ``python -m fleetwatch`` -- run one job from the command line.

Every operator is a lazy DataFrame transformation; only model fitting and
sinks are eager.
"""

__all__ = ["settings", "schemas"]
