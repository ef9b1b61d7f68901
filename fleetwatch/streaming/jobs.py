"""Structured Streaming versions of the jobs.

Each job reads its sources as streams and keeps a persistent table current.
Exactly-once delivery comes from two things together: the query checkpoint,
which assigns every source file to exactly one micro-batch and replays an
unfinished batch under the same id after a restart, and sinks that are
idempotent per batch id (``foreachBatch`` writes replace the folder
``batch_id=<id>``; the Parquet file sink keeps its own commit log).

Nothing is dropped for lateness: there is no watermark on the sensor or
interruption streams, because a file or interruption that lands weeks late
must still change its day. The state that this keeps is either the output
table itself (append-only logs of per-batch partial sums) or, for the
interruption de-duplication, one id per qualifying event.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from fleetwatch import schemas
from fleetwatch.functions.days import month_start, parse_ddmmyy
from fleetwatch.operators import features, interruptions, labels, model, sensors, utilization
from fleetwatch.operators import requests as req
from fleetwatch.plans.utilization import merge_utilization

AVAILABLE_NOW = {"availableNow": True}


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the source table ``name``: every Parquet file landing in it becomes input once.

    ``<tables_dir>/<name>.parquet`` may be a folder of part files or a single file.
    """
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")  # a pattern may match either


def _start(stream_writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame | None:
    """Union of the ``batch_id=<id>`` folders written by a ``foreachBatch`` sink, or None."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(folder)
    except AnalysisException:
        return None


#: So many paths, about 10 MB, may go to every task.
MOST_PATHS = 100_000
_INDEX = "path string, month string, batch_id long"


def _paths(files: DataFrame) -> DataFrame:
    """Each file's path and the month that its name carries; names without a day share one."""
    return sensors.with_file_keys(files.select("path")).select("path", F.coalesce(F.date_format("day", "yyyy-MM"), F.lit("none")).alias("month"))


def parse_unseen(batch: DataFrame, batch_id: int, out_dir: str, parse: Callable[[DataFrame], DataFrame],
                 most_paths: int = MOST_PATHS) -> DataFrame:
    """``parse(batch)`` without the files that another batch has taken in, so that a rewritten source table repeats none.

    Only paths are compared, and only with the index of the months that the batch holds.
    Usually no file comes again, and the batch is parsed as it is. A few are left out
    by sending their paths to every task; many are left out once parsed. No file's text is shuffled.
    """
    spark = batch.sparkSession
    seen = read_batches(spark, f"{out_dir}/taken_in", _INDEX)
    if seen is None:
        return parse(batch)
    paths = _paths(batch)
    months = [r.month for r in paths.select("month").distinct().collect()]  # one row for each calendar month
    known = seen.where(F.col("month").isin(months) & (F.col("batch_id") != batch_id))
    repeated = f"{out_dir}/repeated/batch_id={batch_id}"
    paths.join(known, "path", "left_semi").select("path").write.mode("overwrite").parquet(repeated)
    again = spark.read.parquet(repeated)
    n = again.count()
    if not n:
        return parse(batch)
    if n <= most_paths:
        return parse(batch.join(F.broadcast(again), "path", "left_anti"))
    # an anti join would be moved below the parsing, and with it the texts
    return parse(batch).join(again.withColumn("again", F.lit(True)), "path", "left").where("again is null").drop("again")


def record_files(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Note the new files of a batch once all its outputs are written."""
    again = read_batches(batch.sparkSession, f"{out_dir}/repeated/batch_id={batch_id}", "path string")
    new = _paths(batch) if again is None else _paths(batch).join(again, "path", "left_anti")
    new.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/taken_in/batch_id={batch_id}")


def next_batch_id(spark: SparkSession, out_dir: str) -> int:
    """The id after the last batch that was written completely."""
    seen = read_batches(spark, f"{out_dir}/taken_in", _INDEX)
    last = seen.agg(F.max("batch_id")).first()[0] if seen is not None else None
    return 0 if last is None else last + 1


# --- sensor readings -------------------------------------------------------------

READINGS_SCHEMA = (
    "path string, line_no int, aircraft_id string, day date, ts timestamp_ntz, value double, batch_id long"
)


def write_readings_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of sensor files into readings and quarantine rows.

    A file with an impossible day or an unreadable kept value gives no
    readings and one quarantine row; files without kept readings are
    quarantined too. Both outputs replace the folder of this batch id, so a
    replayed batch overwrites instead of appending twice.
    """
    parse = lambda files: sensors.parse_files(files, sensors.DEFAULT_RULE, with_ts=True)
    parsed = parse_unseen(batch, batch_id, out_dir, parse).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.where(F.col("reason").isNull()).select("path", "aircraft_id", "day", F.explode("readings").alias("r"))
        good.select("path", "r.line_no", "aircraft_id", "day", "r.ts", "r.value").write.mode("overwrite").parquet(
            f"{out_dir}/readings/batch_id={batch_id}"
        )
        sensors.quarantine_of_parsed(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        record_files(batch, batch_id, out_dir)
    finally:
        parsed.unpersist()


def start_sensor_readings(files: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    writer = files.writeStream.foreachBatch(lambda df, i: write_readings_batch(df, i, out_dir))
    return _start(writer, checkpoint, trigger)


def readings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir}/readings", READINGS_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], READINGS_SCHEMA).drop("batch_id")
    return rows.drop("batch_id")


# --- aircraft-day sensor means ------------------------------------------------------

PARTIALS_SCHEMA = "aircraft_id string, day date, total double, n_readings long, n_files long, batch_id long"


def write_sensor_partials(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append the batch's per aircraft-day sums (total, readings, files) to the partials log."""
    good = parse_unseen(batch, batch_id, out_dir, lambda files: sensors.good_files(files).select("path", "aircraft_id", "day", "total", "n"))
    partial = good.groupBy("aircraft_id", "day").agg(
        F.sum("total").alias("total"),
        F.sum("n").cast("long").alias("n_readings"),
        F.count(F.lit(1)).alias("n_files"),
    )
    partial.write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}")
    record_files(batch, batch_id, out_dir)


def merged_sensor_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """Aircraft-day means from the partial sums of all batches."""
    partials = read_batches(spark, f"{out_dir}/partials", PARTIALS_SCHEMA)
    if partials is None:
        partials = spark.createDataFrame([], PARTIALS_SCHEMA)
    merged = partials.groupBy("aircraft_id", "day").agg(
        F.sum("total").alias("total"), F.sum("n_readings").alias("n"), F.sum("n_files").alias("files")
    )
    return merged.select(
        "aircraft_id",
        "day",
        (F.col("total") / F.col("n")).alias("SensorAVG"),
        F.col("n").cast("long").alias("n_readings"),
        F.col("files").cast("int").alias("n_files"),
    )


def months_of(days: DataFrame) -> DataFrame:
    return days.select(month_start("day").alias("month")).distinct()


def in_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    return rows.join(months, month_start(rows["day"]) == months["month"], "left_semi")


def replace_months(rows: DataFrame, path: str) -> None:
    """Write ``rows``, complete for each month that they hold, in place of those months of the table."""
    by_month = rows.withColumn("month", month_start("day"))
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def write_daily_means(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add the batch's partial sums, then rebuild the months of the daily table that they change."""
    write_sensor_partials(batch, batch_id, out_dir)
    months = months_of(spark_read(batch, f"{out_dir}/partials/batch_id={batch_id}"))
    replace_months(in_months(merged_sensor_means(batch.sparkSession, out_dir), months), f"{out_dir}/daily")


def start_daily_sensor_mean(files: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    writer = files.writeStream.foreachBatch(lambda df, i: write_daily_means(df, i, out_dir))
    return _start(writer, checkpoint, trigger)


def daily_sensor_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily table that :func:`start_daily_sensor_mean` keeps: one row per aircraft-day."""
    schema = "aircraft_id string, day date, SensorAVG double, n_readings long, n_files int"
    rows = read_batches(spark, f"{out_dir}/daily", schema)
    return spark.createDataFrame([], schema) if rows is None else rows.select("aircraft_id", "day", "SensorAVG", "n_readings", "n_files")


# --- utilization ---------------------------------------------------------------------


def start_utilization_upsert(util: DataFrame, store_dir: str, checkpoint: str,
                             trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Merge each micro-batch of utilization loads into the current table by key.

    The merge only appends rows the store has not seen, so a replayed batch
    merges nothing twice, and the current version per key does not depend
    on arrival order or batching.
    """
    writer = util.writeStream.foreachBatch(lambda df, i: merge_utilization(df.sparkSession, df, store_dir))
    return _start(writer, checkpoint, trigger)


# --- interruptions -------------------------------------------------------------------


def start_qualifying_interruptions(events: DataFrame, out_dir: str, checkpoint: str,
                                   trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Qualifying interruptions, each id once however late its copies arrive.

    ``dropDuplicates`` on the id keeps one state entry per qualifying id in
    the checkpoint; the Parquet file sink commits each batch exactly once.
    """
    rows = (
        events.where(interruptions.qualifies())
        .dropDuplicates(["interruption_id"])
        .select(
            "interruption_id",
            F.col("aircraftregistration").alias("aircraft_id"),
            F.to_date("starttime").alias("event_day"),
            "reported_at",
        )
    )
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _start(writer, checkpoint, trigger)



# --- training matrix -----------------------------------------------------------------

KPIS_SCHEMA = "aircraft_id string, day date, FH double, FC int, DM int, loaded_at timestamp_ntz, batch_id long"
MARKS_SCHEMA = "aircraft_id string, day date, offset int, batch_id long"
CHANGES_SCHEMA = "aircraft_id string, day date, source string, batch_id long"
KEY = ["aircraft_id", "day"]


def _log_changes(keys: DataFrame, store_dir: str, source: str, batch_id: int) -> None:
    """Record the aircraft-days a micro-batch touched, for the next matrix refresh."""
    keys.select(*KEY).distinct().write.mode("overwrite").parquet(
        f"{store_dir}/changes/source={source}/batch_id={batch_id}"
    )


def write_kpi_batch(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Append the batch's KPI-complete utilization rows (repeats included) and log their keys."""
    rows = utilization.keyed_kpis(batch)
    rows.write.mode("overwrite").parquet(f"{store_dir}/kpis/batch_id={batch_id}")
    _log_changes(spark_read(batch, f"{store_dir}/kpis/batch_id={batch_id}"), store_dir, "kpis", batch_id)


def write_sensor_batch(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Append the batch's aircraft-day sensor sums and log their keys."""
    write_sensor_partials(batch, batch_id, f"{store_dir}/sensor")
    _log_changes(spark_read(batch, f"{store_dir}/sensor/partials/batch_id={batch_id}"), store_dir, "sensor", batch_id)


def write_mark_batch(batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Append the aircraft-days the batch's qualifying interruptions mark and log them."""
    interruptions.horizon_marks(batch).write.mode("overwrite").parquet(f"{store_dir}/marks/batch_id={batch_id}")
    _log_changes(spark_read(batch, f"{store_dir}/marks/batch_id={batch_id}"), store_dir, "marks", batch_id)


def spark_read(batch: DataFrame, path: str) -> DataFrame:
    return batch.sparkSession.read.parquet(path)


def start_matrix_sources(util: DataFrame, files: DataFrame, events: DataFrame, store_dir: str,
                         trigger: dict = AVAILABLE_NOW) -> list[StreamingQuery]:
    """Stream the three sources into the matrix stores, each with its own checkpoint."""
    return [
        _start(util.writeStream.foreachBatch(lambda df, i: write_kpi_batch(df, i, store_dir)),
               f"{store_dir}/checkpoints/kpis", trigger),
        _start(files.writeStream.foreachBatch(lambda df, i: write_sensor_batch(df, i, store_dir)),
               f"{store_dir}/checkpoints/sensor", trigger),
        _start(events.writeStream.foreachBatch(lambda df, i: write_mark_batch(df, i, store_dir)),
               f"{store_dir}/checkpoints/marks", trigger),
    ]


def _matrix_rows(spark: SparkSession, store_dir: str, months: DataFrame) -> DataFrame:
    """All matrix rows (one per KPI row with a sensor mean) of the given months, from the stores."""
    kpis = read_batches(spark, f"{store_dir}/kpis", KPIS_SCHEMA)
    marks = read_batches(spark, f"{store_dir}/marks", MARKS_SCHEMA)
    if kpis is None:
        kpis = spark.createDataFrame([], KPIS_SCHEMA)
    if marks is None:
        marks = spark.createDataFrame([], MARKS_SCHEMA)
    means = in_months(merged_sensor_means(spark, f"{store_dir}/sensor"), months)
    counted = in_months(marks, months).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_marks"))
    feats = features.join_features(in_months(kpis, months), means)
    return feats.join(counted, KEY, "left").select(
        *KEY, "FH", "FC", "DM", "SensorAVG", labels.label_of(F.coalesce(F.col("n_marks"), F.lit(0))).alias("Label"),
    )


MATRIX_SCHEMA = "aircraft_id string, day date, FH double, FC int, DM int, SensorAVG double, Label string"


def rebuild_matrix_months(spark: SparkSession, store_dir: str, keys: DataFrame) -> None:
    """Rebuild the months of the matrix table in which the aircraft-days ``keys`` lie.

    Whole months come from the compact stores (KPI rows, sensor sums, mark days --
    never the raw sensor text) and never from the table itself, so a month
    lost in a stopped write is complete again after the replay.
    """
    replace_months(_matrix_rows(spark, store_dir, months_of(keys)), f"{store_dir}/matrix")


def start_matrix_refresher(spark: SparkSession, store_dir: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Stream the change log and rebuild the months of each batch of changed aircraft-days.

    The change log entries written by the source streams are themselves a
    file stream; this query, the only writer of the matrix table, picks up
    every entry exactly once through its own checkpoint, while the source
    streams keep running.
    """
    changes = spark.readStream.schema(CHANGES_SCHEMA).parquet(f"{store_dir}/changes")
    writer = changes.writeStream.foreachBatch(lambda df, i: rebuild_matrix_months(df.sparkSession, store_dir, df))
    return _start(writer, f"{store_dir}/checkpoints/refresh", trigger)


def matrix_table(spark: SparkSession, store_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{store_dir}/matrix").drop("month")
    except AnalysisException:
        return spark.createDataFrame([], MATRIX_SCHEMA)


def refresh_matrix(spark: SparkSession, store_dir: str) -> DataFrame:
    """Merge every change logged so far into the matrix table and return the table."""
    try:
        spark.read.schema(CHANGES_SCHEMA).parquet(f"{store_dir}/changes").inputFiles()
    except AnalysisException:
        return matrix_table(spark, store_dir)
    start_matrix_refresher(spark, store_dir).awaitTermination()
    return matrix_table(spark, store_dir)


# --- request scoring -----------------------------------------------------------------

SCORES_SCHEMA = "request_id long, aircraft_id string, day date, status string, predicted_label string, batch_id long"


def visible_kpis(kpis: DataFrame) -> DataFrame:
    """One row per aircraft-day: its earliest-loaded KPI row.

    If any KPI row of a key had arrived when a request was made, the
    earliest-loaded one had, so "any visible row" can always be this row and
    a request needs exactly one row per key -- no request is paired with all
    loads of its key.
    """
    first = kpis.groupBy("aircraft_id", "day").agg(F.min(F.struct("loaded_at", "FH", "FC", "DM")).alias("k"))
    return first.select("aircraft_id", "day", "k.loaded_at", "k.FH", "k.FC", "k.DM")


def sensor_arrivals(file_sums: DataFrame) -> DataFrame:
    """Per aircraft-day and arrival date: that date's sums and the sums of all earlier arrival dates.

    ``file_sums`` holds one row per good file (``aircraft_id, day,
    arrived_at, total, n``). Files are summed per arrival date first (map-side),
    and the running sums run over arrival dates, so a key is never expanded
    to pairs of its files.
    """
    per_date = file_sums.groupBy("aircraft_id", "day", F.to_date("arrived_at").alias("arrival")).agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    before = Window.partitionBy("aircraft_id", "day").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    return per_date.select(
        "aircraft_id", "day", "arrival",
        F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("total_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        "total", "n",
    )


def score_as_of(fitted: PipelineModel, batch: DataFrame, kpis: DataFrame, file_sums: DataFrame) -> DataFrame:
    """Score requests with only the data that had arrived when each was made (see :func:`as_of_features`)."""
    rows = as_of_features(batch, kpis, file_sums)
    ok = F.col("status") == req.OK
    filled = rows.select(
        "request_id", "aircraft", "day", "status",
        *[F.when(ok, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("FH", "FC", "DM")],
        F.when(ok, F.col("SensorAVG")).otherwise(F.lit(0.0)).alias("SensorAVG"),
    )
    return model.predict(fitted, filled).select(
        "request_id", F.col("aircraft").alias("aircraft_id"), "day", "status",
        F.when(ok, F.col("predicted_label")).alias("predicted_label"),
    )


def as_of_features(batch: DataFrame, kpis: DataFrame, file_sums: DataFrame) -> DataFrame:
    """Status and features of each request from the data that had arrived when it was made.

    ``kpis`` are keyed KPI rows with ``loaded_at``; ``file_sums`` are per-file
    sums of good sensor files with ``arrived_at``. A request sees the KPI
    rows loaded and the files landed no later than ``requested_at``: the KPI
    side is one earliest row per key (:func:`visible_kpis`); the sensor side
    takes, for the latest arrival date on or before the request's date, the
    sums of earlier dates plus that date's files that landed by the request's
    time (only same-date files are compared one by one). Both sides are first
    reduced to the requested aircraft-days, so a small batch aggregates little.
    """
    r = batch.select("request_id", "aircraft", parse_ddmmyy("day_text").alias("day"), "requested_at").withColumn(
        "asked", F.to_date("requested_at")
    )
    asked_keys = r.select(F.col("aircraft").alias("aircraft_id"), "day").distinct()
    kpis, file_sums = (side.join(asked_keys, KEY, "left_semi") for side in (kpis, file_sums))
    first = visible_kpis(kpis).withColumnRenamed("aircraft_id", "aircraft")
    with_u = r.join(first.select("aircraft", "day", F.col("loaded_at").alias("u_at"), "FH", "FC", "DM"),
                    ["aircraft", "day"], "left")
    arrivals = sensor_arrivals(file_sums).withColumnRenamed("aircraft_id", "aircraft")
    # the latest arrival date on or before the request's date
    latest = (
        r.select("request_id", "aircraft", "day", "asked")
        .join(arrivals.select("aircraft", "day", "arrival"), ["aircraft", "day"])
        .where(F.col("arrival") <= F.col("asked"))
        .groupBy("request_id").agg(F.max("arrival").alias("arrival"))
    )
    sums = (
        r.select("request_id", "aircraft", "day").join(latest, "request_id")
        .join(arrivals, ["aircraft", "day", "arrival"])
        .select("request_id", "arrival", "total_before", "n_before")
    )
    same_day = (
        r.select("request_id", "aircraft", "day", "asked", "requested_at")
        .join(file_sums.withColumnRenamed("aircraft_id", "aircraft")
              .withColumn("asked", F.to_date("arrived_at")), ["aircraft", "day", "asked"])
        .where(F.col("arrived_at") <= F.col("requested_at"))
        .groupBy("request_id").agg(F.sum("total").alias("same_total"), F.sum("n").alias("same_n"))
    )
    rows = with_u.join(sums, "request_id", "left").join(same_day, "request_id", "left")
    # earlier dates always count; the request's own date counts only for files landed by its time
    earlier = F.when(F.col("arrival") < F.col("asked"), F.col("total_before") + F.col("total_at")).otherwise(
        F.col("total_before"))
    rows = rows.join(
        arrivals.select("aircraft", "day", "arrival", F.col("total").alias("total_at"), F.col("n").alias("n_at")),
        ["aircraft", "day", "arrival"], "left",
    )
    total = F.coalesce(earlier, F.lit(0.0)) + F.coalesce(F.col("same_total"), F.lit(0.0))
    n = (F.coalesce(F.when(F.col("arrival") < F.col("asked"), F.col("n_before") + F.col("n_at"))
                    .otherwise(F.col("n_before")), F.lit(0)) + F.coalesce(F.col("same_n"), F.lit(0)))
    status = (
        F.when(F.col("aircraft").isNull() | F.col("day").isNull(), F.lit(req.INVALID_REQUEST))
        .when(F.col("u_at").isNull() | (F.col("u_at") > F.col("requested_at")), F.lit(req.MISSING_UTILIZATION))
        .when(n == 0, F.lit(req.MISSING_SENSOR))
        .otherwise(F.lit(req.OK))
    )
    return rows.select(
        "request_id", "aircraft", "day", status.alias("status"),
        "FH", "FC", "DM", F.when(n > 0, total / n).alias("SensorAVG"),
    )


def start_score_requests(requests_stream: DataFrame, fitted: PipelineModel, kpis: DataFrame, file_sums: DataFrame,
                         out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Score each micro-batch of requests once; the model is loaded by the caller, once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        score_as_of(fitted, batch, kpis, file_sums).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(requests_stream.writeStream.foreachBatch(write), checkpoint, trigger)


def scores_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir, SCORES_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], SCORES_SCHEMA).drop("batch_id")
    return rows.drop("batch_id")
