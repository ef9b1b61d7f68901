"""Warehouse tables over JDBC, read in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` from a JDBC database.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one query on one connection, so a
    large warehouse table is not funnelled through a single task. Filters and
    projections placed on the result are pushed into the generated SQL.
    Timestamps are read without a time zone so event days stay wall-clock days.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("partitioned JDBC reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_utilization_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """The daily utilization facts from the warehouse, in the source column names."""
    df = read_jdbc_table(spark, url, table, **options)
    return df.selectExpr(
        "CAST(aircraftid AS STRING) AS aircraftid",
        "CAST(timeid AS DATE) AS timeid",
        "CAST(flighthours AS DOUBLE) AS flighthours",
        "CAST(flightcycles AS INT) AS flightcycles",
        "CAST(delayedminutes AS INT) AS delayedminutes",
        *(["CAST(loaded_at AS TIMESTAMP_NTZ) AS loaded_at"] if "loaded_at" in [c.lower() for c in df.columns] else
          ["CAST(NULL AS TIMESTAMP_NTZ) AS loaded_at"]),
    )


def read_interruptions_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """The interruption log from the maintenance database, in the source column names."""
    df = read_jdbc_table(spark, url, table, **options)
    present = {c.lower() for c in df.columns}
    if "interruption_id" not in present:
        raise ValueError(f"{table} has no column interruption_id, which tells resent rows from new ones")

    def col(name: str, sql_type: str) -> str:
        return f"CAST({name} AS {sql_type}) AS {name}" if name in present else f"CAST(NULL AS {sql_type}) AS {name}"

    return df.selectExpr(
        col("interruption_id", "BIGINT"),
        col("aircraftregistration", "STRING"),
        col("starttime", "TIMESTAMP_NTZ"),
        col("subsystem", "STRING"),
        col("kind", "STRING"),
        col("duration_min", "INT"),
        col("departure", "STRING"),
        col("remarks", "STRING"),
        col("reported_at", "TIMESTAMP_NTZ"),
    )
