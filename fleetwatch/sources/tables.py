"""Parquet sources read with declared schemas, and per-source work folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from fleetwatch import schemas
from fleetwatch.settings import shared_dir


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` from ``tables_dir`` with its declared schema.

    A table is either ``<tables_dir>/<name>.parquet`` (a file or a folder of
    part files); Parquet keeps the scan columnar so later projections and
    filters are pushed into it.
    """
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "aircraft_utilization")


def read_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "operation_interruption")


def read_sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "sensor_files")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "scoring_requests")


def work_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder under the shared work area that belongs to one set of tables.

    Jobs over the same ``tables_dir`` share models, exports and checkpoints;
    jobs over different table sets never see each other's outputs.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "fleetwatch", tag, *parts])
