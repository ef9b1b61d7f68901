"""Readers and writers for the raw sources and the exported matrix.

``tables`` reads the Parquet source tables with declared schemas and names
per-table-set work folders; ``landing`` reads raw files from a landing
folder; ``jdbc`` reads warehouse tables in parallel slices; ``matrix_csv``
writes and reads the CSV export of the training matrix.
"""

from fleetwatch.sources.tables import (
    read_interruptions,
    read_requests,
    read_sensor_files,
    read_source,
    read_utilization,
    work_path,
)

__all__ = [
    "read_interruptions",
    "read_requests",
    "read_sensor_files",
    "read_source",
    "read_utilization",
    "work_path",
]
