"""Sensor files as they land on storage: one row per file with its whole text.

A landing folder may hold millions of small files. Tasks list it, and tasks read
the files; the driver learns only how many there are.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.settings import shared_dir

#: What one task reads at most, about: files, and bytes.
FILES_PER_TASK = 20_000
BYTES_PER_TASK = 128 << 20
#: Bytes of text that a task hands on at once.
BYTES_AT_ONCE = 8 << 20


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file below ``folder`` (subfolders included) as ``path, content, arrived_at``.

    Each file becomes one row holding its whole text (UTF-8), so a reading's
    position in its file is known without a row index; empty files are rows
    too. ``path`` is the file's location relative to ``folder``;
    ``arrived_at`` is the file's modification time on storage, the moment it
    landed, as wall-clock time of the session time zone. Hidden files and folders,
    whose names begin with a dot or an underscore, are left out.
    """
    uri = _uri(folder)
    files = list_files(spark, folder)
    found = files.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    tasks = max(min(found.n, spark.sparkContext.defaultParallelism), found.n // FILES_PER_TASK, found.bytes // BYTES_PER_TASK, 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            first, contents, held = 0, [], 0
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(posixpath.join(root, path), compression=None) as file:
                    contents.append(file.read())
                held += len(contents[-1])
                if held >= BYTES_AT_ONCE or first + len(contents) == batch.num_rows:
                    part = batch.slice(first, len(contents))
                    yield pa.RecordBatch.from_arrays([part.column("path"), pa.array(contents, pa.binary()), part.column("landed")], ["path", "content", "landed"])
                    first, contents, held = first + len(contents), [], 0

    texts = files.select("path", "landed").repartition(tasks).mapInArrow(read, "path string, content binary, landed timestamp")
    return texts.select("path", F.decode("content", "UTF-8").alias("content"), F.col("landed").cast("timestamp_ntz").alias("arrived_at"))


def list_files(spark: SparkSession, folder: str, folders_apart: int = 64) -> DataFrame:
    """``path, size, landed`` of every file below ``folder``, as of now: the list is kept in the shared folder.

    Level after level is listed, each folder in a task, until a level has ``folders_apart``
    folders; each of these is then listed with all that lies below.
    """
    uri = _uri(folder)
    shared_dir(spark)  # sets the folder where a local session has none
    files, level, n = None, spark.createDataFrame([("",)], "path string"), 1
    while n:
        listed = level.repartition(min(n, 1000)).mapInArrow(_lister(uri, n >= folders_apart), "path string, size long, landed timestamp").checkpoint()
        found = listed.where("size is not null")
        files = found if files is None else files.unionAll(found)
        level = listed.where("size is null").select("path")
        n = level.count()
    return files


def _lister(uri: str, with_all_below: bool):
    """Lists folders: their files, and their subfolders without a size, or all files below."""

    def rows(entries: list[tuple[str, int | None, datetime]]) -> pa.RecordBatch:
        columns = zip(*entries) if entries else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.timestamp("us", "UTC")))], ["path", "size", "landed"])

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            folders = batch.column("path").to_pylist()
            while folders:
                at = folders.pop()
                entries = [(posixpath.join(at, e.base_name), e) for e in store.get_file_info(fs.FileSelector(posixpath.join(root, at))) if _visible(e.base_name)]
                subfolders = [path for path, e in entries if e.type == fs.FileType.Directory]
                yield rows([(path, e.size, e.mtime) for path, e in entries if e.is_file])
                if with_all_below:
                    folders += subfolders
                else:
                    yield rows([(path, None, None) for path in subfolders])

    return below


def empty_files(spark: SparkSession, folder: str, folders_apart: int = 64) -> DataFrame:
    """The zero-byte files below ``folder`` in the columns of :func:`read_landing_folder`."""
    empty = list_files(spark, folder, folders_apart).where("size = 0")
    return empty.select("path", F.lit("").alias("content"), F.col("landed").cast("timestamp_ntz").alias("arrived_at"))


def _uri(folder: str) -> str:
    folder = folder.rstrip("/")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def _visible(name: str) -> bool:
    """Whether Spark's file sources read a file or folder of this name."""
    return not (name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_"))
