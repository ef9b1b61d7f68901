"""Binary files in the folder that all executors share.

Tasks write files of raw numbers and later tasks map them. The folder is any
URI that pyarrow can open. On a mounted file system files are memory-mapped;
in an object store they are fetched.
"""

from __future__ import annotations

import posixpath
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fleetwatch.settings import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a folder that no other run uses."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(table: DataFrame) -> DataFrame:
    """``table``, computed and kept in the shared folder, so that it outlives executors."""
    shared_dir(table.sparkSession)  # sets the folder where a local session has none
    return table.checkpoint()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write each array to a file and return their common name.

    The name is new at every call, so a task that runs twice never touches the
    files of its first run; readers use the name that the successful run returned.
    """
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    for kind, values in arrays.items():
        with store.open_output_stream(posixpath.join(path, f"{name}.{kind}")) as out:
            out.write(np.ascontiguousarray(values).view(np.uint8).data if len(values) else b"")
    return name


def map_array(folder: str, name: str, kind: str, dtype) -> np.ndarray:
    """An array that ``write_arrays`` wrote: memory-mapped where the store allows it."""
    store, path = _open(folder)
    path = posixpath.join(path, f"{name}.{kind}")
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)
