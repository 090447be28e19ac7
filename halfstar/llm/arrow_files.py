"""Share arrays between tasks through Arrow IPC files in a shared directory.

On a mounted filesystem, files are memory-mapped: tasks on the same host share one copy, and only
the pages they access are read. On an object store, the whole file is read each time it is opened.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from halfstar.storage import files


def create_directory(spark: SparkSession, directory: str) -> str:
    """Create a directory, which must not already exist, and return its fully qualified URI for use in tasks."""
    if files.exists(spark, directory):
        raise FileExistsError(f"{directory} is already in use")
    filesystem, fs_path = files.resolve_filesystem(spark, directory)
    filesystem.mkdirs(fs_path)
    return filesystem.makeQualified(fs_path).toUri().toASCIIString()


def write_arrays(path: str, arrays: Mapping[str, np.ndarray | pa.Array]) -> None:
    """Write arrays of any length to a temporary file and rename it, so that failed or retried tasks are safe."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    temp_path = f"{fs_path}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, fs_path)


def open_arrays(path: str) -> dict[str, pa.Array]:
    """Return a file's arrays keyed by name, in the order they were written."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values for name in batch.column_names}
