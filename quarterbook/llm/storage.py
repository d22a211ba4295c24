"""Direct binary file I/O from Spark tasks, on any shared filesystem that PyArrow supports."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quarterbook.distributed.files import list_child_names, qualify_path


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Check that an output folder is new or empty and return its qualified path. Never deletes existing files."""
    if list_child_names(spark, folder):
        raise FileExistsError(f"The output folder is not empty: {folder}")
    return qualify_path(spark, folder)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish a partial file."""
    fs, path = _resolve_path(location)
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, path)


def open_file(location: str) -> io.BufferedReader:
    """Open a file for buffered random-access reads."""
    fs, path = _resolve_path(location)
    return io.BufferedReader(fs.open_input_file(path), 1 << 18)


def _resolve_path(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )
