"""Helpers for direct file I/O from tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from syntaxmill.filesystem import make_folder, list_folder, qualified_uri


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise `FileExistsError` if it is not empty."""
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualified_uri(spark, folder)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    fs, path = resolve_uri(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
