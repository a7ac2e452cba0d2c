"""Hadoop FileSystem helpers that resolve paths as Spark does, on any configured file system."""

import time
import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Writer option for the _SUCCESS marker that `is_write_complete` needs; some clusters disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with the scheme and authority that Spark would use."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename_if_absent(spark: SparkSession, source: str, destination: str) -> None:
    """Rename `source` unless a concurrent writer has already created `destination`.

    Check the destination's contents to see which writer succeeded. A folder that loses the race
    either stays in place or is moved inside the destination, so give it a hidden name.
    """
    (fs, src_path), (_, dst_path), cause = (
        resolve_hadoop_path(spark, source),
        resolve_hadoop_path(spark, destination),
        None,
    )
    try:
        if not fs.exists(dst_path):
            fs.rename(src_path, dst_path)
    except Py4JJavaError as error:
        cause = error
    if not fs.exists(dst_path):
        raise OSError(f"could not rename {source} to {destination}") from cause


def move_and_touch(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file unless a concurrent writer has already moved it.

    Updates the modification time because streaming file sources skip old files.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    with suppress(Py4JJavaError):
        fs.setTimes(hadoop_path, int(1000 * time.time()), -1)
    rename_if_absent(spark, source, destination)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the _SUCCESS marker of a completed Spark write."""
    fs, marker = resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Create or replace the folder at `path` using `write_fn`, without deleting existing data.

    The previous version stays readable until the new one is complete, and is then kept as a
    backup in a sibling folder prefixed with `_replaced`.
    """
    fs, target = resolve_hadoop_path(spark, path)
    if not fs.exists(target):
        write_fn(path)
        return
    (parent, _, name), version = path.rpartition("/"), uuid.uuid4().hex
    staging_path, backup_path = (
        f"{parent}/_{prefix}-{name}-{version}" for prefix in ("draft", "replaced")
    )
    write_fn(staging_path)
    for source, destination in ((path, backup_path), (staging_path, path)):
        if not fs.rename(
            resolve_hadoop_path(spark, source)[1],
            resolve_hadoop_path(spark, destination)[1],
        ):
            raise OSError(f"could not rename {source} to {destination}")
