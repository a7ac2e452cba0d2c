"""Distribute a model to all tasks, subject to a size limit."""

import pickle
import sys
from collections.abc import Callable
from functools import partial

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from syntaxmill.filesystem import make_folder, qualified_uri
from syntaxmill.scratch import new_scratch_path
from syntaxmill.session import broadcast_by_value, register_modules_by_value

register_modules_by_value(sys.modules[__name__])

MAX_BROADCAST_BYTES = 128 * 2**20
MAX_SHARED_BYTES = 2**30


def _load(uri: str):
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path) as stream:
        return pickle.loads(stream.read())


def share[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Return a function that loads `value` inside a task.

    Values up to `MAX_BROADCAST_BYTES` are broadcast; larger ones are read from scratch storage.
    Values over `MAX_SHARED_BYTES` are rejected up front to avoid exhausting executor memory.
    """
    payload = cloudpickle.dumps(value)
    if len(payload) > MAX_SHARED_BYTES:
        raise ValueError(
            f"a model of {len(payload):,} bytes is too large for every task to hold"
        )
    if len(payload) <= MAX_BROADCAST_BYTES:
        return partial(getattr, broadcast_by_value(spark, value), "value")
    folder = new_scratch_path(spark, "model")
    make_folder(spark, folder)
    uri = qualified_uri(spark, f"{folder}/value").replace("s3a://", "s3://", 1)
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(path) as stream:
        stream.write(payload)
    return partial(_load, uri)
