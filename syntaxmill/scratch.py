"""Scratch storage in the cluster's shared directory, used to truncate lineage.

Data written here survives executor loss, so only the lost executor's tasks need to be rerun.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from syntaxmill.filesystem import resolve_hadoop_path
from syntaxmill.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("staged_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="syntaxmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path that the enclosing `staging_scope`, if any, deletes on exit."""
    path = new_scratch_path(spark, prefix)
    _scoped_paths.get([]).append(path)
    return path


def _write_and_reload(
    df: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame as a scratch table for reuse by downstream steps."""
    return _write_and_reload(df, new_scoped_path(df.sparkSession, "stage"), options)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage a job's result and delete the intermediate tables it staged."""
    path = new_scoped_path(spark, "result")
    with staging_scope(spark):
        return _write_and_reload(job(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of iterative state. Cheaper than `stage` if every column is reread."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch paths that this module registered within the scope."""
    staged_paths: list[str] = []
    token = _scoped_paths.set(staged_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, path) for path in staged_paths
        ):
            fs.delete(hadoop_path, True)
