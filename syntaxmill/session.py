"""Spark session configuration and helpers for partitioning, concurrency and broadcasting."""

import pickle
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from types import ModuleType
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

# With this many files per core, a task that hits a very large row no longer becomes a straggler.
MIN_FILES_PER_CORE = 16

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a few kilobytes of parse units justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single service batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site per expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "syntaxmill") -> SparkSession.Builder:
    """Return a builder with the recommended settings; master and sizing are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs entirely on this machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions for a CPU-bound step.

    Uses `spark.sql.shuffle.partitions`, with a minimum of one partition per core. Spark's default
    for that setting targets clusters, so it is ignored in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    configured = (
        spark.conf.get(conf_key, "1") if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(cores, int(configured))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition evenly across the cluster unless the input already has enough files per core."""
    spark = df.sparkSession
    n_files = len(df._jdf.inputFiles())
    if n_files >= MIN_FILES_PER_CORE * spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(get_parallelism(spark))


def run_concurrently(*actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps stragglers from idling the cluster. Local properties, e.g. job groups, are inherited.
    """
    targets = [
        inheritable_thread_target(SparkSession.active())(action) for action in actions
    ]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return tuple(future.result() for future in futures)


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect a DataFrame if it has at most `max_rows` rows; otherwise return None."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def register_modules_by_value(*modules: ModuleType) -> None:
    """Register modules for pickling by value, so executors do not need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


class _PickleByValue:
    """Wrapper that unpickles to its value. A plain broadcast would pickle classes by reference."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object whose module is pickled by value. Callers must check its size first."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
