"""Shared helpers for building document keys, staging intermediate tables and filtering rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from syntaxmill import scratch
from syntaxmill.operators.skew import never_broadcast

MAX_BROADCAST_BYTES = 32 * 2**20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 96

# Parquet options for rows that each hold megabytes of already compressed data.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily clean up shuffle files when each query ends instead of at garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def stage(rows: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and clean up upstream shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return scratch.stage(rows, options)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `job` and clean up its intermediate tables and shuffle files."""
    with releasing_shuffles(spark):
        return scratch.stage_result(spark, job)


def broadcast_if_small(
    staged: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Broadcast a staged join input if it fits in `MAX_BROADCAST_BYTES`; otherwise shuffle it."""
    n_bytes = staged.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return (
        broadcast(staged) if n_bytes <= MAX_BROADCAST_BYTES else never_broadcast(staged)
    )


def document_key(*extra_cols: Column) -> Column:
    """Build a sortable composite key that identifies documents even with null or duplicate ids.

    Keys sort by id (nulls last), then by a hash of the text and `extra_cols`.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text", *extra_cols).alias("content"),
    )


def to_keyed_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Return `key` and a `row` struct of the input columns, avoiding name collisions in joins."""
    return documents.select(key.alias("key"), struct("*").alias("row"))


def exclude_documents(
    documents: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join documents with the staged `excluded_keys` on `key`, preserving all columns."""
    excluded_keys = broadcast_if_small(excluded_keys.select("key"))
    return (
        to_keyed_rows(documents, key)
        .join(excluded_keys, "key", "left_anti")
        .select("row.*")
    )
