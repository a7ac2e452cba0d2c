"""Shared helpers for running streaming jobs.

Each job's `follow` returns a `DataStreamWriter` to pass to `start` or `process_available`. Batches
may be replayed after a failure, so jobs must be idempotent: they write only to stores, which skip
batch IDs already written, and detect new records using the stores' state before that batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from syntaxmill.plans.downloads import Documents
from syntaxmill.scratch import staging_scope
from syntaxmill.sources.inbox import Inbox
from syntaxmill.sources.stores import Store

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchHandler = Callable[[DataFrame, int], None]

# Lookups are called for every batch so that the job picks up newly added data.
ManifestLookup = Callable[[], DataFrame | Inbox]
DocumentLookup = Callable[[], Documents]


def for_each_batch(
    stream: DataFrame, output: str, handler: BatchHandler
) -> DataStreamWriter:
    """Process each micro-batch with `handler`, checkpointing to `<output>/checkpoint`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{output}/checkpoint")


def upsert_updates(aggregate: DataFrame, output: str, store: Store) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregate into a keyed store."""

    def upsert(updates: DataFrame, batch_id: int) -> None:
        if batch_id < store.next_batch():
            # Spark commits a batch's state only when its rows are consumed, even on replay.
            updates.write.format("noop").mode("append").save()
        store.write(updates, batch_id)

    return for_each_batch(aggregate, output, upsert).outputMode("update")


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with on-disk RocksDB state, unless the session configures a state store."""
    conf = SparkSession.active().conf
    if conf.get(STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_KEY)


def process_available(writer: DataStreamWriter) -> None:
    """Process all available input, blocking until the query terminates."""
    start(writer.trigger(availableNow=True)).awaitTermination()
