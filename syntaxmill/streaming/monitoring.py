"""Streaming aggregations over worker status messages.

Late messages must always be counted, so there is no watermark and state grows with the log.
State is partitioned by message or by task, and `runner.start` keeps it on disk.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from syntaxmill.operators.events import ASSIGNMENT_KEY, task_durations
from syntaxmill.operators.messages import ACK, DONE, ERROR, status_events
from syntaxmill.sources.stores import BATCH, Store, keep_greatest
from syntaxmill.streaming.runner import upsert_updates

MICROS_PER_HOUR = 3_600_000_000


def _truncate_to_utc_hour(timestamp_col: str) -> Column:
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


class StatusCounts:
    """Counts started, finished and failed tasks by the hour in which the message was sent."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.hours = Store(
            spark,
            f"{output}/hourly_counts",
            "hour_start timestamp, n_ack bigint, n_done bigint, n_error bigint, n_late bigint",
            keep_greatest(["hour_start"], [BATCH]),
        )

    def follow(self, worker_messages: DataFrame) -> DataStreamWriter:
        counts = (
            status_events(worker_messages)
            .select(
                "message_id",
                "kind",
                _truncate_to_utc_hour("sent_at").alias("hour_start"),
                (
                    _truncate_to_utc_hour("received_at")
                    > _truncate_to_utc_hour("sent_at")
                ).alias("late"),
            )
            .dropDuplicates(["message_id"])
            .groupBy("hour_start")
            .agg(
                *(
                    count_if(col("kind") == k).alias(f"n_{k}")
                    for k in (ACK, DONE, ERROR)
                ),
                count_if("late").alias("n_late"),
            )
        )
        return upsert_updates(counts, self.output, self.hours)


class TaskDurations:
    """Tracks the time from each worker's first acknowledgement of a task to its first completion."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.pairs = Store(
            spark,
            f"{output}/task_durations",
            "job_id string, task_id string, worker string, analysis string, url string, "
            "acked_at timestamp, done_at timestamp, micros bigint",
            keep_greatest(ASSIGNMENT_KEY, [BATCH]),
        )

    def follow(self, worker_messages: DataFrame) -> DataStreamWriter:
        durations = task_durations(status_events(worker_messages))
        return upsert_updates(durations, self.output, self.pairs)
