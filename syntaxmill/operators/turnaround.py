"""Per-job latency and concurrency metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_trunc,
    expr,
    least,
    lit,
    split_part,
    struct,
    unix_micros,
)

from syntaxmill.operators.events import task_durations
from syntaxmill.operators.messages import ACK, job_requests

MAX_WORKERS_PER_JOB = 18


def submissions(job_messages: DataFrame) -> DataFrame:
    """Return `submitted_at` and `n` from the earliest request for each `job_id`."""
    n = split_part("body", lit("\t"), lit(2)).try_cast("int").alias("n")
    earliest = F.min(struct("sent_at", "message_id", n))
    by_job = job_requests(job_messages).dropna(subset="job_id").groupBy("job_id")
    return by_job.agg(
        earliest["sent_at"].alias("submitted_at"), earliest["n"].alias("n")
    )


def peak_concurrency(durations: DataFrame) -> DataFrame:
    """Return each job's peak number of concurrent tasks, based on `acked_at` and `done_at`.

    The running sum is computed within each minute and then over the per-minute totals, so no
    window partition has to hold all of a job's events.
    """
    deltas = (
        durations.filter("done_at > acked_at")
        .selectExpr("job_id", "stack(2, acked_at, 1, done_at, -1) AS (instant, step)")
        .groupBy("job_id", date_trunc("minute", "instant").alias("minute"), "instant")
        .agg(F.sum("step").alias("step"))
    )
    running_sum = F.sum("step").over(
        Window.partitionBy("job_id", "minute").orderBy("instant")
    )
    minute_offset = F.sum("step").over(
        Window.partitionBy("job_id").orderBy("minute")
    ) - col("step")
    return (
        deltas.withColumn("rise", running_sum)
        .groupBy("job_id", "minute")
        .agg(F.sum("step").alias("step"), F.max("rise").alias("rise"))
        .withColumn("peak", minute_offset + col("rise"))
        .groupBy("job_id")
        .agg(F.max("peak").alias("peak_running"))
    )


def compute_turnaround(
    job_messages: DataFrame, progress: DataFrame, events: DataFrame
) -> DataFrame:
    """Return latencies and requested and observed worker counts per submitted job in `progress`.

    `wait_micros` is the time from submission to the first acknowledgement, and `total_micros` to
    completion. Each is null if that event has not occurred, and can be negative under clock skew.
    Duplicate events are tolerated.
    """
    acks = (
        events.filter(col("kind") == ACK)
        .groupBy("job_id")
        .agg(
            count_distinct("worker").alias("workers_seen"),
            F.min("sent_at").alias("acked_at"),
        )
    )
    requested_workers = least(expr("(n_tasks + n - 1) DIV n"), lit(MAX_WORKERS_PER_JOB))

    def micros_until(timestamp_col: str) -> Column:
        return unix_micros(timestamp_col) - unix_micros("submitted_at")

    return (
        submissions(job_messages)
        .join(progress, "job_id")
        .join(acks, "job_id", "left")
        .join(peak_concurrency(task_durations(events)), "job_id", "left")
        .fillna(0, ["workers_seen", "peak_running"])
        .select(
            "job_id",
            "submitted_at",
            "n",
            "n_tasks",
            requested_workers.cast("int").alias("workers_wanted"),
            "workers_seen",
            "peak_running",
            micros_until("acked_at").alias("wait_micros"),
            micros_until("completed_at").alias("total_micros"),
        )
    )
