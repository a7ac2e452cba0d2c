"""Analyze the worker status log for errors, lost tasks and unreconciled jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    expr,
    lit,
    regexp_extract,
    struct,
    unix_micros,
    when,
)

from syntaxmill.functions.text import url_host
from syntaxmill.operators import tasks
from syntaxmill.operators.counting import most_frequent
from syntaxmill.operators.messages import ACK, DONE, ERROR, status_events
from syntaxmill.operators.skew import never_broadcast
from syntaxmill.scratch import stage

ASSIGNMENT_KEY = ["job_id", "task_id", "worker"]


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages into typed events, deduplicating redeliveries."""
    # Duplicates have the same kind; including it in the key lets Spark push filters on kind
    # below the shuffle.
    return (
        status_events(messages)
        .drop("received_at")
        .dropDuplicates(["message_id", "kind"])
    )


def task_durations(events: DataFrame) -> DataFrame:
    """Compute the time from first acknowledgement to first completion per task and worker.

    Aggregating with `min` makes the result independent of event order and redeliveries.
    """
    kind = col("kind")
    done_event = struct("sent_at", "message_id", "analysis", "url")
    return (
        events.dropna(subset=ASSIGNMENT_KEY)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.min(when(kind == ACK, col("sent_at"))).alias("acked_at"),
            F.min(when(kind == DONE, done_event)).alias("done"),
        )
        .dropna(subset=["acked_at", "done"])
        .selectExpr(*ASSIGNMENT_KEY, "acked_at", "done.*", "done.sent_at AS done_at")
        .withColumn("micros", unix_micros("done_at") - unix_micros("acked_at"))
    )


def attribute_errors(events: DataFrame) -> DataFrame:
    """Attribute each error to the task its sender most recently acknowledged for the same URL.

    This is an as-of join. The (worker, URL) key can be heavily skewed, so events are first
    aggregated to one row per key and timestamp. The latest acknowledgement is then forward-filled
    within each minute, and across minutes using one summary row per minute.
    """
    key_cols = ["worker", "url"]
    errors = events.filter(col("kind") == ERROR).selectExpr(
        "message_id", "sent_at", "url", "sender AS worker"
    )
    acks = events.filter(col("kind") == ACK).dropna(subset=["job_id", "task_id"])
    per_timestamp = (
        acks.select(
            *key_cols, "sent_at", struct("sent_at", "message_id", "job_id", "task_id")
        )
        .toDF(*key_cols, "sent_at", "ack")
        .unionByName(errors.drop("message_id"), allowMissingColumns=True)
        .dropna(subset=key_cols)
        .groupBy(*key_cols, "sent_at")
        .agg(F.max("ack").alias("ack"))
        .withColumn("minute", date_trunc("minute", "sent_at"))
    )
    minute_window = Window.partitionBy(*key_cols, "minute").orderBy("sent_at")
    prior_minutes_window = (
        Window.partitionBy(*key_cols)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = stage(
        per_timestamp.withColumn("ack", F.max("ack").over(minute_window))
    )
    prior_acks = (
        forward_filled.groupBy(*key_cols, "minute")
        .agg(F.max("ack").alias("ack"))
        .select(
            *key_cols,
            "minute",
            F.max("ack").over(prior_minutes_window).alias("older_ack")
        )
    )
    timeline = forward_filled.join(never_broadcast(prior_acks), [*key_cols, "minute"])
    return (
        errors.join(never_broadcast(timeline), [*key_cols, "sent_at"], "left")
        .withColumn("ack", coalesce("ack", "older_ack"))
        .withColumn("ack_message_id", col("ack.message_id"))
        .select(
            "message_id",
            "sent_at",
            "url",
            "ack_message_id",
            "ack.job_id",
            "ack.task_id",
        )
    )


def find_lost_tasks(events: DataFrame) -> DataFrame:
    """Return acknowledged tasks that never completed and have not failed since their last ack."""
    key_cols = ["job_id", "task_id"]
    kind = col("kind")
    failures = attribute_errors(events).select(
        *key_cols, col("sent_at").alias("failed_at")
    )
    ack = when(
        kind == ACK, struct("sent_at", "message_id", "analysis", "url", "worker")
    )
    has_outcome = col("done") | (col("failed_at") >= col("ack.sent_at")).eqNullSafe(
        True
    )
    return (
        events.unionByName(failures, allowMissingColumns=True)
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.max(ack).alias("ack"),
            count_if(kind == ACK).alias("n_acks"),
            bool_or(kind == DONE).alias("done"),
            F.max("failed_at").alias("failed_at"),
        )
        .filter((col("n_acks") > 0) & ~has_outcome)
        .withColumn("acked_at", col("ack.sent_at"))
        .select(
            *key_cols, "ack.analysis", "ack.url", "ack.worker", "acked_at", "n_acks"
        )
    )


def failing_hosts(events: DataFrame) -> DataFrame:
    """Return completion and error counts, error rate and most common error cause per `host`."""
    is_error = col("kind") == ERROR
    outcomes = events.filter((col("kind") != ACK) & col("url").isNotNull())
    outcomes = outcomes.withColumn("host", url_host(col("url")))
    host_stats = outcomes.groupBy("host").agg(
        count_if(~is_error).alias("n_done"),
        count_if(is_error).alias("n_errors"),
        count_distinct(when(is_error, col("url"))).alias("n_failed_urls"),
        (count_if(is_error) / count("*")).alias("error_rate"),
    )
    cause = regexp_extract("error", r"^\[?([^,]*)", 1).alias("cause")
    cause_counts = outcomes.filter(is_error).groupBy("host", cause).count()
    top_causes = cause_counts.groupBy("host").agg(
        most_frequent("cause", "count").alias("top_cause")
    )
    return host_stats.join(top_causes, "host", "left")


def reconcile_task_counts(
    manifests: DataFrame, events: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Count requested, reported done and stored tasks per job, and flag whether they match."""
    requested = (
        tasks.expand_manifests(manifests)
        .unionByName(tasks.empty_jobs(manifests), allowMissingColumns=True)
        .groupBy("job_id")
        .agg(lit(True).alias("has_manifest"), count("url").alias("n_requested"))
    )
    reported = (
        events.filter((col("kind") == DONE) & col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            count("*").alias("n_done_events"),
            count_distinct("task_id").alias("n_done_tasks"),
        )
    )
    successful_task_no = when(col("error").isNull(), col("task_no"))
    stored = attempts.groupBy("job_id").agg(
        count_distinct(successful_task_no).alias("n_stored")
    )
    jobs = requested.join(reported, "job_id", "full").join(stored, "job_id", "full")
    is_reconciled = expr(
        "has_manifest AND n_requested = n_done_tasks AND n_requested = n_stored"
    )
    return jobs.fillna(0).fillna(False).withColumn("settled", is_reconciled)
