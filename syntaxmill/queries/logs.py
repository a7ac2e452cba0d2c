"""Queries on the worker status log."""

from pyspark.sql import DataFrame, SparkSession

from syntaxmill.operators import events, messages, progress, tasks, turnaround
from syntaxmill.scratch import new_scratch_path
from syntaxmill.sources.tables import read_table, write_table


def _load_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.decode(read_table(spark, folder, "worker_messages"))


def task_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Store the status records as a typed table of acknowledgements, completions and errors."""
    return write_table(
        _load_events(spark, folder), new_scratch_path(spark, "events"), "task_events"
    )


def error_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each error to the task that most likely produced it."""
    return events.attribute_errors(_load_events(spark, folder))


def lost_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Write a task record for each acknowledged task with no reported completion or error."""
    lost_df = events.find_lost_tasks(task_event_decode(spark, folder))
    records = lost_df.withColumn("body", tasks.task_record())
    return write_table(records, new_scratch_path(spark, "events"), "lost_tasks").drop(
        "body"
    )


def failing_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's task error rate and most common failure cause."""
    return events.failing_hosts(_load_events(spark, folder))


def job_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each job's requested, reported and stored task counts."""
    manifests, attempts = (
        read_table(spark, folder, name) for name in ("manifests", "task_attempts")
    )
    return events.reconcile_task_counts(
        manifests, _load_events(spark, folder), attempts
    )


def job_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's turnaround time and its requested and actual worker counts."""
    manifests = read_table(spark, folder, "manifests")
    history = progress.attempt_history(read_table(spark, folder, "task_attempts"))
    jobs = progress.job_progress(
        manifests, progress.task_states(tasks.expand_manifests(manifests), history)
    )
    status_events = messages.status_events(read_table(spark, folder, "worker_messages"))
    return turnaround.compute_turnaround(
        read_table(spark, folder, "job_messages"), jobs, status_events
    )
