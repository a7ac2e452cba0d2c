"""Expand manifests into tasks.

A manifest has one `analysis<TAB>url` per line. Every line becomes a task, even if malformed:
an invalid line fails independently and keeps its position, so a job can always complete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    split,
    when,
)

from syntaxmill.functions.text import field, split_lines, to_tsv_record
from syntaxmill.operators.corpus import is_readable, readable_documents
from syntaxmill.operators.skew import salted_left_join

POS, CONSTITUENCY, DEPENDENCY = ANALYSES = ("POS", "CONSTITUENCY", "DEPENDENCY")
OK = "ok"
MALFORMED = "malformed"
UNKNOWN_TYPE = "unknown_type"
FETCH_ERROR = "fetch_error"

TASK_KEY = ["job_id", "task_no"]


def manifest_lines(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest line: `job_id`, 0-based `task_no` and the `raw` text.

    If a `first_task` column is present, each row is a manifest chunk numbered from that offset.
    """
    numbered_lines = posexplode(split_lines(col("manifest"))).alias("task_no", "raw")
    if "first_task" not in manifests.columns:
        return manifests.select("job_id", numbered_lines)
    lines = manifests.select("job_id", "first_task", numbered_lines)
    return lines.selectExpr("job_id", "first_task + task_no AS task_no", "raw")


def task_count(manifest: Column) -> Column:
    """Count the tasks in a manifest without exploding it."""
    return coalesce(array_size(split_lines(manifest)), lit(0)).cast("bigint")


def empty_jobs(manifests: DataFrame) -> DataFrame:
    """Return the `job_id` of each manifest with no tasks."""
    return manifests.filter(col("manifest") == "").select("job_id")


def route() -> Column:
    """Derive a task's route from `analysis` and `url`: an analysis type or a failure status."""
    analysis = col("analysis")
    return (
        when(col("url").isNull(), MALFORMED)
        .when(analysis.isin(*ANALYSES), analysis)
        .otherwise(UNKNOWN_TYPE)
    )


def is_runnable() -> Column:
    """Check whether a task has a supported analysis and a URL."""
    return col("url").isNotNull() & col("analysis").isin(*ANALYSES)


def status(has_document: Column) -> Column:
    """Return `ok` or the first applicable error: `malformed`, `unknown_type`, `fetch_error`."""
    return when(~is_runnable(), route()).when(has_document, OK).otherwise(FETCH_ERROR)


def task_record() -> Column:
    """Serialize a task as a TSV request message for a worker."""
    return to_tsv_record(*map(col, ("job_id", "analysis", "url", "task_id")))


def task_id() -> Column:
    """Compute a deterministic task ID from the task key."""
    return sha2(concat_ws(":", *TASK_KEY), 256)


def fields(raw: Column) -> dict[str, Column]:
    """Extract the `analysis` and `url` from a manifest line."""
    parts = split(raw, "\t", 3)
    return {"analysis": parts[0], "url": field(parts, 1)}


def expand_manifests(manifests: DataFrame) -> DataFrame:
    """Return one task per line: `job_id`, `task_no`, `task_id`, `analysis`, `url` and `raw`."""
    lines = manifest_lines(manifests).withColumns(
        {"task_id": task_id(), **fields(col("raw"))}
    )
    return lines.select(*TASK_KEY, "task_id", "analysis", "url", "raw")


def with_status(tasks: DataFrame, fetched: DataFrame) -> DataFrame:
    """Add each task's `status` without shuffling document content."""
    readable = fetched.filter(is_readable()).select("url", lit(True).alias("readable"))
    joined = tasks.join(readable, "url", "left")
    return joined.select(*tasks.columns, status(col("readable")).alias("status"))


def with_documents(tasks: DataFrame, fetched: DataFrame) -> DataFrame:
    """Add each task's `status`, and its document `text` if the status is `ok`."""
    joined = salted_left_join(
        tasks, readable_documents(fetched).select("url", "text"), ["url"]
    )
    return joined.select(
        *tasks.columns,
        status(col("text").isNotNull()).alias("status"),
        when(is_runnable(), col("text")).alias("text"),
    )


def failure_message(source_error: Column) -> Column:
    """Return a human-readable error message for a task's `status`, or null if it is `ok`."""
    task_status = col("status")
    cause = nullif(source_error, lit(""))
    return (
        when(task_status == MALFORMED, "expected an analysis, a tab and a URL")
        .when(
            task_status == UNKNOWN_TYPE,
            f"the analysis must be one of {', '.join(ANALYSES)}",
        )
        .when(
            task_status == FETCH_ERROR,
            concat_ws(": ", lit("the document is unreadable"), cause),
        )
    )


def explain_failures(tasks: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return failed tasks with the `source_error` from the fetch and an error `message`."""
    errors = fetched.filter(col("error").isNotNull()).select("url", "error")
    failed = tasks.filter(col("status") != OK).join(errors, "url", "left")
    source_error = when(col("status") == FETCH_ERROR, col("error"))
    return failed.select(
        *TASK_KEY,
        "raw",
        "url",
        "status",
        source_error.alias("source_error"),
        failure_message(source_error).alias("message"),
    )


def count_by_route(manifests: DataFrame) -> DataFrame:
    """Count each job's total tasks, tasks per route and distinct URLs."""
    routes = [*ANALYSES, UNKNOWN_TYPE, MALFORMED]
    routed = expand_manifests(manifests).select("job_id", "url", route().alias("route"))
    return (
        routed.unionByName(empty_jobs(manifests), allowMissingColumns=True)
        .groupBy("job_id")
        .agg(
            count("route").alias("n_tasks"),
            *(
                count_if(col("route") == name).alias(f"n_{name.lower()}")
                for name in routes
            ),
            count_distinct("url").alias("n_urls"),
        )
    )


def document_demand(tasks: DataFrame, fetched: DataFrame) -> DataFrame:
    """Summarize runnable tasks per `url`: task and job counts, analyses, readability and size."""
    demand = (
        tasks.filter(is_runnable())
        .groupBy("url")
        .agg(
            count("*").alias("n_tasks"),
            count_distinct("job_id").alias("n_jobs"),
            array_join(sort_array(collect_set("analysis")), ",").alias("analyses"),
        )
    )
    n_bytes = octet_length("content").cast("bigint").alias("n_bytes")
    sizes = fetched.filter(is_readable()).select("url", n_bytes)
    return demand.join(sizes, "url", "left").select(
        *demand.columns, col("n_bytes").isNotNull().alias("readable"), "n_bytes"
    )
