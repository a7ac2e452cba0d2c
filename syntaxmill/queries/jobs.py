"""Queries for submitting, running, resuming and reporting on jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from syntaxmill.functions.render import Style
from syntaxmill.operators import dispatch, imports, progress, reports, tasks
from syntaxmill.operators.analysis import Analyzer
from syntaxmill.operators.tasks import TASK_KEY
from syntaxmill.plans import downloads, publishing, results, service, training
from syntaxmill.queries.inputs import load_http_recording
from syntaxmill.scratch import new_scratch_path, stage
from syntaxmill.sources import fetch, inbox, stores
from syntaxmill.sources.pacing import Pacing
from syntaxmill.sources.tables import read_table, write_table
from syntaxmill.sources.versions import Versions
from syntaxmill.streaming.task_queue import TaskQueue

TASKS_PER_WORKER = 5


def _load_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return tasks.expand_manifests(read_table(spark, folder, "manifests"))


def _states(spark: SparkSession, folder: str) -> DataFrame:
    history = progress.attempt_history(read_table(spark, folder, "task_attempts"))
    return progress.task_states(_load_tasks(spark, folder), history)


def _merge_complete_jobs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = (
        read_table(spark, folder, name) for name in ("manifests", "task_attempts")
    )
    return results.merge_complete_jobs(*inputs)


def _run_tasks(spark: SparkSession, folder: str) -> DataFrame:
    analyzer = Analyzer.load(spark, folder)
    return analyzer.run(
        _load_tasks(spark, folder), read_table(spark, folder, "web_texts")
    )


def _run_jobs(spark: SparkSession, folder: str, style: Style) -> DataFrame:
    return service.run_jobs(
        read_table(spark, folder, "manifests"),
        read_table(spark, folder, "web_texts"),
        Analyzer.load(spark, folder, style),
        new_scratch_path(spark, "jobs"),
        TASKS_PER_WORKER,
    )


def run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all manifests and return each job's task counts and HTML report."""
    return _run_jobs(spark, folder, Style.COMPAT)


def run_job_readable(spark: SparkSession, folder: str) -> DataFrame:
    """Run all manifests, formatting reports with one header per task and one line per unit."""
    return _run_jobs(spark, folder, Style.READABLE).drop("n_ok")


def resume_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Reuse stored results, run the missing and failed tasks, and merge each job's output."""
    inputs = (
        read_table(spark, folder, name)
        for name in ("manifests", "task_attempts", "web_texts")
    )
    return service.resume_jobs(
        *inputs, Analyzer.load(spark, folder), new_scratch_path(spark, "resume")
    )


def job_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Write all manifests to an inbox, announce them, and read back the submitted jobs."""
    inbox_path = new_scratch_path(spark, "inbox")
    inbox.submit(read_table(spark, folder, "manifests"), inbox_path, TASKS_PER_WORKER)
    return inbox.submitted_jobs(spark, inbox_path)


def fair_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Enqueue tasks round-robin across announced jobs and return each task's queue position."""
    inputs = (read_table(spark, folder, name) for name in ("job_messages", "manifests"))
    queue = TaskQueue(spark, new_scratch_path(spark, "queue"))
    queue.add(stage(dispatch.waiting_jobs(*inputs)))
    return queue.records().dropna(subset="queue_no").drop("task_id", "n_tasks")


def _describe_fetches(fetched: DataFrame, *extra_columns: str) -> DataFrame:
    return fetch.describe(
        fetched, fetch.outcome(col("error")).alias("outcome"), *extra_columns
    )


def live_url_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch and store each manifest URL by replaying recorded HTTP responses."""
    recording = load_http_recording(spark, folder)
    output_path = new_scratch_path(spark, "downloads")
    web_texts = downloads.publish_downloads(
        _load_tasks(spark, folder), recording, output_path
    ).table("web_texts")
    return _describe_fetches(web_texts, "final_url").select(
        "url", "outcome", "final_url", "n_bytes", "text"
    )


def paced_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay fetches one second apart per host, with up to three attempts; return the attempt log."""
    recording = load_http_recording(spark, folder, Pacing())
    output_path = new_scratch_path(spark, "downloads")
    return downloads.publish_downloads(
        _load_tasks(spark, folder), recording, output_path
    ).table("tries")


def network_url_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the documents of runnable tasks over the real network, without retries."""
    return _describe_fetches(
        downloads.documents_for(_load_tasks(spark, folder), fetch.FetchPolicy())
    )


def model_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report which requested analyses would change under a model trained on the treebank."""
    baseline = Analyzer.load(spark, folder)
    trained_grammar = training.train(
        read_table(spark, folder, "treebank"), new_scratch_path(spark, "model")
    )
    inputs = (read_table(spark, folder, name) for name in ("manifests", "web_texts"))
    candidate = Analyzer(trained_grammar, baseline.rules)
    return service.compare_models(
        *inputs, baseline, candidate, new_scratch_path(spark, "impact")
    )


def manifest_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw manifest line with its parsed analysis type and URL."""
    return _load_tasks(spark, folder).select(*TASK_KEY, "raw", "analysis", "url")


def task_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each manifest line into a task with an ID and a route."""
    return _load_tasks(spark, folder).drop("raw").withColumn("route", tasks.route())


def analysis_route(spark: SparkSession, folder: str) -> DataFrame:
    """Count tasks and distinct jobs by raw analysis value and route."""
    grouped = task_expand(spark, folder).groupBy("analysis", "route")
    return grouped.agg(
        count("*").alias("n_tasks"), count_distinct("job_id").alias("n_jobs")
    )


def task_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task with its status and, if it is runnable, its document text."""
    tasks_df = _load_tasks(spark, folder).select(*TASK_KEY, "analysis", "url")
    return tasks.with_documents(tasks_df, read_table(spark, folder, "web_texts"))


def task_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine tasks that cannot run, each with its manifest line and failure reason."""
    web_texts = read_table(spark, folder, "web_texts")
    failed_tasks = tasks.explain_failures(
        tasks.with_status(_load_tasks(spark, folder), web_texts), web_texts
    )
    return write_table(failed_tasks, new_scratch_path(spark, "errors"), "failed_tasks")


def task_output_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Run every task and store its per-unit analyses, concatenated in document order."""
    task_results = _run_tasks(spark, folder).select(
        *TASK_KEY, "analysis", "status", "output"
    )
    return write_table(task_results, new_scratch_path(spark, "tasks"), "task_results")


def job_output_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Run every task and return each job's plain text in ~1 MB parts ordered by `first_task`."""
    manifests = read_table(spark, folder, "manifests")
    return service.merge_results(_run_tasks(spark, folder), manifests, Style.COMPAT)


def job_task_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count each job's tasks by route, without running them."""
    return tasks.count_by_route(read_table(spark, folder, "manifests"))


def document_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request counts and analysis types for each requested document."""
    return tasks.document_demand(
        _load_tasks(spark, folder), read_table(spark, folder, "web_texts")
    )


def task_result_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's state and output from its latest attempt."""
    states = _states(spark, folder).fillna(0, ["n_attempts"])
    return states.select(*TASK_KEY, "state", "attempt", "n_attempts", "output")


def pending_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tasks that a restart would run, with the reason for each."""
    unfinished_tasks = progress.unfinished(_states(spark, folder))
    return unfinished_tasks.selectExpr(
        *TASK_KEY, "analysis", "url", "state AS reason", "next_attempt"
    )


def job_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's progress and completion time."""
    return progress.job_progress(
        read_table(spark, folder, "manifests"), _states(spark, folder)
    )


def task_result_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all attempts, in three batches, into a store with one result per task."""
    store = stores.task_result_store(spark, new_scratch_path(spark, "store"))
    results.backfill(read_table(spark, folder, "task_attempts"), store, n_batches=3)
    return store.read()


def job_result_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored outputs of each completed job into a store keyed by job."""
    store = stores.job_result_store(spark, new_scratch_path(spark, "store"))
    store.write(_merge_complete_jobs(spark, folder))
    return reports.whole(store.read())


def html_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the HTML report for each completed job."""
    with Versions(spark, new_scratch_path(spark, "reports")).publishing() as draft:
        parts = publishing.write_reports(_merge_complete_jobs(spark, folder), draft)
    return reports.whole_pages(parts).select("job_id", "html")


def report_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return report snapshots taken after the first attempts, one retry and all attempts.

    Each snapshot is opened while its version is current, but read only after the last version is
    published. The second version is written twice to simulate a crash just before its commit.
    """
    manifests, attempts = (
        read_table(spark, folder, name) for name in ("manifests", "task_attempts")
    )
    versions = Versions(spark, new_scratch_path(spark, "reports"))
    snapshots = []
    for visible_attempts in (
        attempts.filter("attempt <= 0"),
        attempts.filter("attempt <= 1"),
        attempts,
    ):
        parts = results.merge_complete_jobs(manifests, visible_attempts)
        if len(snapshots) == 1:
            publishing.write_reports(parts, versions.draft())
        publishing.publish_reports(parts, versions.output)
        snapshots.append(versions.open())
    return reduce(DataFrame.union, map(publishing.read_reports, snapshots)).drop(
        "n_tasks"
    )


def large_job_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export completed jobs as ordered part files and return the per-task byte offset index."""
    inputs = (
        read_table(spark, folder, name) for name in ("manifests", "task_attempts")
    )
    return results.export_jobs(*inputs, new_scratch_path(spark, "export"))


def stored_dependency_import(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stored outputs of dependency tasks into an edge table."""
    dependency_tasks = _states(spark, folder).filter(tasks.route() == tasks.DEPENDENCY)
    edges = imports.parse_printed_edges(dependency_tasks.select(*TASK_KEY, "output"))
    return write_table(edges, new_scratch_path(spark, "import"), "dependencies")
