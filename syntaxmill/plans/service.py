"""Run the service in batch mode: turn manifests into one merged text and HTML report per job."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, nullif, xxhash64

from syntaxmill.functions.render import Style
from syntaxmill.operators import model_change, progress, reports, tasks
from syntaxmill.operators.analysis import Analyzer
from syntaxmill.plans.downloads import Documents, documents_for
from syntaxmill.plans.publishing import write_reports
from syntaxmill.schemas import INPUT_SCHEMAS
from syntaxmill.scratch import stage
from syntaxmill.session import get_parallelism, run_concurrently
from syntaxmill.sources.inbox import check_tasks_per_worker
from syntaxmill.sources.stores import Store
from syntaxmill.sources.tables import TEXT_WRITE_OPTIONS, write_table
from syntaxmill.sources.versions import Version, Versions


def worker_count(manifests: DataFrame, n: int) -> int:
    """Return the partition count for at most `n` tasks each, capped at cluster parallelism."""
    check_tasks_per_worker(n)
    n_tasks = manifests.agg(F.sum(tasks.task_count(col("manifest")))).first()[0] or 1
    return min(math.ceil(n_tasks / n), get_parallelism(manifests.sparkSession))


def merge_results(
    results: DataFrame,
    manifests: DataFrame,
    style: Style,
    counts: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge all task results into output parts for every job in `manifests`."""
    if style is Style.READABLE:
        results = reports.with_headers(results)
    counts = counts or reports.outcome_counts("status")
    return reports.merge(results, tasks.empty_jobs(manifests), counts)


def _write_job_outputs(
    parts: DataFrame, failures: DataFrame, draft: Version, style: Style
) -> DataFrame:
    stored, _ = run_concurrently(
        lambda: write_reports(parts, draft, style),
        lambda: write_table(failures, draft.folder, "failed_tasks"),
    )
    return stored


def run_jobs(
    manifests: DataFrame,
    documents: Documents,
    analyzer: Analyzer,
    output: str,
    n: int,
) -> DataFrame:
    """Run every job and return `n_tasks`, `n_ok`, `n_failed` and `html` for each.

    `n` (tasks per worker) controls parallelism and never affects results. Publishes a new version
    in `output` with the `task_results` and `failed_tasks` tables and the `write_reports` outputs.
    """
    job_tasks = tasks.expand_manifests(manifests)
    n_workers = worker_count(manifests, n)
    documents = documents_for(job_tasks, documents, n_workers)
    with Versions(manifests.sparkSession, output).publishing() as draft:
        results = analyzer.run(job_tasks, documents, n_workers)
        results = write_table(results, draft.folder, "task_results", TEXT_WRITE_OPTIONS)
        parts = merge_results(results, manifests, analyzer.style)
        parts = _write_job_outputs(
            parts, tasks.explain_failures(results, documents), draft, analyzer.style
        )
    return reports.whole_pages(parts, analyzer.style)


def _as_attempts(results: DataFrame) -> DataFrame:
    return results.select(
        xxhash64(*tasks.TASK_KEY, "next_attempt").alias("result_id"),
        *tasks.TASK_KEY,
        col("next_attempt").alias("attempt"),
        current_timestamp().alias("stored_at"),
        "output",
        nullif("status", lit(tasks.OK)).alias("error"),
    )


def resume_jobs(
    manifests: DataFrame,
    attempts: DataFrame,
    documents: Documents,
    analyzer: Analyzer,
    output: str,
) -> DataFrame:
    """Resume interrupted jobs, running only their pending and failed tasks.

    The input `attempts` is never modified. New results are written with the next attempt number
    to the `attempts` store in `output`, which later resumes also read. Publishes a new version in
    `output` with `failed_tasks` and the reports. Returns the columns `n_tasks`, `n_kept`,
    `n_rerun_ok`, `n_failed` and `output`.
    """
    attempt_store = Store(
        manifests.sparkSession, f"{output}/attempts", INPUT_SCHEMAS["task_attempts"]
    )
    current = progress.current_results(attempts.unionByName(attempt_store.read()))
    states = stage(progress.task_states(tasks.expand_manifests(manifests), current))
    unfinished = progress.unfinished(states)
    unfinished = unfinished.select(
        *tasks.TASK_KEY, "raw", "analysis", "url", "next_attempt"
    )
    documents = documents_for(unfinished, documents)
    rerun_results = stage(analyzer.run(unfinished, documents))
    attempt_store.write(_as_attempts(rerun_results))

    columns = [*tasks.TASK_KEY, "analysis", "url", "output"]
    results = (
        states.filter(col("state") == tasks.OK)
        .selectExpr(*columns, "state AS status", "true AS kept")
        .unionByName(rerun_results.selectExpr(*columns, "status", "false AS kept"))
    )
    is_reused = col("kept")
    is_ok = col("status") == tasks.OK
    counts = {"n_kept": is_reused, "n_rerun_ok": is_ok & ~is_reused, "n_failed": ~is_ok}
    parts = merge_results(results, manifests, analyzer.style, counts)
    with Versions(manifests.sparkSession, output).publishing() as draft:
        parts = _write_job_outputs(
            parts,
            tasks.explain_failures(rerun_results, documents),
            draft,
            analyzer.style,
        )
    return reports.whole(parts)


def compare_models(
    manifests: DataFrame,
    documents: Documents,
    current: Analyzer,
    candidate: Analyzer,
    output: str,
) -> DataFrame:
    """Compare the outputs of two models and publish `model_changes` and `tasks_to_rerun`."""
    job_tasks = tasks.expand_manifests(manifests)
    changes = model_change.compare_outputs(
        job_tasks, documents_for(job_tasks, documents), current, candidate
    )
    with Versions(manifests.sparkSession, output).publishing() as draft:
        changes = write_table(changes, draft.folder, "model_changes")
        write_table(
            model_change.tasks_to_rerun(job_tasks, changes),
            draft.folder,
            "tasks_to_rerun",
        )
    return changes
