"""Expected rows for the job, log and streaming queries, in functions named after each query."""

import math
import re
from collections import Counter
from datetime import timedelta

from tests.brute_force import network, parsing, text
from tests.brute_force.tables import ANALYSES, most_common, fields, group_by


def _count_outcomes(statuses):
    return len(statuses), statuses.count("ok"), len(statuses) - statuses.count("ok")


def job_texts(t):
    for job_id, tasks in t.jobs.items():
        output = "".join(t.output(task.analysis, task.url) for task in tasks)
        yield job_id, *_count_outcomes([task.status for task in tasks]), output


def run_job(t):
    return [(*counts, text.render_page(output)) for *counts, output in job_texts(t)]


def run_job_readable(t):
    for job_id, tasks in t.jobs.items():
        blocks = (
            f"# {x.analysis} {x.url or ''} {x.status}\n{t.output(x.analysis, x.url, True)}"
            for x in tasks
        )
        n_failed = sum(task.status != "ok" for task in tasks)
        yield job_id, len(tasks), n_failed, text.render_page("".join(blocks), "pre")


def resume_jobs(t):
    for job_id, tasks in t.jobs.items():
        n_rerun, n_ok, n_failed = _count_outcomes(
            [x.status for x in tasks if x.state != "ok"]
        )
        outputs = (
            x.stored if x.state == "ok" else t.output(x.analysis, x.url) for x in tasks
        )
        yield job_id, len(tasks), len(tasks) - n_rerun, n_ok, n_failed, "".join(outputs)


def job_submit(t):
    for job in t.rows("manifests"):
        yield job.job_id, job.manifest, len(
            job.manifest.encode()
        ), f"new job\t5\t{job.job_id}"


def manifest_fields(t):
    return [(*task.key, task.raw, task.analysis, task.url) for task in t.tasks]


def _task_id(task):
    return text.sha256("{}:{}".format(*task.key))


def task_expand(t):
    return [
        (*task.key, _task_id(task), task.analysis, task.url, task.route)
        for task in t.tasks
    ]


def analysis_route(t):
    for key, tasks in group_by(
        t.tasks, lambda task: (task.analysis, task.route)
    ).items():
        yield *key, len(tasks), len({task.key[0] for task in tasks})


def task_documents(t):
    for x in t.tasks:
        yield *x.key, x.analysis, x.url, x.status, (
            t.texts[x.url] if x.status == "ok" else None
        )


def task_errors(t):
    messages = {
        "malformed": "expected an analysis, a tab and a URL",
        "unknown_type": "the analysis must be one of POS, CONSTITUENCY, DEPENDENCY",
        "fetch_error": "the document is unreadable",
    }
    for task in t.tasks:
        if task.status != "ok":
            fetch = t.fetches.get(task.url) if task.status == "fetch_error" else None
            cause = fetch and fetch.error
            message = messages[task.status] + (f": {cause}" if cause else "")
            yield *task.key, task.raw, task.url, task.status, cause, message


def task_output_concat(t):
    return [
        (*x.key, x.analysis, x.status, t.output(x.analysis, x.url)) for x in t.tasks
    ]


def job_task_count(t):
    for job_id, tasks in t.jobs.items():
        route_counts = Counter(task.route for task in tasks)
        counts = (
            route_counts[name] for name in (*ANALYSES, "unknown_type", "malformed")
        )
        yield job_id, len(tasks), *counts, len({task.url for task in tasks} - {None})


def document_demand(t):
    for url, tasks in group_by(
        (x for x in t.tasks if x.route in ANALYSES), lambda x: x.url
    ).items():
        analyses = ",".join(sorted({task.route for task in tasks}))
        n_bytes = len(t.fetches[url].content) if url in t.texts else None
        yield url, len(tasks), len(
            {x.key[0] for x in tasks}
        ), analyses, url in t.texts, n_bytes


def task_result_join(t):
    for x in t.tasks:
        yield *x.key, x.state, x.attempt, len(
            {a.result_id for a in x.attempts}
        ), x.stored


def pending_tasks(t):
    for x in t.tasks:
        if x.state != "ok":
            yield *x.key, x.analysis, x.url, x.state, (
                0 if x.state == "pending" else x.attempt + 1
            )


def job_progress(t):
    for job_id, tasks in t.jobs.items():
        states = Counter(task.state for task in tasks)
        first_stored_at = (
            []
            if states["pending"]
            else [min(a.stored_at for a in x.attempts) for x in tasks]
        )
        counts = len(tasks), states["ok"], states["failed"], states["pending"]
        yield job_id, *counts, not states["pending"], max(first_stored_at, default=None)


def task_result_store(t):
    for key, rows in group_by(
        t.rows("task_attempts"), lambda a: (a.job_id, a.task_no)
    ).items():
        latest = max(rows, key=lambda row: (row.attempt, row.result_id))
        yield *key, latest.attempt, latest.result_id, latest.output, latest.error


def _complete_jobs(t):
    return [
        (job_id, tasks)
        for job_id, tasks in t.jobs.items()
        if all(x.state != "pending" for x in tasks)
    ]


def job_result_store(t):
    for job_id, tasks in _complete_jobs(t):
        yield job_id, *_count_outcomes([x.state for x in tasks]), "".join(
            x.stored for x in tasks
        )


def html_report(t):
    return [
        (job_id, text.render_page(output)) for job_id, *_, output in job_result_store(t)
    ]


def report_versions(t):
    prev_pages = {}
    for version_no, max_attempt in enumerate([0, 1, math.inf], 1):
        attempts = [
            row for row in t.rows("task_attempts") if row.attempt <= max_attempt
        ]
        snapshot = t.but(
            rows=lambda name: attempts if name == "task_attempts" else t.rows(name)
        )
        pages = dict(html_report(snapshot))
        for job_id, _, n_ok, n_failed, _ in job_result_store(snapshot):
            change = "changed" if prev_pages.get(job_id) != pages[job_id] else "kept"
            yield version_no, job_id, (
                change if job_id in prev_pages else "added"
            ), n_ok, n_failed, pages[job_id]
        prev_pages = pages


def fair_dispatch(t):
    messages = sorted(
        t.rows("job_messages"), key=lambda m: (m.received_at, m.message_id)
    )
    pending_by_job = {}
    for kind, n, job_id in (fields(message.body, 3) for message in messages):
        if (
            kind == "new job"
            and re.fullmatch("[0-9]+", n or "")
            and 1 <= int(n) < 2**31
        ):
            pending_by_job.setdefault(
                job_id, [task for task in t.jobs.get(job_id, []) if task.url]
            )
    queue = []
    for round_no in range(max(map(len, pending_by_job.values()))):
        for remaining in filter(None, pending_by_job.values()):
            task = remaining.pop(0)
            queue.append(
                (
                    *task.key,
                    task.analysis,
                    task.url,
                    round_no,
                    len(queue),
                    not remaining,
                )
            )
    return queue


def live_url_fetch(t):
    for url in {task.url for task in t.tasks} - {None}:
        result = network.download(t.answers, url)
        yield url, result.outcome, result.final_url, (
            None if result.body is None else len(result.body)
        ), result.text


def expected_paced_attempts(t, urls):
    """Yield the expected attempt log for rate-limited downloads, excluding start times."""
    responses = group_by(
        sorted(t.rows("http_answers"), key=lambda r: r.answer_id), lambda r: r.url
    )
    by_attempt = {
        k: {url: rows[:k][-1] for url, rows in responses.items()} for k in (1, 2, 3)
    }
    for url in urls:
        for attempt_no in by_attempt:
            result = network.download(by_attempt[attempt_no], url)
            has_retryable_status = result.outcome == "http_error" and (
                result.status == 429 or result.status // 100 == 5
            )
            is_retryable = has_retryable_status or result.outcome in (
                "connection_error",
                "timeout",
            )
            is_final = attempt_no == 3 or not is_retryable
            yield url, attempt_no, text.host(
                url
            ), result.outcome, is_final, result.duration_ms
            if is_final:
                break


def large_job_export(t):
    for _, tasks in _complete_jobs(t):
        sizes = [len(task.stored.encode()) for task in tasks]
        for i, task in enumerate(tasks):
            yield *task.key, sum(sizes[:i]), sizes[i], sum(sizes)


def stored_dependency_import(t):
    edge_pattern = r"([^ ()\[\]]+)\(([^ ()]+)-([0-9]{1,9}), ([^ ()]+)-([0-9]{1,9})\)"
    for task in (task for task in t.tasks if task.route == "DEPENDENCY"):
        for list_no, list_text in enumerate(re.findall(r"\[[^\[\]]*\]", task.stored)):
            for edge_no, (relation, gov, i, dep, j) in enumerate(
                re.findall(edge_pattern, list_text)
            ):
                yield *task.key, list_no, edge_no, relation, gov, int(i), dep, int(j)


def task_event_decode(t):
    for e in t.events:
        task_fields = e.job_id, e.task_id, e.analysis, e.url
        yield e.message_id, e.sent_at, e.sender, e.kind, *task_fields, e.worker, e.error


def error_attribution(t):
    valid_events = (
        e for e in t.events if e.job_id and e.task_id and e.worker and e.url
    )
    acks_by_worker_url = group_by(
        (e for e in valid_events if e.kind == "ack"), lambda e: (e.worker, e.url)
    )
    for error in (event for event in t.events if event.kind == "error"):
        match = None, None, None
        for ack in acks_by_worker_url[error.sender, error.url]:
            if ack.sent_at <= error.sent_at:
                match = ack.message_id, ack.job_id, ack.task_id
        yield error.message_id, error.sent_at, error.url, *match


def lost_tasks(t):
    errors_by_task = group_by(error_attribution(t), lambda row: row[4:])
    for key, events in group_by(t.events, lambda e: (e.job_id, e.task_id)).items():
        latest = events[-1]
        if None not in key and all(event.kind == "ack" for event in events):
            if all(error[1] < latest.sent_at for error in errors_by_task[key]):
                yield *key, latest.analysis, latest.url, latest.worker, latest.sent_at, len(
                    events
                )


def failing_hosts(t):
    outcomes = (event for event in t.events if event.kind != "ack" and event.url)
    for host, events in group_by(outcomes, lambda event: text.host(event.url)).items():
        errors = [event for event in events if event.kind == "error"]
        cause = most_common(
            e.error.split(",")[0].removeprefix("[") for e in errors if e.error
        )
        counts = (
            len(events) - len(errors),
            len(errors),
            len({error.url for error in errors}),
        )
        yield host, *counts, len(errors) / len(events), cause


def job_reconcile(t):
    done_events = group_by(
        (e for e in t.events if e.kind == "done" and e.job_id), lambda e: e.job_id
    )
    attempts = group_by(t.rows("task_attempts"), lambda row: row.job_id)
    for job_id in {*t.jobs, *done_events, *attempts}:
        n_requested = sum(task.url is not None for task in t.jobs.get(job_id, []))
        n_reported = len({event.task_id for event in done_events[job_id]} - {None})
        n_stored = len({row.task_no for row in attempts[job_id] if row.error is None})
        is_reconciled = job_id in t.jobs and n_requested == n_reported == n_stored
        yield job_id, job_id in t.jobs, n_requested, len(
            done_events[job_id]
        ), n_reported, n_stored, is_reconciled


def stream_job_intake(t):
    submitted = (
        task for task in t.tasks if task.key[0] in t.announcements and task.url
    )
    return [(*task.key, _task_id(task), task.analysis, task.url) for task in submitted]


def stream_task_analysis(t):
    latest = {}
    for message in sorted(
        t.rows("task_messages"), key=lambda m: (m.sent_at, m.message_id)
    ):
        job_id, analysis, url, task_id = fields(message.body, 4)
        if job_id and task_id:
            latest[job_id, task_id] = analysis or "", url
    return [
        (*key, *task, t.status(*task), t.output(*task)) for key, task in latest.items()
    ]


def stream_job_completion(t):
    return [(*row, 1) for row in job_result_store(t)]


def stream_drain(t):
    stop_times = [
        m.received_at
        for m in t.rows("job_messages")
        if fields(m.body, 1) == ["terminate"]
    ]
    for job_id, *rest in job_texts(t):
        if job_id in t.announcements:
            yield job_id, (
                2 if stop_times and t.announcements[job_id] > min(stop_times) else 1
            ), *rest


def stream_status_counts(t):
    def truncate_to_hour(timestamp):
        return timestamp.replace(minute=0, second=0, microsecond=0)

    for window_start, events in group_by(
        t.events, lambda e: truncate_to_hour(e.sent_at)
    ).items():
        counts = Counter(event.kind for event in events)
        n_late = sum(
            truncate_to_hour(event.received_at) > window_start for event in events
        )
        yield window_start, counts["ack"], counts["done"], counts["error"], n_late


def stream_task_durations(t):
    for key, events in group_by(
        t.events, lambda e: (e.job_id, e.task_id, e.worker)
    ).items():
        events_by_kind = group_by(events, lambda event: event.kind)
        if None not in key and len(events_by_kind) == 2:
            ack = events_by_kind["ack"][0]
            done = events_by_kind["done"][0]
            duration_us = (done.sent_at - ack.sent_at) // timedelta(microseconds=1)
            yield *key, done.analysis, done.url, ack.sent_at, done.sent_at, duration_us


def stream_tree_store(t):
    for unit_id, occurrences in group_by(t.places, lambda unit: unit.id).items():
        (cost, bracket), urls = t.parser.parse(occurrences[0].words), {
            u.url for u in occurrences
        }
        first_seen = min(t.fetches[url].fetched_at for url in urls)
        yield unit_id, cost is not None, bracket, len(occurrences), len(
            urls
        ), first_seen


def stream_grammar_update(t):
    for (lhs, rhs), (n, _, cost) in parsing.estimate_rules(t.gold.values()).items():
        yield lhs, " ".join(rhs), n, cost


def stream_service(t):
    terminations = {
        m.message_id: m
        for m in t.rows("job_messages")
        if fields(m.body, 1) == ["terminate"]
    }
    terminations = sorted(message.received_at for message in terminations.values())[:2]
    for job_id, *counts, html in run_job(t.downloaded):
        if job_id in t.announcements:
            errors = ",".join(
                f"{x.key[1]}:{t.download(x.url)[0] if x.status == 'fetch_error' else x.status}"
                for x in t.downloaded.jobs[job_id]
                if x.status != "ok"
            )
            run_no = 1 + sum(
                t.announcements[job_id] > stop_time for stop_time in terminations
            )
            yield job_id, run_no, *counts, errors, html, 1


def model_change_impact(t):
    retrained = t.but(parser=parsing.Parser.estimated_from(t.gold.values()))
    task_counts = Counter(
        (task.url, task.analysis) for task in t.tasks if task.status == "ok"
    )
    for (url, analysis), n_tasks in task_counts.items():
        units = [unit.words for unit in t.units[url]]
        outputs = [
            (t.printed(analysis, words), retrained.printed(analysis, words))
            for words in units
        ]
        changed = [pair for pair in outputs if pair[0] != pair[1]]
        fallbacks = Counter(
            (t.cost(words) is None, retrained.cost(words) is None) for words in units
        )
        counts = (
            n_tasks,
            len(units),
            len(changed),
            fallbacks[True, False],
            fallbacks[False, True],
        )
        yield url, analysis, *counts, *(changed or [(None, None)])[0]


def job_turnaround(t):
    acks = group_by(
        (event for event in t.events if event.kind == "ack"), lambda e: e.job_id
    )
    durations = group_by(stream_task_durations(t), lambda row: row[0])
    progress = {row[0]: row for row in job_progress(t)}
    seen = set()
    for message in sorted(
        t.rows("job_messages"), key=lambda m: (m.sent_at, m.message_id)
    ):
        kind, n, job_id = fields(message.body, 3)
        is_valid_size = re.fullmatch("[0-9]+", n or "") and 1 <= int(n) < 2**31
        if kind == "new job" and is_valid_size and job_id in progress.keys() - seen:
            seen.add(job_id)
            (_, n_tasks, *_, completed_at), spans = progress[job_id], durations[job_id]
            peak_concurrency = max(
                (sum(b[5] <= a[5] < b[6] for b in spans) for a in spans), default=0
            )
            end_times = (
                min((event.sent_at for event in acks[job_id]), default=None),
                completed_at,
            )
            latencies = (
                end and (end - message.sent_at) // timedelta(microseconds=1)
                for end in end_times
            )
            worker_counts = min(math.ceil(n_tasks / int(n)), 18), len(
                {e.worker for e in acks[job_id]} - {None}
            )
            yield job_id, message.sent_at, int(
                n
            ), n_tasks, *worker_counts, peak_concurrency, *latencies
