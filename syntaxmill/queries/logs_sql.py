"""DuckDB SQL equivalents of the queries on the worker status log."""

from syntaxmill.queries.jobs_sql import MANIFEST_FIELDS

TASK_EVENTS = """
SELECT message_id, sent_at, sender,
       CASE f[1] WHEN 'ack task' THEN 'ack' WHEN 'done task' THEN 'done' ELSE 'error' END AS kind,
       nullif(CASE kind WHEN 'ack' THEN f[3] WHEN 'done' THEN f[2] END, '') AS job_id,
       nullif(CASE kind WHEN 'ack' THEN f[6] WHEN 'done' THEN f[7] END, '') AS task_id,
       nullif(CASE kind WHEN 'ack' THEN f[4] WHEN 'done' THEN f[4] END, '') AS analysis,
       nullif(CASE kind WHEN 'error' THEN f[2] ELSE f[5] END, '') AS url,
       nullif(CASE kind WHEN 'ack' THEN f[2] WHEN 'done' THEN f[6] END, '') AS worker,
       nullif(CASE kind WHEN 'error' THEN f[1] END, '') AS error
FROM (
    SELECT DISTINCT message_id, sent_at, sender, string_split(body, chr(9)) AS f
    FROM worker_messages
)
"""

ATTRIBUTED_ERRORS = f"""
WITH decoded AS ({TASK_EVENTS})
SELECT e.message_id, e.sent_at, e.url, a.message_id AS ack_message_id, a.job_id, a.task_id
FROM decoded e
LEFT JOIN (FROM decoded WHERE kind = 'ack' AND job_id IS NOT NULL AND task_id IS NOT NULL) a
    ON a.worker = e.sender AND a.url = e.url AND a.sent_at <= e.sent_at
WHERE e.kind = 'error'
QUALIFY row_number() OVER (PARTITION BY e.message_id ORDER BY a.sent_at DESC, a.message_id DESC) = 1
"""

LOST_TASKS = f"""
WITH named AS (FROM ({TASK_EVENTS}) WHERE job_id IS NOT NULL AND task_id IS NOT NULL),
last_acks AS (
    SELECT job_id, task_id, analysis, url, worker, sent_at AS acked_at,
           count(*) OVER task AS n_acks
    FROM named
    WHERE kind = 'ack'
    WINDOW task AS (PARTITION BY job_id, task_id)
    QUALIFY row_number() OVER (task ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT a.*
FROM last_acks a
ANTI JOIN (FROM named WHERE kind = 'done') USING (job_id, task_id)
ANTI JOIN ({ATTRIBUTED_ERRORS}) e
    ON e.job_id = a.job_id AND e.task_id = a.task_id AND e.sent_at >= a.acked_at
"""

FAILING_HOSTS = rf"""
WITH outcomes AS (
    SELECT kind, url, regexp_replace(string_split(error, ',')[1], '^\[', '') AS cause,
           lower(regexp_extract(url, '^[A-Za-z]+://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host
    FROM ({TASK_EVENTS})
    WHERE kind <> 'ack' AND url IS NOT NULL
)
SELECT host,
       count(*) FILTER (kind = 'done') AS n_done,
       count(*) FILTER (kind = 'error') AS n_errors,
       count(DISTINCT url) FILTER (kind = 'error') AS n_failed_urls,
       n_errors / count(*) AS error_rate,
       first(cause ORDER BY n_same DESC, cause) AS top_cause
FROM (SELECT *, count(cause) OVER (PARTITION BY host, cause) AS n_same FROM outcomes)
GROUP BY host
"""

RECONCILED_JOBS = f"""
WITH requested AS (
    SELECT job_id, count(url) AS n
    FROM manifests LEFT JOIN ({MANIFEST_FIELDS}) USING (job_id)
    GROUP BY job_id
), reported AS (
    SELECT job_id, count(*) AS n_events, count(DISTINCT task_id) AS n
    FROM ({TASK_EVENTS})
    WHERE kind = 'done' AND job_id IS NOT NULL
    GROUP BY job_id
), kept AS (
    SELECT job_id, count(DISTINCT task_no) FILTER (error IS NULL) AS n
    FROM task_attempts
    GROUP BY job_id
)
SELECT job_id, requested.n IS NOT NULL AS has_manifest, coalesce(requested.n, 0) AS n_requested,
       coalesce(n_events, 0) AS n_done_events, coalesce(reported.n, 0) AS n_done_tasks,
       coalesce(kept.n, 0) AS n_stored,
       has_manifest AND n_requested = n_done_tasks AND n_requested = n_stored AS settled
FROM requested FULL JOIN reported USING (job_id) FULL JOIN kept USING (job_id)
"""
