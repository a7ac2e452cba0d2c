"""DuckDB SQL for the expected results of the streaming jobs once all input is processed."""

from syntaxmill.queries.jobs_sql import COMPLETE_JOBS, ROUTED_TASKS
from syntaxmill.queries.logs_sql import TASK_EVENTS

ANNOUNCEMENTS = """
SELECT f[3] AS job_id, received_at, message_id
FROM (SELECT *, string_split(body, chr(9)) AS f FROM job_messages)
WHERE f[1] = 'new job' AND regexp_full_match(f[2], '[0-9]+') AND try_cast(f[2] AS INT) >= 1
"""

ANNOUNCED_TASKS = f"""
SELECT job_id, task_no, task_id, analysis, url
FROM ({ROUTED_TASKS})
WHERE url IS NOT NULL AND job_id IN (SELECT job_id FROM ({ANNOUNCEMENTS}))
"""

QUEUED_TASKS = f"""
WITH arrivals AS (
    FROM ({ANNOUNCEMENTS})
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY received_at, message_id) = 1
), turns AS (
    SELECT *, (row_number() OVER (PARTITION BY job_id ORDER BY task_no) - 1)::INT AS turn_no
    FROM ({ANNOUNCED_TASKS}) JOIN arrivals USING (job_id)
)
SELECT job_id, task_no, analysis, url, turn_no,
       row_number() OVER (ORDER BY turn_no, received_at, message_id) - 1 AS queue_no,
       turn_no = max(turn_no) OVER (PARTITION BY job_id) AS is_last
FROM turns
"""

NOTIFIED_JOBS = f"SELECT *, 1::BIGINT AS n_notices FROM ({COMPLETE_JOBS})"

HOURLY_COUNTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS hour_start,
       count(*) FILTER (kind = 'ack') AS n_ack,
       count(*) FILTER (kind = 'done') AS n_done,
       count(*) FILTER (kind = 'error') AS n_error,
       count(*) FILTER (time_bucket(INTERVAL 1 HOUR, received_at) > sent_at) AS n_late
FROM ({TASK_EVENTS})
JOIN (SELECT DISTINCT message_id, received_at FROM worker_messages) USING (message_id)
GROUP BY hour_start
"""

TASK_DURATIONS = f"""
WITH firsts AS (
    FROM ({TASK_EVENTS})
    QUALIFY row_number() OVER (
        PARTITION BY job_id, task_id, worker, kind ORDER BY sent_at, message_id
    ) = 1
)
SELECT job_id, task_id, worker, d.analysis, d.url, a.sent_at AS acked_at, d.sent_at AS done_at,
       epoch_us(d.sent_at) - epoch_us(a.sent_at) AS micros
FROM firsts a JOIN firsts d USING (job_id, task_id, worker)
WHERE a.kind = 'ack' AND d.kind = 'done'
"""
