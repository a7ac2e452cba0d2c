"""DuckDB SQL equivalents of the queries on manifests and stored results."""

from syntaxmill.queries.corpus_sql import DECODED_DOCUMENTS, normalize_newlines_sql

SUBMITTED_JOBS = """
SELECT job_id, manifest, strlen(manifest) AS n_bytes,
       concat_ws(chr(9), 'new job', 5, job_id) AS announcement
FROM manifests
"""

MANIFEST_FIELDS = f"""
SELECT *, split_part(raw, chr(9), 1) AS analysis, nullif(split_part(raw, chr(9), 2), '') AS url
FROM (
    SELECT job_id, (generate_subscripts(lines, 1) - 1)::INT AS task_no, unnest(lines) AS raw
    FROM (
        SELECT job_id, string_split({normalize_newlines_sql("manifest")}, chr(10)) AS lines
        FROM manifests
        WHERE manifest <> ''
    )
)
"""

ROUTED_TASKS = f"""
SELECT job_id, task_no, sha256(job_id || ':' || task_no) AS task_id, analysis, url,
       CASE WHEN url IS NULL THEN 'malformed'
            WHEN analysis IN ('POS', 'CONSTITUENCY', 'DEPENDENCY') THEN analysis
            ELSE 'unknown_type' END AS route
FROM ({MANIFEST_FIELDS})
"""

ROUTE_COUNTS = f"""
SELECT analysis, route, count(*) AS n_tasks, count(DISTINCT job_id) AS n_jobs
FROM ({ROUTED_TASKS})
GROUP BY analysis, route
"""

TASK_DOCUMENTS = f"""
SELECT job_id, task_no, analysis, url,
       CASE WHEN route IN ('malformed', 'unknown_type') THEN route
            WHEN d.text IS NULL THEN 'fetch_error'
            ELSE 'ok' END AS status,
       if(status = 'ok', d.text, NULL) AS text
FROM ({ROUTED_TASKS}) LEFT JOIN ({DECODED_DOCUMENTS}) d USING (url)
"""

FAILED_TASKS = f"""
SELECT job_id, task_no, raw, t.url, status,
       if(status = 'fetch_error', w.error, NULL) AS source_error,
       CASE status
           WHEN 'malformed' THEN 'expected an analysis, a tab and a URL'
           WHEN 'unknown_type' THEN 'the analysis must be one of POS, CONSTITUENCY, DEPENDENCY'
           ELSE concat_ws(': ', 'the document is unreadable', nullif(w.error, ''))
       END AS message
FROM ({TASK_DOCUMENTS}) t
JOIN ({MANIFEST_FIELDS}) USING (job_id, task_no)
LEFT JOIN web_texts w ON w.url = t.url
WHERE status <> 'ok'
"""

TASK_COUNTS = f"""
SELECT job_id, count(route) AS n_tasks,
       count(*) FILTER (route = 'POS') AS n_pos,
       count(*) FILTER (route = 'CONSTITUENCY') AS n_constituency,
       count(*) FILTER (route = 'DEPENDENCY') AS n_dependency,
       count(*) FILTER (route = 'unknown_type') AS n_unknown_type,
       count(*) FILTER (route = 'malformed') AS n_malformed,
       count(DISTINCT url) AS n_urls
FROM manifests LEFT JOIN ({ROUTED_TASKS}) USING (job_id)
GROUP BY job_id
"""

DOCUMENT_DEMAND = f"""
SELECT url, count(*) AS n_tasks, count(DISTINCT job_id) AS n_jobs,
       string_agg(DISTINCT route, ',' ORDER BY route) AS analyses,
       n_bytes IS NOT NULL AS readable, n_bytes
FROM ({ROUTED_TASKS})
LEFT JOIN (
    SELECT url, octet_length(content) AS n_bytes FROM web_texts WHERE error IS NULL
) USING (url)
WHERE route NOT IN ('malformed', 'unknown_type')
GROUP BY url, n_bytes
"""

CURRENT_RESULTS = """
SELECT job_id, task_no, attempt, result_id, output, error
FROM task_attempts
QUALIFY row_number() OVER (PARTITION BY job_id, task_no ORDER BY attempt DESC, result_id DESC) = 1
"""

TASK_STATES = f"""
SELECT job_id, task_no,
       CASE WHEN attempt IS NULL THEN 'pending' WHEN error IS NULL THEN 'ok' ELSE 'failed' END
           AS state,
       attempt, coalesce(n, 0) AS n_attempts,
       if(state = 'ok', coalesce(r.output, ''), '') AS output
FROM ({MANIFEST_FIELDS})
LEFT JOIN ({CURRENT_RESULTS}) r USING (job_id, task_no)
LEFT JOIN (
    SELECT job_id, task_no, count(DISTINCT result_id) AS n FROM task_attempts GROUP BY ALL
) USING (job_id, task_no)
"""

PENDING_TASKS = f"""
SELECT job_id, task_no, analysis, url, state AS reason, coalesce(attempt + 1, 0) AS next_attempt
FROM ({TASK_STATES}) JOIN ({MANIFEST_FIELDS}) USING (job_id, task_no)
WHERE state <> 'ok'
"""

JOB_PROGRESS = f"""
SELECT job_id, count(state) AS n_tasks,
       count(*) FILTER (state = 'ok') AS n_ok,
       count(*) FILTER (state = 'failed') AS n_failed,
       count(*) FILTER (state = 'pending') AS remaining,
       remaining = 0 AS complete,
       if(remaining = 0, max(first_stored_at), NULL) AS completed_at
FROM manifests
LEFT JOIN ({TASK_STATES}) USING (job_id)
LEFT JOIN (
    SELECT job_id, task_no, min(stored_at) AS first_stored_at FROM task_attempts GROUP BY ALL
) USING (job_id, task_no)
GROUP BY job_id
"""

COMPLETE_JOBS = f"""
SELECT job_id, count(state) AS n_tasks,
       count(*) FILTER (state = 'ok') AS n_ok,
       count(*) FILTER (state = 'failed') AS n_failed,
       coalesce(string_agg(output, '' ORDER BY task_no), '') AS output
FROM manifests LEFT JOIN ({TASK_STATES}) USING (job_id)
GROUP BY job_id
HAVING n_tasks = n_ok + n_failed
"""

HTML_PAGES = rf"""
SELECT job_id,
       e' <!DOCTYPE html>\n<html>\n<head>\n<title>Parsing Result</title>\n</head>\n<body>\n\n'
       || e'<h1>Your result is:</h1>\n<p>'
       || replace(replace(replace({normalize_newlines_sql("output")}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
       || e'</p>\n\n</body>\n</html> ' AS html
FROM ({COMPLETE_JOBS})
"""

BYTE_INDEX = f"""
SELECT job_id, task_no,
       (sum(n_bytes) OVER (PARTITION BY job_id ORDER BY task_no) - n_bytes)::BIGINT AS byte_offset,
       n_bytes,
       (sum(n_bytes) OVER (PARTITION BY job_id))::BIGINT AS job_bytes
FROM (SELECT *, strlen(output) AS n_bytes FROM ({TASK_STATES}))
QUALIFY bool_and(state <> 'pending') OVER (PARTITION BY job_id)
"""

_EDGE_PATTERN = r"([^ ()\[\]]+)\(([^ ()]+)-([0-9]{1,9}), ([^ ()]+)-([0-9]{1,9})\)"

STORED_EDGES = rf"""
WITH outputs AS (
    SELECT job_id, task_no, regexp_extract_all(output, '\[[^\[\]]*\]') AS lists
    FROM ({TASK_STATES}) JOIN ({ROUTED_TASKS}) USING (job_id, task_no)
    WHERE route = 'DEPENDENCY'
), lists AS (
    SELECT job_id, task_no, (generate_subscripts(lists, 1) - 1)::INT AS list_no,
           regexp_extract_all(unnest(lists), '{_EDGE_PATTERN}') AS edges
    FROM outputs
), edges AS (
    SELECT job_id, task_no, list_no, (generate_subscripts(edges, 1) - 1)::INT AS edge_no,
           regexp_extract(unnest(edges), '{_EDGE_PATTERN}', ['relation', 'gov', 'i', 'dep', 'j']) AS edge
    FROM lists
)
SELECT job_id, task_no, list_no, edge_no,
       edge.relation, edge.gov, edge.i::INT AS gov_idx, edge.dep, edge.j::INT AS dep_idx
FROM edges
"""
