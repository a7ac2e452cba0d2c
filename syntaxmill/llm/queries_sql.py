"""DuckDB reference SQL for the training-data queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', latest, NULL) AS refers_to
FROM payloads
"""
