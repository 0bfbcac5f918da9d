"""Reference queries in DuckDB SQL that define the expected output of some corpus reports."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type, original AS refers_to
FROM payloads
"""
