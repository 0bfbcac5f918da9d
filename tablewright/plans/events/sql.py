"""DuckDB reference SQL for the event queries."""

DROP_CONSECUTIVE_DUPLICATES = """
SELECT fetch_id, url, fetched_at, http_status
FROM web_responses
WINDOW history AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
QUALIFY row_number() OVER history = 1 OR http_status IS DISTINCT FROM lag(http_status) OVER history
"""

OCCURS_IN_FIRST_ROWS = """
SELECT user_id,
       list_contains(list(event_type ORDER BY ts, event_id, event_type)[1:4], 'purchase') AS early_purchase,
       count(*) AS n_events
FROM events
GROUP BY user_id
"""
