-- One fetch per instant.
SELECT fetch_id, fetched_at, rate FROM v_pages QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY fetched_at)
