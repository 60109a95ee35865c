SELECT fetch_id, fetched_at, outcome, rate FROM v_pages
