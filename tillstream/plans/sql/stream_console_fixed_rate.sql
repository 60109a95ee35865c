WITH start_up AS (SELECT rate FROM v_pages WHERE rate IS NOT NULL ORDER BY fetched_at, fetch_id LIMIT 1)
SELECT ${payment_fields}, CAST(usd * (FROM start_up) AS DECIMAL(20, 2)) AS amount_vnd
FROM v_messages WHERE accepted AND EXISTS (FROM start_up)
