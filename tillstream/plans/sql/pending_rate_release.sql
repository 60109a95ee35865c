WITH successes AS (
    SELECT fetched_at AS released_at, arg_max(rate, fetch_id) AS rate FROM v_pages WHERE rate IS NOT NULL GROUP BY fetched_at
), held AS (
    SELECT partition_no, offset_no, arrived_at, amount_usd, usd FROM v_arrivals WHERE rate IS NULL
)
SELECT * EXCLUDE usd, CAST(usd * rate AS DECIMAL(20, 2)) AS amount_vnd
FROM held ASOF LEFT JOIN successes ON arrived_at < released_at
