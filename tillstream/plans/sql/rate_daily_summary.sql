WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS rate_date
    FROM rate_pages
), days AS (
    SELECT rate_date, count(fetch_id) AS fetch_count, count(fetch_id) - count(rate) AS failed_count,
        first(rate ORDER BY fetched_at, fetch_id) FILTER (rate IS NOT NULL) AS open_rate,
        last(rate ORDER BY fetched_at, fetch_id) FILTER (rate IS NOT NULL) AS close_rate,
        min(rate) AS low_rate, max(rate) AS high_rate
    FROM calendar LEFT JOIN v_pages ON rate_date = CAST(fetched_at AS DATE) GROUP BY rate_date
)
SELECT *, last_value(close_rate IGNORE NULLS) OVER (ORDER BY rate_date) AS carried_rate FROM days
