WITH compared AS (
    SELECT fetch_id, fetched_at, rate,
        quantile_disc(rate, 0.5) OVER (ORDER BY fetched_at, fetch_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS baseline
    FROM v_pages WHERE rate IS NOT NULL
)
SELECT compared.*, count(usd) AS affected_count, coalesce(sum(usd), 0) AS affected_usd
FROM compared LEFT JOIN (SELECT fetch_id, usd FROM v_arrivals) USING (fetch_id)
WHERE abs(rate - baseline) * 20 > abs(baseline) GROUP BY ALL
