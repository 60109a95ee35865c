WITH merchants AS (
    SELECT merchant_name, count(*) AS n, list(vnd ORDER BY vnd) AS sorted FROM v_payments WHERE merchant_name <> '' GROUP BY ALL
)
SELECT merchant_name, n AS txn_count, sorted[(25 * n + 99) // 100] AS p25_vnd, sorted[(50 * n + 99) // 100] AS p50_vnd,
    sorted[(75 * n + 99) // 100] AS p75_vnd, sorted[(95 * n + 99) // 100] AS p95_vnd, sorted[n] AS max_vnd
FROM merchants
