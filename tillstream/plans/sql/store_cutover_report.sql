WITH stored AS (
    SELECT y, m, d, vnd FROM v_txns WHERE accepted AND coalesce(txn_date < '2023-10-01', true)
    UNION ALL
    SELECT y, m, d, amount_vnd FROM v_arrivals WHERE txn_date >= '2023-10-01' AND rate IS NOT NULL
)
SELECT CASE grouping(m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'year' END AS level,
    y AS year, m AS month, d AS day, count(*) AS txn_count, sum(vnd) AS total_vnd
FROM stored GROUP BY y, ROLLUP (m, d)
