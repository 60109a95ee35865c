SELECT 'table' AS area, y AS year, m AS month, count(*) AS row_count, sum(vnd) AS total_vnd,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM v_payments WHERE txn_date IS NOT NULL GROUP BY y, m
UNION ALL
SELECT 'quarantine', NULL, NULL, count(*), NULL, NULL, NULL FROM v_store WHERE txn_date IS NULL OR vnd IS NULL
