WITH peaks AS (
    SELECT y, txn_date AS peak_date, sum(vnd) AS peak_vnd FROM v_payments WHERE txn_date IS NOT NULL GROUP BY y, txn_date
    QUALIFY row_number() OVER (PARTITION BY y ORDER BY peak_vnd DESC, txn_date) = 1
)
SELECT y AS year, count(*) AS txn_count, sum(vnd) AS total_vnd, sum(vnd) / count(*) AS mean_vnd,
    count(DISTINCT nullif(merchant_name, '')) AS merchant_count, count(DISTINCT txn_date) AS active_days, peak_date, peak_vnd
FROM v_payments LEFT JOIN peaks USING (y) GROUP BY y, peak_date, peak_vnd
