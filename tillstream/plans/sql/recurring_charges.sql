WITH charges AS (
    SELECT *, y * 12 + m - dense_rank() OVER (PARTITION BY user_id, card, merchant_name, usd ORDER BY y, m) AS run
    FROM v_txns WHERE has_card AND merchant_name <> '' AND txn_date IS NOT NULL AND errors = '' AND usd > 0
)
SELECT user_id, card, merchant_name, amount_usd, min(txn_date) AS first_date, max(txn_date) AS last_date,
    count(DISTINCT (y, m)) AS month_count, count(*) AS charge_count
FROM charges GROUP BY user_id, card, merchant_name, amount_usd, run HAVING month_count >= 4
