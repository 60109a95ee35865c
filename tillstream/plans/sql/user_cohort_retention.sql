WITH joined AS (
    SELECT user_id, usd, txn_date, CAST(date_trunc('month', min(txn_date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM v_txns WHERE accepted AND user_id <> '' AND txn_date IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS size FROM joined
)
SELECT cohort_month, date_diff('month', cohort_month, txn_date)::INTEGER AS month_offset,
    count(DISTINCT user_id) AS active_users, sum(usd) AS total_usd, max(size) AS cohort_users,
    count(DISTINCT user_id) / max(size) AS retention
FROM sized GROUP BY ALL
