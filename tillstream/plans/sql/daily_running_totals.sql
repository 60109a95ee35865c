WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)) AS DATE) AS txn_date FROM v_payments
), days AS (
    SELECT txn_date, count(vnd) AS txn_count, coalesce(sum(vnd), 0) AS total_vnd
    FROM calendar LEFT JOIN v_payments USING (txn_date) GROUP BY txn_date
)
SELECT *, sum(total_vnd) OVER (PARTITION BY year(txn_date), month(txn_date) ORDER BY txn_date) AS month_to_date_vnd,
    sum(total_vnd) OVER (PARTITION BY year(txn_date) ORDER BY txn_date) AS year_to_date_vnd,
    sum(total_vnd) OVER (ORDER BY txn_date ROWS 6 PRECEDING) AS last_7_days_vnd
FROM days
