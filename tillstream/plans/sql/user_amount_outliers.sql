SELECT record_id, user_id, amount_usd, count(*) OVER w AS history_count, avg(usd) OVER w AS mean_usd,
    stddev_samp(usd) OVER w AS stddev_usd, (usd - mean_usd) / stddev_usd AS z_score
FROM v_txns WHERE user_id <> '' AND txn_date IS NOT NULL AND errors = '' AND usd > 0
WINDOW w AS (PARTITION BY user_id ORDER BY txn_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_count >= 10 AND min(usd) OVER w < max(usd) OVER w AND z_score > 4
