SELECT record_id, user_id, card, txn_ts, count(*) OVER w AS window_count,
    count(DISTINCT nullif(merchant_name, '')) OVER w AS merchant_count,
    coalesce(sum(CASE WHEN usd > 0 THEN usd END) OVER w, 0) AS window_usd
FROM v_txns WHERE has_card AND txn_ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id, card ORDER BY txn_ts RANGE INTERVAL 30 MINUTE PRECEDING)
QUALIFY window_count >= 5
