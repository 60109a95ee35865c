SELECT record_id, txn_ts, date_diff('minute', max(txn_ts) OVER ever, txn_ts) AS minutes_since_last,
    count(*) OVER last_day AS count_24h, count(*) OVER last_month AS count_30d,
    coalesce(sum(greatest(usd, 0)) OVER last_day, 0) AS usd_24h,
    coalesce(sum(greatest(usd, 0)) OVER last_month, 0) AS usd_30d,
    CASE WHEN merchant_name <> '' THEN txn_ts = min(txn_ts) OVER visits END AS new_merchant,
    CASE WHEN merchant_name <> '' THEN count(*) OVER settled END AS merchant_count,
    CASE WHEN merchant_name <> '' THEN count(*) FILTER (is_fraud = 'Yes') OVER settled END AS merchant_frauds
FROM v_txns WHERE has_card AND txn_ts IS NOT NULL
WINDOW ever AS (PARTITION BY user_id, card ORDER BY txn_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
    last_day AS (PARTITION BY user_id, card ORDER BY txn_ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
    last_month AS (PARTITION BY user_id, card ORDER BY txn_ts RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MINUTE PRECEDING),
    visits AS (PARTITION BY user_id, card, merchant_name),
    settled AS (PARTITION BY merchant_name ORDER BY txn_date RANGE BETWEEN INTERVAL 37 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING)
