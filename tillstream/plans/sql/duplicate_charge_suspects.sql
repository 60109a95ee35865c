WITH charges AS (
    SELECT *, lag(record_id) OVER w AS previous_id, date_diff('minute', lag(txn_ts) OVER w, txn_ts) AS gap_minutes
    FROM v_txns WHERE has_card AND merchant_name <> '' AND txn_ts IS NOT NULL AND errors = '' AND usd > 0
    WINDOW w AS (PARTITION BY user_id, card, merchant_name, usd ORDER BY txn_ts, record_id)
), chains AS (
    SELECT *, count(CASE WHEN gap_minutes > 5 THEN 1 END)
        OVER (PARTITION BY user_id, card, merchant_name, usd ORDER BY txn_ts, record_id) AS chain
    FROM charges
)
SELECT record_id, previous_id,
    first_value(record_id) OVER (PARTITION BY user_id, card, merchant_name, usd, chain ORDER BY txn_ts, record_id) AS first_id,
    gap_minutes, amount_usd
FROM chains QUALIFY first_id <> record_id
