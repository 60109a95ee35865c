SELECT record_id, lag(record_id) OVER w AS previous_id, user_id, card, txn_ts,
    lag(upper(merchant_state)) OVER w AS from_state, upper(merchant_state) AS to_state,
    date_diff('minute', lag(txn_ts) OVER w, txn_ts) AS gap_minutes
FROM v_txns WHERE has_card AND txn_ts IS NOT NULL AND merchant_state <> '' AND use_chip <> 'Online Transaction'
WINDOW w AS (PARTITION BY user_id, card ORDER BY txn_ts, record_id)
QUALIFY from_state <> to_state AND gap_minutes <= 60
