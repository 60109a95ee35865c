WITH attempts AS (
    SELECT *, count(CASE WHEN errors = '' THEN 1 END) OVER w AS streak,
        lead(record_id) OVER w AS next_id, lead(is_fraud) OVER w AS next_is_fraud
    FROM v_txns WHERE has_card AND txn_ts IS NOT NULL AND errors IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, card ORDER BY txn_ts, record_id)
)
SELECT first(record_id ORDER BY txn_ts, record_id) AS first_id, user_id, card, min(txn_ts) AS started_at,
    max(txn_ts) AS ended_at, count(*) AS attempt_count, last(next_id ORDER BY txn_ts, record_id) AS success_id,
    last(next_is_fraud ORDER BY txn_ts, record_id) AS success_is_fraud
FROM attempts WHERE errors <> '' GROUP BY user_id, card, streak HAVING count(*) >= 3
