WITH uses AS (
    SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY user_id, card ORDER BY txn_ts) + INTERVAL 30 MINUTE AS opens
    FROM v_messages WHERE has_card AND txn_ts IS NOT NULL
), numbered AS (
    SELECT *, count(CASE WHEN opens THEN 1 END) OVER (PARTITION BY user_id, card ORDER BY txn_ts) AS number FROM uses
)
SELECT user_id, card, min(txn_ts) AS started_at, max(txn_ts) AS ended_at, count(*) AS txn_count,
    count(*) FILTER (errors <> '') AS failed_count, coalesce(sum(usd) FILTER (usd > 0), 0) AS total_usd
FROM numbered GROUP BY user_id, card, number
