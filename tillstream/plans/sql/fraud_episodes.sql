WITH frauds AS (
    SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY user_id, card ORDER BY txn_ts) + INTERVAL 168 HOUR AS opens
    FROM v_txns WHERE has_card AND txn_ts IS NOT NULL AND is_fraud = 'Yes'
), numbered AS (
    SELECT *, count(CASE WHEN opens THEN 1 END) OVER (PARTITION BY user_id, card ORDER BY txn_ts) AS episode FROM frauds
), episodes AS (
    SELECT user_id, card, min(txn_ts) AS started_at, max(txn_ts) AS ended_at, count(*) AS fraud_count,
        count(DISTINCT nullif(merchant_name, '')) AS merchant_count,
        coalesce(sum(usd) FILTER (usd > 0 AND errors = ''), 0) AS loss_usd
    FROM numbered GROUP BY user_id, card, episode
)
SELECT *, (
    SELECT count(*) FROM v_txns AS txn
    WHERE accepted AND txn.user_id = episodes.user_id AND txn.card = episodes.card AND txn_ts BETWEEN started_at AND ended_at
) AS accepted_count
FROM episodes
