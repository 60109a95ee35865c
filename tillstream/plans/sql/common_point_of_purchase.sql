WITH uses AS (
    SELECT *, min(CASE WHEN is_fraud = 'Yes' THEN txn_ts END) OVER (PARTITION BY user_id, card) AS onset
    FROM v_txns WHERE has_card AND txn_ts IS NOT NULL
), visits AS (
    SELECT *, txn_ts < onset AND txn_ts >= onset - INTERVAL 720 HOUR AS suspect
    FROM uses WHERE is_fraud = 'No' AND merchant_name <> ''
)
SELECT merchant_name, count(DISTINCT (user_id, card)) FILTER (suspect) AS victim_count,
    count(DISTINCT (user_id, card)) AS card_count, victim_count / card_count AS victim_share,
    min(txn_ts) FILTER (suspect) AS first_visit, max(txn_ts) FILTER (suspect) AS last_visit
FROM visits GROUP BY merchant_name HAVING victim_count >= 2
