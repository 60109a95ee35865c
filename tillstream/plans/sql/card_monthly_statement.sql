SELECT user_id, card, y AS year, m AS month,
    count(*) FILTER (usd > 0) AS purchase_count, coalesce(sum(usd) FILTER (usd > 0), 0) AS purchase_usd,
    count(*) FILTER (usd < 0) AS refund_count, coalesce(sum(-usd) FILTER (usd < 0), 0) AS refund_usd,
    sum(usd) AS net_usd, sum(sum(usd)) OVER (PARTITION BY user_id, card ORDER BY y, m) AS running_net_usd
FROM v_txns WHERE has_card AND txn_date IS NOT NULL AND errors = '' AND is_fraud = 'No' AND usd <> 0
GROUP BY user_id, card, y, m
