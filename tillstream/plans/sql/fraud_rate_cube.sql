SELECT concat_ws(',', CASE grouping(use_chip) WHEN 0 THEN 'use_chip' END, CASE grouping(mcc) WHEN 0 THEN 'mcc' END,
        CASE grouping(merchant_state) WHEN 0 THEN 'merchant_state' END) AS grouped_by,
    use_chip, mcc, merchant_state, count(*) AS txn_count, count(*) FILTER (is_fraud = 'Yes') AS fraud_count,
    fraud_count / txn_count AS fraud_rate, coalesce(sum(usd) FILTER (is_fraud = 'Yes' AND usd > 0), 0) AS fraud_usd
FROM v_txns WHERE is_fraud IN ('Yes', 'No') GROUP BY CUBE (use_chip, mcc, merchant_state) HAVING count(*) > 0
