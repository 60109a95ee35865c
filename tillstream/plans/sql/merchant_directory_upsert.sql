SELECT merchant_name, merchant_city, min(txn_ts) AS first_seen, max(txn_ts) AS last_seen, count(*) AS txn_count,
    last(merchant_state ORDER BY txn_ts, record_id) FILTER (merchant_state <> '') AS merchant_state,
    last(zip ORDER BY txn_ts, record_id) FILTER (zip <> '') AS zip,
    last(mcc ORDER BY txn_ts, record_id) FILTER (mcc <> '') AS mcc
FROM v_txns WHERE merchant_name <> '' AND merchant_city <> '' AND txn_ts IS NOT NULL GROUP BY merchant_name, merchant_city
