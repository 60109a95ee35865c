SELECT partition_no, offset_no, txn_ts, rate, CAST(usd * rate AS DECIMAL(20, 2)) AS amount_vnd
FROM (FROM v_messages WHERE accepted) ASOF LEFT JOIN v_book ON txn_ts >= valid_from
