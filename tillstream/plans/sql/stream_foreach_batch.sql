SELECT partition_no, offset_no, CASE WHEN rate IS NULL THEN 'pending' ELSE 'converted' END AS state, rate, amount_vnd
FROM v_arrivals
