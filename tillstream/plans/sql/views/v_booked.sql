-- The export's accepted records with the book rate of their moment.
SELECT txn.*, valid_from, rate, CAST(usd * rate AS DECIMAL(20, 2)) AS amount_vnd
FROM (FROM v_txns WHERE accepted) AS txn ASOF LEFT JOIN v_book ON txn_ts >= valid_from
