-- The export's payments as the CSV store gives them back.
SELECT coalesce(COLUMNS('^(card|year|month|day|time|merchant_name|merchant_city)$'), '') AS "\1", txn_date, vnd
FROM v_txns WHERE accepted
