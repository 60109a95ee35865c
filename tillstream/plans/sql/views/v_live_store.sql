-- The topic's payments at their arrival rate, as the CSV store gives them back.
SELECT coalesce(COLUMNS('^(card|year|month|day|time|merchant_name|merchant_city)$'), '') AS "\1", amount_vnd
FROM v_arrivals WHERE rate IS NOT NULL
