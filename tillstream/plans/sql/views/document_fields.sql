-- The 15 fields of each row of `documents` that holds one JSON object.
SELECT *, body IS NOT NULL AS readable,
    body ->> 'User' AS user_id, body ->> 'Card' AS card, body ->> 'Year' AS year, body ->> 'Month' AS month,
    body ->> 'Day' AS day, body ->> 'Time' AS time, body ->> 'Amount' AS amount, body ->> 'Use Chip' AS use_chip,
    body ->> 'Merchant Name' AS merchant_name, body ->> 'Merchant City' AS merchant_city,
    body ->> 'Merchant State' AS merchant_state, body ->> 'Zip' AS zip, body ->> 'MCC' AS mcc,
    body ->> 'Errors?' AS errors, body ->> 'Is Fraud?' AS is_fraud
FROM (
    SELECT *, CASE WHEN json_valid(document) AND regexp_matches(document, '^\s*\{') THEN document END AS body
    FROM documents
)
