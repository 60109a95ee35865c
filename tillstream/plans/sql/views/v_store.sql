-- The store's rows with their dates and value.
WITH raw AS (FROM stored_payments)
SELECT *,
    trim(amount_vnd, E' \t\r\n') AS figure,
    CASE WHEN ${is_number} THEN try_cast(figure AS DECIMAL(20, 2)) END AS vnd
FROM (${date_terms})
