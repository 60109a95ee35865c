-- The transactions of `raw` with their dollars, their value at the default rate and the filter's verdict.
SELECT *,
    trim(replace(amount, '$', ''), E' \t\r\n') AS figure,
    CAST(CASE WHEN ${is_number} THEN try_cast(figure AS DECIMAL(12, 2)) END AS DECIMAL(20, 2)) AS usd,
    CAST(usd AS DECIMAL(12, 2)) AS amount_usd,
    CAST(usd * 24500 AS DECIMAL(20, 2)) AS vnd,
    coalesce(is_fraud = 'No' AND errors = '' AND use_chip <> 'Online Transaction' AND usd > 0, false) AS accepted,
    coalesce(user_id <> '' AND card <> '', false) AS has_card,
    CASE WHEN is_fraud IS NULL OR errors IS NULL OR use_chip IS NULL OR amount IS NULL THEN 'malformed'
        WHEN is_fraud <> 'No' THEN 'fraud'
        WHEN errors <> '' THEN 'error'
        WHEN use_chip = 'Online Transaction' THEN 'online'
        WHEN usd IS NULL THEN 'bad_amount'
        WHEN usd <= 0 THEN 'non_positive'
        ELSE 'accepted' END AS status
FROM (${date_terms})
