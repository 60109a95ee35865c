SELECT y AS year, m AS month, count(*) AS record_count,
    count(*) FILTER (is_fraud = 'No') AS not_fraud_count,
    count(*) FILTER (is_fraud = 'No' AND use_chip <> 'Online Transaction') AS in_person_count,
    count(*) FILTER (is_fraud = 'No' AND use_chip <> 'Online Transaction' AND errors = '') AS error_free_count,
    count(usd) FILTER (is_fraud = 'No' AND use_chip <> 'Online Transaction' AND errors = '') AS readable_count,
    count(*) FILTER (accepted) AS accepted_count,
    coalesce(sum(usd) FILTER (accepted), 0) AS accepted_usd,
    coalesce(sum(usd) FILTER (NOT accepted AND usd > 0), 0) AS rejected_usd
FROM v_txns GROUP BY y, m
