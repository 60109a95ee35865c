WITH floats AS (
    SELECT record_id, usd, vnd, try_cast(CASE
        WHEN regexp_full_match(figure, '(?i)nan|[+-]?inf(inity)?') THEN figure
        ELSE regexp_extract(figure, '(?i)^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)[fd]?$', 1) END AS FLOAT) AS single
    FROM v_txns WHERE is_fraud = 'No' AND errors = '' AND use_chip <> 'Online Transaction'
)
SELECT record_id, CASE WHEN isfinite(single) THEN try_cast(CAST(single AS DOUBLE) * 24500 AS FLOAT) END AS amount_vnd,
    CASE WHEN usd > 0 THEN vnd END AS exact_vnd, CAST(amount_vnd AS DOUBLE) - CAST(exact_vnd AS DOUBLE) AS drift_vnd
FROM floats WHERE single > 0 OR isnan(single)
