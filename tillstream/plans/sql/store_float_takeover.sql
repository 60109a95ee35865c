WITH floats AS (
    SELECT *, try_cast(CASE
        WHEN regexp_full_match(figure, '(?i)nan|[+-]?inf(inity)?') THEN figure
        ELSE regexp_extract(figure, '(?i)^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)[fd]?$', 1) END AS FLOAT) AS single
    FROM v_messages WHERE is_fraud = 'No' AND errors = '' AND use_chip <> 'Online Transaction'
), stored AS (
    SELECT ${payment_fields}, CAST(try_cast(CAST(single AS DOUBLE) * CAST(rate AS DOUBLE) AS FLOAT) AS DOUBLE) AS worth
    FROM (FROM floats WHERE single > 0 OR isnan(single)) ASOF LEFT JOIN v_fetches ON arrived_at >= fetched_at
    WHERE rate IS NOT NULL
    UNION ALL
    SELECT ${payment_fields}, CASE WHEN ${is_number} THEN try_cast(figure AS DOUBLE) END
    FROM (SELECT *, trim(amount_vnd, E' \t\r\n') AS figure FROM stored_payments)
)
SELECT coalesce(COLUMNS(* EXCLUDE worth), ''), CASE WHEN isfinite(worth) THEN worth END AS amount_vnd FROM stored
