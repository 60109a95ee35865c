WITH cities AS (
    SELECT y, m, vnd, nfc_normalize(upper(nullif(trim(merchant_city, E' \t\r\n' || chr(160)), ''))) AS city
    FROM v_payments WHERE txn_date IS NOT NULL
)
SELECT y AS year, m AS month, city, count(*) AS txn_count, sum(vnd) AS total_vnd,
    sum(vnd) / nullif(sum(sum(vnd)) OVER (PARTITION BY y, m), 0) AS value_share
FROM cities GROUP BY y, m, city
