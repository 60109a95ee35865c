WITH revalued AS (
    SELECT y, m, vnd, CASE WHEN y = 2023 AND m <= 3 THEN amount_vnd END AS restated FROM v_booked WHERE txn_date IS NOT NULL
)
SELECT y AS year, m AS month, count(*) AS txn_count, count(restated) AS restated_count,
    sum(vnd) AS old_total_vnd, sum(coalesce(restated, vnd)) AS total_vnd
FROM revalued GROUP BY y, m
