WITH months AS (
    SELECT y, m, CASE WHEN m BETWEEN 1 AND 12 THEN y::BIGINT * 12 + m END AS number, count(*) AS n, sum(vnd) AS total
    FROM v_payments GROUP BY y, m
)
SELECT own.y AS year, own.m AS month, own.n AS txn_count, own.total AS total_vnd,
    own.total / nullif(last_month.total, 0) AS month_ratio, own.total / nullif(last_year.total, 0) AS year_ratio
FROM months AS own
LEFT JOIN months AS last_month ON last_month.number = own.number - 1
LEFT JOIN months AS last_year ON last_year.number = own.number - 12
