WITH ranked AS (
    SELECT y, m, merchant_name, count(*) AS n, sum(vnd) AS total,
        row_number() OVER (PARTITION BY y, m ORDER BY sum(vnd) DESC, merchant_name) AS place
    FROM v_payments WHERE txn_date IS NOT NULL AND merchant_name <> '' GROUP BY y, m, merchant_name
)
SELECT own.y AS year, own.m AS month, own.place AS merchant_rank, own.merchant_name, own.n AS txn_count,
    own.total AS total_vnd, earlier.place AS previous_rank
FROM ranked AS own
LEFT JOIN ranked AS earlier ON earlier.merchant_name = own.merchant_name AND earlier.y * 12 + earlier.m = own.y * 12 + own.m - 1
WHERE own.place <= 10
