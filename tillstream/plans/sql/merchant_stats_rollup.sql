SELECT CASE grouping(m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'year' END AS level,
    merchant_name, y AS year, m AS month, d AS day, count(*) AS txn_count, sum(vnd) AS total_vnd
FROM v_payments WHERE merchant_name <> '' GROUP BY merchant_name, y, ROLLUP (m, d)
