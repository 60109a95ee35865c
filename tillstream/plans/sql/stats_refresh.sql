SELECT CASE grouping(m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'year' END AS level,
    y AS year, m AS month, d AS day, count(*) AS txn_count, sum(vnd) AS total_vnd, max(stored_at) AS last_stored_at
FROM v_payments GROUP BY y, ROLLUP (m, d)
