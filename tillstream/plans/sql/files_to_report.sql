WITH priced AS (
    SELECT y, m, d, CAST(usd * rate AS DECIMAL(20, 2)) AS worth
    FROM (FROM v_records WHERE accepted) ASOF LEFT JOIN v_fetches ON received_at >= fetched_at
)
SELECT CASE grouping(m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'year' END AS level,
    y AS year, m AS month, d AS day, count(*) AS txn_count, sum(worth) AS total_vnd
FROM priced WHERE worth IS NOT NULL GROUP BY y, ROLLUP (m, d)
