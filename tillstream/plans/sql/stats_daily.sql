SELECT y AS year, m AS month, d AS day, count(*) AS txn_count, sum(vnd) AS total_vnd
FROM v_txns WHERE accepted GROUP BY y, m, d
