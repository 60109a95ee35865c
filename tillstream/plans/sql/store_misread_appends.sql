WITH appends AS (
    SELECT stored_at, count(*) AS txn_count, sum(vnd) AS total_vnd, avg(ln(vnd)) AS log
    FROM v_payments WHERE vnd > 0 GROUP BY stored_at
)
SELECT stored_at, txn_count, total_vnd, exp(log - median(round(log, 2)) OVER ()) AS level
FROM appends QUALIFY level < 0.01
