SELECT y AS year, m AS month, count(*) AS txn_count, sum(vnd) AS total_vnd,
    count(*) FILTER (original_at IS NULL) AS net_count, coalesce(sum(vnd) FILTER (original_at IS NULL), 0) AS net_vnd
FROM v_payments LEFT JOIN v_replays USING (stored_at) GROUP BY y, m
