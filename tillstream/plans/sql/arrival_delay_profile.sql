WITH payments AS (
    SELECT arrived_at, txn_ts, usd, unnest([2, 10, 60, 1440, 10080, 43200]) AS limit_minutes
    FROM v_messages WHERE accepted AND txn_ts IS NOT NULL
)
SELECT year(arrived_at)::INTEGER AS year, month(arrived_at)::INTEGER AS month, limit_minutes, count(*) AS txn_count,
    count(*) FILTER (arrived_at > txn_ts + to_minutes(limit_minutes)) AS late_count,
    coalesce(sum(usd) FILTER (arrived_at > txn_ts + to_minutes(limit_minutes)), 0) AS late_usd
FROM payments GROUP BY ALL
