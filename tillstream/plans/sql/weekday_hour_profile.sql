WITH week AS (
    SELECT CAST(slot // 24 + 1 AS INTEGER) AS weekday, CAST(slot % 24 AS INTEGER) AS hour FROM range(168) AS slots(slot)
), hours AS (
    SELECT isodow(txn_ts) AS weekday, hour(txn_ts) AS hour, txn_date, count(*) AS n, sum(vnd) AS total
    FROM v_payments WHERE txn_ts IS NOT NULL GROUP BY ALL
)
SELECT week.weekday, week.hour, coalesce(sum(n), 0)::BIGINT AS txn_count, coalesce(sum(total), 0) AS total_vnd,
    count(txn_date) AS active_days, coalesce(max(n), 0) AS peak_count
FROM week LEFT JOIN hours USING (weekday, hour) GROUP BY ALL
