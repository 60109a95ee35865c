WITH payments AS (
    SELECT *, arrived_at >= txn_date + INTERVAL 30 HOUR AS late FROM v_messages WHERE accepted AND txn_date IS NOT NULL
)
SELECT txn_date, count(*) FILTER (NOT late) AS on_time_count, coalesce(sum(vnd) FILTER (NOT late), 0) AS on_time_vnd,
    count(*) FILTER (late) AS late_count, coalesce(sum(vnd) FILTER (late), 0) AS late_vnd,
    CAST(max(CAST(arrived_at AS DATE) - txn_date) FILTER (late) AS INTEGER) AS max_days_late
FROM payments GROUP BY txn_date
