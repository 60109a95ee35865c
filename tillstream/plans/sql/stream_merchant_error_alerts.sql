WITH windows AS (
    SELECT merchant_name, errors, time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM v_messages WHERE merchant_name <> '' AND errors IS NOT NULL
)
SELECT merchant_name, window_start, count(*) AS message_count, count(*) FILTER (errors <> '') AS failed_count
FROM windows GROUP BY merchant_name, window_start HAVING failed_count >= 3 AND 2 * failed_count >= message_count
