SELECT date_trunc('hour', arrived_at) AS window_start, status, count(*) AS message_count, coalesce(sum(usd), 0) AS total_usd
FROM v_messages GROUP BY ALL
