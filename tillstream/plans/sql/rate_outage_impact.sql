SELECT valid_from AS started_at, valid_to AS ended_at, fetch_count AS failed_fetches,
    count(usd) AS affected_count, coalesce(sum(usd), 0) AS affected_usd
FROM (FROM v_intervals WHERE rate IS NULL)
LEFT JOIN (FROM v_messages WHERE accepted) ON arrived_at >= valid_from AND arrived_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
