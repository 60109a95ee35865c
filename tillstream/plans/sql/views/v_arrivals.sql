-- The accepted messages with the fetch that was the latest when they arrived.
SELECT message.*, fetch_id, rate, CAST(usd * rate AS DECIMAL(20, 2)) AS amount_vnd
FROM (FROM v_messages WHERE accepted) AS message ASOF LEFT JOIN v_fetches ON arrived_at >= fetched_at
