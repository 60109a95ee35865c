WITH runs AS (
    SELECT started_at, rate, lead(started_at) OVER (ORDER BY started_at) AS next_start
    FROM unnest([TIMESTAMP '2023-10-01', TIMESTAMP '2023-11-01', TIMESTAMP '2024-02-01']) AS starts (started_at)
    ASOF LEFT JOIN v_fetches ON started_at >= fetched_at
), messages AS (
    -- A message is backlog once it or any later one of its partition has arrived.
    SELECT *, min(arrived_at) OVER (PARTITION BY partition_no ORDER BY offset_no DESC) AS reached_at FROM v_messages
), offered AS (
    SELECT partition_no, offset_no, started_at, rate, CAST(usd * rate AS DECIMAL(20, 2)) AS amount_vnd, reached_at
    FROM messages JOIN runs ON coalesce(reached_at < next_start, true) WHERE accepted AND rate IS NOT NULL
)
SELECT 'latest' AS mode, * EXCLUDE reached_at FROM offered WHERE reached_at >= started_at
UNION ALL
SELECT 'group', * EXCLUDE reached_at FROM offered
QUALIFY started_at = min(started_at) OVER (PARTITION BY partition_no, offset_no)
