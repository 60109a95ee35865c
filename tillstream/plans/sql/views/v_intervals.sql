-- Runs of fetches with the same rate.
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at) - row_number() OVER (PARTITION BY rate ORDER BY fetched_at) AS run
    FROM v_fetches
)
SELECT min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER (ORDER BY min(fetched_at)) AS valid_to,
    rate, count(*) AS fetch_count
FROM placed GROUP BY rate, run
