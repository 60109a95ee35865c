WITH priced AS (
    SELECT arrived_at, vnd, CAST(usd * arrival.rate AS DECIMAL(20, 2)) AS on_arrival,
        CAST(usd * event.rate AS DECIMAL(20, 2)) AS on_event, on_arrival + on_event IS NOT NULL AS compared
    FROM (FROM v_messages WHERE accepted)
    ASOF LEFT JOIN v_book AS arrival ON arrived_at >= arrival.valid_from
    ASOF LEFT JOIN v_book AS event ON txn_ts >= event.valid_from
)
SELECT year(arrived_at)::INTEGER AS year, month(arrived_at)::INTEGER AS month, count(*) AS txn_count,
    count(*) FILTER (compared) AS compared_count, coalesce(sum(vnd) FILTER (compared), 0) AS fixed_vnd,
    coalesce(sum(on_arrival) FILTER (compared), 0) AS arrival_vnd, coalesce(sum(on_event) FILTER (compared), 0) AS event_vnd
FROM priced GROUP BY ALL
