WITH placed AS (
    SELECT *, max(CASE WHEN arrived_at < '2024-01-22' THEN offset_no END) OVER (PARTITION BY partition_no) AS start_after,
        coalesce(offset_no > start_after, true) AS is_read
    FROM v_messages
)
SELECT partition_no, start_after, count(*) FILTER (NOT is_read) AS skipped_count, count(*) FILTER (is_read) AS read_count,
    count(*) FILTER (is_read AND accepted) AS accepted_count, coalesce(sum(vnd) FILTER (is_read AND accepted), 0) AS total_vnd
FROM placed GROUP BY partition_no, start_after
