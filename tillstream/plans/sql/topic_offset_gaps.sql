SELECT partition_no, lag(offset_no) OVER w + 1 AS gap_from, offset_no - 1 AS gap_to,
    offset_no - lag(offset_no) OVER w - 1 AS missing_count, lag(arrived_at) OVER w AS before_at, arrived_at AS after_at
FROM topic_messages
WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
